"""Encode listings as feature vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_repeat,
    col,
    concat,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

# Each L-BFGS iteration is one pass over the training data, with memory linear in the number of features.
SOLVER_SETTINGS = {"standardization": False, "aggregationDepth": 3, "tol": 1e-3}

ATTRIBUTES = ("category", "subcategory", "brand", "condition", "city")

# A term is either `attribute=value`, with the value trimmed and lowercased, or a title token.
_ATTRIBUTE_TERMS = "array({})".format(
    ", ".join(
        f"concat('{name}=', coalesce(lower(trim({name})), ''))" for name in ATTRIBUTES
    )
)
_TITLE_TERMS = r"array_distinct(regexp_extract_all(lower(coalesce(title, '')), r'[\p{L}\p{N}]+', 0))"


def with_terms(listings_df: DataFrame) -> DataFrame:
    """Add `attribute_terms` and `title_terms` if missing. Materializing them avoids tokenizing titles repeatedly."""
    if "title_terms" in listings_df.columns:
        return listings_df
    return listings_df.selectExpr(
        "*", f"{_ATTRIBUTE_TERMS} AS attribute_terms", f"{_TITLE_TERMS} AS title_terms"
    )


@dataclass(frozen=True)
class ListingEncoder:
    """Applies feature hashing to every attribute value and title token, however rare, so no vocabulary is needed.

    Each term is hashed into two of `slots` buckets, so terms that collide in one can be distinguished by the other.
    """

    slots: int

    @classmethod
    def fit(
        cls, listings_df: DataFrame, slots_per_term: int = 16, max_slots: int = 1 << 22
    ) -> ListingEncoder:
        """Size the hash space by the distinct term count. `max_slots` caps model size at the cost of more collisions."""
        terms_df = with_terms(listings_df).selectExpr(
            "explode(concat(attribute_terms, title_terms)) AS term"
        )
        distinct_count = terms_df.agg(approx_count_distinct("term")).first()[0]
        return cls(min(1 << (slots_per_term * distinct_count).bit_length(), max_slots))

    def encode(self, listings_df: DataFrame) -> DataFrame:
        """Add the sorted feature indices `attribute_slots` and `title_slots` if missing."""
        if "title_slots" in listings_df.columns:
            return listings_df

        def hash_terms(terms_column: str) -> Column:
            hashes_sql = f"array(pmod(hash(term), {self.slots}), int(pmod(xxhash64(term), {self.slots})))"
            return expr(
                f"sort_array(array_distinct(flatten(transform({terms_column}, term -> {hashes_sql}))))"
            )

        slot_columns = {
            "attribute_slots": hash_terms("attribute_terms"),
            "title_slots": hash_terms("title_terms"),
        }
        return with_terms(listings_df).withColumns(slot_columns)

    def description(self) -> Column:
        """Build a feature vector from an encoded row's attributes and title. The title features are L2-normalized."""
        title_size = F.size("title_slots")
        return self._attributes_and(
            col("title_slots"),
            array_repeat(F.pow(title_size, -0.5), title_size),
            self.slots,
        )

    def attributes_with(self, numeric_feature: Column) -> Column:
        """Build a feature vector from an encoded row's attributes, followed by one numeric feature."""
        return self._attributes_and(array(lit(0)), array(numeric_feature), 1)

    def _attributes_and(self, indices: Column, values: Column, size: int) -> Column:
        vector_struct = struct(
            lit(0).alias("type"),
            lit(self.slots + size).alias("size"),
            concat(
                "attribute_slots", transform(indices, lambda index: index + self.slots)
            ).alias("indices"),
            concat(
                array_repeat(lit(0.5**0.5), F.size("attribute_slots")), values
            ).alias("values"),
        )
        # JSON is the only built-in way to convert arrays to a sparse vector. VectorAssembler would name every feature.
        vector_json = to_json(struct(vector_struct.alias("vector")))
        return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
