"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

See Pagh, "Locality-sensitive Hashing without False Negatives" (SODA 2016). Each LSH table buckets fingerprints by one
bit mask. The masks guarantee that any two fingerprints within the Hamming radius share at least one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from marketlake.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    assign_run_ids,
    to_utf8_buffers,
    rebatch_by_key,
)
from marketlake.llm.frames import pack_rows, to_list_array, map_texts, row_key
from marketlake.operators.components import connected_components
from marketlake.operators.joins import lookup_join
from marketlake.session import union_all
from marketlake.storage.scratch import materialize

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes, including duplicates.

    Words are split on ASCII whitespace, ASCII-lowercased and joined with a single space. A text shorter than
    `shingle_words` is treated as one shingle, and a text with no words has fingerprint zero.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(pc.ascii_lower(texts))
        joined_words = pc.binary_join(
            to_list_array(words.array(), [len(words)]),
            pa.scalar(" ", pa.large_string()),
        )
        data = to_utf8_buffers(joined_words)[0].tobytes()
        offsets = lengths_to_offsets(words.ends - words.starts + 1)

        sizes = np.minimum(words.counts, shingle_words)
        counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        spans = map(
            slice,
            memoryview(offsets[starts]),
            memoryview(offsets[starts + np.repeat(sizes, counts)] - 1),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(data.__getitem__, spans), repeat(_SEED)),
            "<u8",
        )

        bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(
                2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
            ).view("<i8")
        )

    return map_texts(compute_simhash, "bigint")


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending `base_mask`, such that any `radius` free bits are all unset in some mask.

    Each free bit gets a non-zero code of radius + 1 bits, and mask v selects the bits whose code has an odd dot product
    with v. Any `radius` codes are too few to span the space, so some v is orthogonal to all of them. Each mask selects
    about half the free bits; assigning odd-weight codes first preserves that ratio when few free bits remain.
    """
    vectors = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda code: (code.bit_count() % 2 == 0, code.bit_count()),
    )
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    code_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = {
        base_mask
        | sum(
            1 << bit for bit in free_bits if (code_by_bit[bit] & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 4, bucket_rows: int = 4096
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all `fingerprint` pairs within `radius`.

    Fingerprints are deduplicated first, and each bucket emits fewer edges than it has members. To avoid skew, buckets
    larger than about `bucket_rows` are split recursively with covering masks over the remaining bits. No pair is lost,
    because a bucket's members already agree on its mask. Few passes are needed, as each one halves the free bits.
    """
    refine_masks = arrow_udf(
        lambda masks: pa.array(
            [covering_masks(radius, mask) for mask in masks.to_pylist()],
            pa.list_(pa.int64()),
        ),
        "array<bigint>",
    )
    pending = fingerprints.select("fingerprint").distinct()
    pending = pending.withColumn(
        "masks", lit(covering_masks(radius)).cast("array<bigint>")
    )
    bucket_keys = ["mask", "bucket"]
    small_bucket_dfs = []
    # Repartition explicitly, because AQE sizes partitions without accounting for the explode that follows.
    n_partitions = int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        entries = _build_lsh_entries(pending.repartition(n_partitions, "fingerprint"))
        oversized_buckets = materialize(
            _find_oversized_buckets(pending, bucket_rows, radius), "crowded"
        )
        if not oversized_buckets.count():
            return _link_within_buckets(union_all([*small_bucket_dfs, entries]), radius)
        small_bucket_dfs.append(
            entries.join(oversized_buckets, bucket_keys, "left_anti")
        )
        members = entries.join(
            oversized_buckets.withColumn("masks", refine_masks("mask")), bucket_keys
        )
        pending = materialize(members.select("fingerprint", "masks"), "crowd")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, bucket_rows: int = 4096
) -> DataFrame:
    """Return each row's `fingerprint`, its group's smallest id as `component_id`, and an `is_first` flag.

    Groups are the connected components of rows linked by a Hamming distance of at most `radius`. Texts with no words
    have fingerprint zero and are linked as usual. Duplicate rows each get a result. Null ids sort last within a
    group, and a group with only null ids has a null `component_id`.
    """
    df = materialize(
        docs.select(row_key(), fingerprint(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    components = connected_components(
        link_fingerprints(df, radius, bucket_rows), "one", "other"
    )
    df = lookup_join(
        df, components.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    ).select(
        "row_key",
        "fingerprint",
        coalesce("component", "fingerprint").alias("component"),
    )
    min_row_key = F.min(struct(isnull("row_key.doc_id"), "row_key"))["row_key"]
    return lookup_join(
        df, df.groupBy("component").agg(min_row_key.alias("first")), ["component"]
    ).selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "row_key = first AS is_first",
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one unchanged row, the one with the smallest id, from each of the `near_duplicate_groups`."""
    # Use a JSON key: with a struct key, Spark does not reuse one shuffle of the texts for the window and the join.
    join_key = to_json("row_key").alias("key")
    canonical_keys = (
        near_duplicate_groups(docs, **options).filter("is_first").select(join_key)
    )
    dedup_window = Window.partitionBy("key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    deduped_df = (
        pack_rows(docs)
        .select("row", join_key)
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
    )
    return deduped_df.join(canonical_keys, "key", "left_semi").select("row.*")


def _build_lsh_entries(fingerprints: DataFrame) -> DataFrame:
    entries = fingerprints.select("fingerprint", explode("masks").alias("mask"))
    return entries.withColumn("bucket", expr("fingerprint & mask"))


def _find_oversized_buckets(
    fingerprints: DataFrame, bucket_rows: int, radius: int
) -> DataFrame:
    """Find buckets to split using sampled size estimates. Sampling error affects load balancing, not correctness."""
    sample_weight = max(1, bucket_rows // 64)
    sampled_entries = _build_lsh_entries(
        fingerprints.filter(pmod(xxhash64("fingerprint"), lit(sample_weight)) == 0)
    )
    bucket_counts = (
        sampled_entries.filter(64 - bit_count("mask") > radius)
        .groupBy("mask", "bucket")
        .count()
    )
    return bucket_counts.filter(col("count") * sample_weight > bucket_rows).drop(
        "count"
    )


def _link_within_buckets(entries: DataFrame, radius: int) -> DataFrame:
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, ["mask", "bucket"]):
            fingerprints = batch["fingerprint"]
            roots = _find_component_roots(
                fingerprints.view(np.uint64),
                assign_run_ids(batch["mask"], batch["bucket"]),
                radius,
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "one": fingerprints[non_roots],
                    "other": fingerprints[roots[non_roots]],
                }
            )

    bucket = expr("fingerprint & mask")
    return (
        entries.select("fingerprint", "mask")
        .repartition("mask", bucket)
        .withColumn("bucket", bucket)
        .sortWithinPartitions("bucket", "mask", "fingerprint")
        .mapInArrow(build_edges, "one bigint, other bigint")
    )


def _find_component_roots(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Map each row to the first connected row in its bucket, using union-find without materializing all pairs."""
    roots = np.arange(len(fingerprints))
    bucket_ends = np.cumsum(np.bincount(bucket_ids))[bucket_ids]
    rows, offset = roots.copy(), 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        left = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset]) <= radius
        ]
        right = left + offset
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        offset += 1
    return roots
