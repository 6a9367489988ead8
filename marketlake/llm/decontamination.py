"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). Each window of a benchmark
item is a set of word shingles, ordered by ascending corpus frequency. A text that contains the whole window must
contain its first shingle, so only that prefix is used as the join key. Length and position filters then locate the
candidate match, which is verified word by word.

Texts are never shuffled. Tasks prefilter their shingles with a size-bounded Bloom filter. A benchmark that exceeds
its capacity sends more false positives to the join, which is slower but does not change the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from marketlake.llm.arrays import (
    TokenizedTexts,
    build_byte_mask,
    concat_ranges,
    shingle_hashes,
)
from marketlake.llm.frames import (
    to_list_array,
    map_texts,
    row_key,
    to_struct_array,
    without,
)
from marketlake.storage.scratch import materialize

_LETTERS = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Each shingle sets one bit per shift, all in the same 64-bit cell. The Bloom filter is capped at 32 MB.
_SCREEN_SHIFTS = (40, 46, 52, 58)
_MAX_SCREEN_CELLS = 1 << 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    min_percent: int = 5,
) -> DataFrame:
    """Return each row's `n_words`, its `n_hit` words covered by benchmark windows, and the matching `items`.

    `benchmark` has `item_id` and `text`. A window is `window_words` consecutive words of an item, or the whole item
    if it is shorter. Words are runs of digits, letters (A-Z lowercased) and non-ASCII characters. A row is
    `contaminated` if at least one word and at least `min_percent` of its words match. `items` are sorted as strings.

    Null or empty text has no words, in either input. Duplicate documents each get a result, regardless of their
    ids. Duplicate items count once. An item with a null id counts towards `n_hit` but is not listed in `items`.
    """
    shingle_words = min(shingle_words, window_words)
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, shingle_words), "windows"
    )
    prefixes = materialize(_select_prefix_shingles(docs, windows), "prefixes")

    probes = _extract_probes(
        _ShingleBloomFilter.of(prefixes), window_words, shingle_words
    )
    doc_probes = docs.select(row_key(), probes.alias("found")).select(
        "row_key", "found.*"
    )
    # Materialize the generated row ids so that a task retry cannot assign different ones.
    doc_probes = materialize(
        doc_probes.withColumn("row", monotonically_increasing_id()), "probes"
    )

    matches = (
        doc_probes.select("row", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .filter(
            "length <= n_words AND position - offset BETWEEN context_start AND n_words - length"
        )
        .filter(
            "slice(context, greatest(position - offset - context_start, 0) + 1, length) = words"
        )
        .selectExpr(
            "row",
            "position - offset AS start",
            "position - offset + length AS end",
            "items",
        )
    )
    return (
        doc_probes.join(_aggregate_hits(matches), "row", "left")
        .selectExpr(
            "row_key.doc_id",
            "n_words",
            "nvl(n_hit, 0) AS n_hit",
            "nvl(items, array()) AS items",
            "row_key",
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words")),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    # Filtering does not need item ids. Nulling them avoids oversized rows for windows shared by many items.
    benchmark_texts = benchmark.select(lit(None).alias("item_id"), "text")
    # Materialize the keys so that Spark knows how small they are and can avoid shuffling the texts.
    contaminated_keys = (
        find_contamination(docs, benchmark_texts, **options)
        .filter("contaminated")
        .select("row_key")
    )
    return without(docs, materialize(contaminated_keys, "contaminated"))


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A Bloom filter of shingles, with the distinct shingle sizes (in words) that it contains."""

    cells: Broadcast
    sizes: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _ShingleBloomFilter:
        count, sizes = shingles.agg(
            approx_count_distinct("shingle"), collect_set("size")
        ).first()
        cells = np.zeros(min(2 << count.bit_length(), _MAX_SCREEN_CELLS), np.int64)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in _SCREEN_SHIFTS
        )
        masks = (
            shingles.groupBy(col("shingle").bitwiseAND(len(cells) - 1))
            .agg(bit_or(expr(mask_expr)))
            .toArrow()
        )
        cells[masks[0].to_numpy()] = masks[1].to_numpy()
        return cls(
            shingles.sparkSession.sparkContext.broadcast(cells.view(np.uint64)),
            sorted(sizes) or [1],
        )

    def passing(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, size and hash of each shingle that may be in the filter, in word order."""
        cells = self.cells.value
        word_hashes = words.hashes()
        candidates = []
        for size in self.sizes:
            starts = words.shingle_starts(size)
            hashes = shingle_hashes(word_hashes, size)[starts]
            for shift in _SCREEN_SHIFTS:
                is_set = (
                    cells[(hashes & (len(cells) - 1)).view(np.int64)]
                    >> (hashes >> shift & 63)
                    & 1
                    == 1
                )
                starts, hashes = starts[is_set], hashes[is_set]
            candidates.append(
                np.stack([starts, np.full(len(starts), size), hashes.view(np.int64)])
            )
        candidates = np.hstack(candidates)
        return tuple(candidates[:, np.argsort(candidates[0], kind="stable")].copy())


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), _LETTERS)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each distinct window with its `words`, `shingles`, shingle `size` and the `items` that contain it."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        counts = np.where(
            words.counts > 0, np.maximum(words.counts - window_words + 1, 1), 0
        )
        starts = concat_ranges(words.bounds[:-1], counts)
        lengths = np.repeat(np.minimum(words.counts, window_words), counts)
        sizes = np.minimum(lengths, shingle_words)

        word_hashes = words.hashes()
        n_shingles = lengths - sizes + 1
        hashes_by_size = np.stack(
            [shingle_hashes(word_hashes, size + 1) for size in range(shingle_words)]
        ).view(np.int64)
        shingles = hashes_by_size[
            np.repeat(sizes - 1, n_shingles), concat_ranges(starts, n_shingles)
        ]
        word_lists = to_list_array(
            words.array().cast(pa.string()).take(concat_ranges(starts, lengths)),
            lengths,
        )
        return to_list_array(
            to_struct_array(
                words=word_lists,
                size=sizes,
                shingles=to_list_array(shingles, n_shingles),
            ),
            counts,
        )

    windows = map_texts(
        extract_windows,
        "array<struct<words: array<string>, size: bigint, shingles: array<bigint>>>",
    )
    return (
        benchmark.select(col("item_id").cast("string"), windows.alias("windows"))
        .select("item_id", inline("windows"))
        .groupBy("words", "size", "shingles")
        .agg(sort_array(collect_set("item_id")).alias("items"))
    )


def _select_prefix_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each distinct window with its least frequent `shingle` in the corpus and that shingle's `offset`."""
    window_shingles = windows.select(
        "words", "size", "items", posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = _ShingleBloomFilter.of(window_shingles)

    def extract_candidates(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        starts, _, hashes = bloom_filter.passing(words)
        return to_list_array(hashes, np.diff(np.searchsorted(starts, words.bounds)))

    corpus_shingles = docs.select(
        map_texts(extract_candidates, "array<bigint>").alias("shingles")
    )
    frequencies = (
        corpus_shingles.select(explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("words", "size", "items")
        .agg(expr("min(struct(nvl(count, 0), shingle, offset)) AS rarest"))
        .selectExpr(
            "words",
            "size(words) AS length",
            "size",
            "items",
            "rarest.shingle",
            "rarest.offset",
        )
    )


def _extract_probes(
    bloom_filter: _ShingleBloomFilter, window_words: int, shingle_words: int
) -> Column:
    """Return each text's word count and candidate prefix shingles, with the context words needed to verify a match."""

    def build_probes(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        starts, sizes, hashes = bloom_filter.passing(words)
        counts = np.diff(np.searchsorted(starts, words.bounds))
        doc_starts = np.repeat(words.bounds[:-1], counts)
        doc_ends = np.repeat(words.bounds[1:], counts)
        # A shingle shorter than `shingle_words` is a whole window, so it needs no extra context.
        margins = np.where(sizes == shingle_words, window_words - shingle_words, 0)
        context_starts = np.maximum(starts - margins, doc_starts)
        lengths = np.minimum(starts + sizes + margins, doc_ends) - context_starts
        context = to_list_array(
            words.array()
            .take(concat_ranges(context_starts, lengths))
            .cast(pa.string()),
            lengths,
        )
        probes = to_struct_array(
            shingle=hashes,
            position=starts - doc_starts,
            context_start=context_starts - doc_starts,
            context=context,
        )
        return to_struct_array(
            n_words=words.counts, probes=to_list_array(probes, counts)
        )

    fields = "shingle: bigint, position: bigint, context_start: bigint, context: array<string>"
    return map_texts(build_probes, f"n_words bigint, probes array<struct<{fields}>>")


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Aggregate matches by `row` into the number of covered words and the matching benchmark items."""
    n_hit_expr = """aggregate(
        sort_array(collect_set(struct(start, end))),
        struct(0L AS words, 0L AS end),
        (seen, span) -> struct(seen.words + greatest(span.end - greatest(span.start, seen.end), 0) AS words,
                               greatest(seen.end, span.end) AS end)
    ).words AS n_hit"""
    items_expr = "sort_array(array_distinct(flatten(collect_set(items)))) AS items"
    return matches.groupBy("row").agg(expr(n_hit_expr), expr(items_expr))
