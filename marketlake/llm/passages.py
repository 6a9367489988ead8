"""Passage-level deduplication: remove exact and near duplicates of passages in earlier documents.

1. For each of several hash functions, a Cartesian tree over a text's shingles groups all of its passages into
   compact windows that share a min-hash, the signature.
2. A window whose signature appears in an earlier document is linked to the first occurrence. Later occurrences are
   never paired with each other, so even a passage in a third of all documents costs only one link per document.
3. An interval join over a document's linked windows finds the ranges where enough hash functions agree on a source.
4. The source's words for those ranges are fetched, and the exact similarity of the two passages is computed.

The first document with a signature may share only a phrase, or be an older version, and so mask the true source.
Passages whose signatures have all been seen before, but which appear in none of the linked sources, are therefore
also matched with each other by digest. This ensures that no exact duplicate is missed. Passages that are not even
near duplicates of a first occurrence are looked up among all other occurrences by the exact `passage_search`. The
only probabilistic part of near-duplicate detection is whether enough of a passage's signatures were seen before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from marketlake.llm.arrays import (
    TokenizedTexts,
    is_in,
    mix64,
    concat_ranges,
    assign_run_ids,
    shingle_hashes,
    iter_text_slices,
    from_utf8_buffers,
    rebatch_by_key,
)
from marketlake.llm.compact_windows import (
    compact_windows,
    find_covered_intervals,
    overlaps_any,
    window_digests,
    window_similarity,
)
from marketlake.llm.frames import (
    pack_rows,
    to_list_array,
    materialize_and_release,
    row_key,
    to_struct_array,
    text_or_empty,
    to_tuple_lists,
    unpack_rows,
)
from marketlake.llm.passage_search import STARTS_PER_PIECE, find_earlier_matches
from marketlake.operators.joins import lookup_join, filter_by_keys

# Sources are fetched in blocks of this many words, so a frequently matched source is split once for all lookups.
_BLOCK_WORDS = 64
# Offset between groups of intervals on a shared axis, so that a single sweep can join within every group.
_GROUP_STRIDE = 1 << 33
# Passage categories, in order: at least `min_hashes` of its signatures appear in other documents; at least that many
# appear in earlier documents; all of them appear in earlier documents.
_SHARED, _ECHOED, _FAMILIAR = range(3)


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria: passages of `min_words` are duplicates if their shingle sets reach the Jaccard `similarity`.

    Words are split on ASCII whitespace and compared without normalization. A passage becomes a candidate if at
    least `min_hashes` of its `hashes` min-hashes appear in earlier documents.

    A duplicate's length is measured from the first to the last word that is in a shared shingle or equals the aligned
    source word. This excludes a changed first or last word, and any words between a passage boundary and an
    insertion or deletion that are too few to form a shingle.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and min_hashes be from 1 to hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return the word spans [`start`, `end`) of each `doc_id` that duplicate a passage of a lower `source_id`.

    Spans may overlap. Duplicates within one document, or between rows with the same id, are not reported. Rows with
    a null id are ignored, as are texts that are null or shorter than a passage.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text_or_empty(), row_key()
    )
    candidates = materialize_and_release(
        _build_candidate_intervals(_find_shared_windows(texts, rule), rule),
        "candidates",
    )
    verified = _verify_candidates(texts, candidates, rule)

    pieces = verified.select("doc_id", "verdict", inline("pieces"))
    pieces = pieces.withColumn("piece", xxhash64("verdict", "start")).drop("verdict")
    matches = materialize_and_release(
        _expand_matches(
            find_earlier_matches(pieces, rule.width, rule.similarity), rule
        ),
        "found",
    )
    matched_ids = matches.selectExpr("explode(array(doc_id, source_id)) AS doc_id")
    search_results = _verify_candidates(
        filter_by_keys(texts, matched_ids), matches, rule
    )

    unmatched = verified.select("row_key", "doc_id", inline("leftovers"))
    earliest = unmatched.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    digest_matches = (
        unmatched.join(
            materialize_and_release(earliest.filter("source_id < last_id"), "hidden"),
            "digest",
        )
        .filter("source_id < doc_id")
        .select("doc_id", "source_id", "start", "end", "row_key")
    )
    spans = verified.unionByName(search_results).select(
        "doc_id", inline("spans"), "row_key"
    )
    return spans.unionByName(digest_matches).distinct()


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return all rows, removing each span from `find_repeated_passages` and its trailing whitespace from `text`.

    Adds or overwrites the columns `n_removed` (number of words removed), `removed` (merged word spans) and
    `source_ids`. The earliest copy of a passage is kept. Null texts and texts without duplicates are unchanged.
    """
    spans = (
        find_repeated_passages(docs, rule)
        .groupBy("row_key")
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            collect_set("source_id").alias("source_ids"),
        )
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, removed array<struct<start: bigint, end: bigint>>"
    ).asNondeterministic()
    affected_text = expr("if(spans IS NULL, '', row.text)")
    docs_with_spans = lookup_join(pack_rows(docs), spans, ["row_key"])
    return unpack_rows(
        docs_with_spans.withColumn(
            "cut", remove_spans_udf(affected_text, expr("nvl(spans, array())"))
        ),
        text=expr("if(spans IS NULL, row.text, cut.text)"),
        n_removed=expr(
            "aggregate(cut.removed, 0L, (words, span) -> words + span.end - span.start)"
        ),
        removed=col("cut.removed"),
        source_ids=expr("array_sort(nvl(source_ids, array()))"),
    )


def _find_shared_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return windows whose signature is in multiple documents, with the `shift` to the first occurrence's centre."""

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                words = TokenizedTexts(batch["text"][rows])
                doc_ids = batch["doc_id"][rows].to_numpy()
                shingles = shingle_hashes(words.hashes(), rule.shingle_words)
                lengths = words.counts - rule.shingle_words + 1
                for seed in mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64)):
                    hashes = mix64(shingles ^ seed)
                    text_idx, *positions = compact_windows(
                        hashes, words.bounds[:-1], lengths, rule.width
                    )
                    signatures = hashes[words.bounds[text_idx] + positions[0]].view(
                        np.int64
                    )
                    columns = [doc_ids[text_idx], signatures, *np.int32(positions)]
                    yield pa.record_batch(
                        columns, ["doc_id", "signature", "centre", "first", "last"]
                    )

    # Recomputed for each use below: the windows are half the size of the corpus and cheaper to compute than to store.
    windows = texts.select("doc_id", "text").mapInArrow(
        find_windows, "doc_id bigint, signature bigint, centre int, first int, last int"
    )
    min_id, max_id = texts.selectExpr(
        "nvl(min(doc_id), 0)", "nvl(max(doc_id), 0)"
    ).first()
    first_occurrences = materialize_and_release(
        _find_first_occurrences(windows, min_id, max_id), "holders"
    )
    # The build side has one row per signature, far fewer than the windows, so use a hash join to avoid sorting them.
    return windows.join(first_occurrences.hint("shuffle_hash"), "signature").selectExpr(
        "doc_id",
        "source_id",
        "source_centre - centre AS shift",
        "centre",
        "first",
        "last",
        "signature",
    )


def _find_first_occurrences(windows: DataFrame, min_id: int, max_id: int) -> DataFrame:
    """Return the first occurrence of each signature shared across documents. Ids must be in [`min_id`, `max_id`]."""
    # min() over a struct forces a sort aggregate, so pack the id and centre into one bigint when they fit.
    if max_id - min_id < 2**32:
        position = f"shiftleft(doc_id - ({min_id}L), 31) + centre"
        source_id = f"shiftright(holder, 31) + ({min_id}L)"
        centre = f"int(holder & {2**31 - 1})"
    else:
        position = "struct(doc_id, centre)"
        source_id = "holder.doc_id"
        centre = "holder.centre"
    return (
        windows.groupBy("signature")
        .agg(F.min(expr(position)).alias("holder"), F.max("doc_id").alias("last_id"))
        .filter(f"{source_id} < last_id")
        .selectExpr(
            "signature", f"{source_id} AS source_id", f"{centre} AS source_centre"
        )
    )


def _build_candidate_intervals(
    shared_windows: DataFrame, rule: PassageRule
) -> DataFrame:
    """Build the intervals of passage starts to compare with `source_id` at offset `shift`.

    Rows with a null source mark starts as `_SHARED`, `_ECHOED` or `_FAMILIAR`, and store that category in `shift`.
    """

    def intervals_to_batch(
        rows: dict,
        group_ids: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        *key_cols: str,
    ) -> pa.RecordBatch:
        """Convert intervals on the shared axis back to rows, with the key columns of their group."""
        row_idx = np.searchsorted(group_ids, first // _GROUP_STRIDE)
        columns = {
            name: (
                rows[name][row_idx].astype(np.int64)
                if name in key_cols
                else pa.nulls(len(first), pa.int64())
            )
            for name in ("doc_id", "source_id", "shift")
        }
        return pa.record_batch(
            columns | {"first": first % _GROUP_STRIDE, "last": last % _GROUP_STRIDE}
        )

    def join_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, ["doc_id"]):
            doc_groups = assign_run_ids(rows["doc_id"])
            pair_groups = assign_run_ids(doc_groups, rows["source_id"])
            alignment_groups = assign_run_ids(pair_groups, rows["shift"])
            by_document, by_pair = (
                [group_ids * _GROUP_STRIDE + rows[bound] for bound in ("first", "last")]
                for group_ids in (doc_groups, pair_groups)
            )
            has_earlier_source = rows["doc_id"] != rows["source_id"]
            seen_intervals = [bounds[has_earlier_source] for bounds in by_document]
            fully_covered = find_covered_intervals(*seen_intervals, rule.hashes)
            for category, starts in (
                (_SHARED, find_covered_intervals(*by_document, rule.min_hashes)),
                (_ECHOED, find_covered_intervals(*seen_intervals, rule.min_hashes)),
                (_FAMILIAR, fully_covered),
            ):
                batch = intervals_to_batch(rows, doc_groups, *starts, "doc_id")
                yield batch.set_column(
                    2, "shift", pa.array(np.full(len(batch), category))
                )

            is_candidate = overlaps_any(
                *by_pair, find_covered_intervals(*by_pair, rule.min_hashes)
            ) | overlaps_any(*by_document, fully_covered)
            is_candidate &= has_earlier_source
            offsets = alignment_groups[is_candidate] * _GROUP_STRIDE
            centres = rows["centre"][is_candidate]
            intervals = find_covered_intervals(
                offsets + np.maximum(centres - rule.width + 1, 0), offsets + centres
            )
            yield intervals_to_batch(
                rows, alignment_groups, *intervals, "doc_id", "source_id", "shift"
            )

    return (
        shared_windows.repartition("doc_id")
        .distinct()
        .drop("signature")
        .sortWithinPartitions("doc_id", "source_id", "shift")
        .mapInArrow(
            join_intervals,
            "doc_id bigint, source_id bigint, shift bigint, first bigint, last bigint",
        )
    )


def _expand_matches(matches: DataFrame, rule: PassageRule) -> DataFrame:
    """Expand matches into candidates covering all overlapping passages, merging adjacent or overlapping intervals."""
    alignment_cols = ["doc_id", "source_id", "shift"]
    window_spec = Window.partitionBy(*alignment_cols).orderBy("first", "last")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    padding = rule.width - 1
    return (
        matches.selectExpr(
            *alignment_cols,
            f"greatest(first - {padding}, 0) AS first",
            f"last + {padding} AS last",
        )
        .withColumn("is_apart", col("first") > prev_max_last + 1)
        .withColumn("run", count_if("is_apart").over(window_spec))
        .groupBy(*alignment_cols, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )


def _collect_source_blocks(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Collect each document's `candidates` and the source `blocks` they need. Both scale only with document length."""
    first_word = "greatest(first + shift, 0)"
    last_word = f"last + shift + {rule.min_words - 1}"
    required_blocks = candidates.filter("source_id IS NOT NULL").selectExpr(
        "doc_id",
        "source_id",
        f"explode(sequence({first_word} DIV {_BLOCK_WORDS}, ({last_word}) DIV {_BLOCK_WORDS})) AS block",
    )
    blocks = (
        texts.selectExpr("doc_id AS source_id", "text")
        .join(
            required_blocks.groupBy("source_id").agg(
                collect_set("block").alias("blocks")
            ),
            "source_id",
        )
        .withColumn("words", regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0))
        .select("source_id", "words", explode("blocks").alias("block"))
        .withColumn(
            "words",
            expr(
                f"array_join(slice(words, block * {_BLOCK_WORDS} + 1, {_BLOCK_WORDS}), ' ')"
            ),
        )
    )
    blocks_by_doc = (
        required_blocks.distinct()
        .join(materialize_and_release(blocks, "blocks"), ["source_id", "block"])
        .groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(expr("struct(source_id, block, binary(words) AS words)"))
            ).alias("blocks")
        )
    )
    candidates_agg = collect_list(struct("source_id", "shift", "first", "last")).alias(
        "candidates"
    )
    return (
        candidates.groupBy("doc_id")
        .agg(candidates_agg)
        .join(blocks_by_doc, "doc_id", "left")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return each text's verified `spans` and its `leftovers`, the `_FAMILIAR` passages with no exact source match.

    `pieces` holds the passages that could still be a duplicate or the source of one. Exact duplicates are excluded
    because their source represents them.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                spans, unmatched, pieces = zip(*_compare_passages(batch[rows], rule))
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"][rows],
                        "doc_id": batch["doc_id"][rows],
                        "spans": _spans_to_arrow(spans, "source_id"),
                        "leftovers": _spans_to_arrow(unmatched, "digest"),
                        "pieces": _pieces_to_arrow(pieces),
                    }
                )

    joined = texts.join(_collect_source_blocks(texts, candidates, rule), "doc_id")
    verified = joined.mapInArrow(
        verify_batches,
        f"row_key {joined.schema['row_key'].dataType.simpleString()}, doc_id bigint, "
        "spans array<struct<source_id: bigint, start: bigint, end: bigint>>, "
        "leftovers array<struct<digest: bigint, start: bigint, end: bigint>>, "
        "pieces array<struct<start: bigint, open: bigint, shingles: array<bigint>>>",
    )
    return materialize_and_release(
        verified.withColumn("verdict", monotonically_increasing_id()), "verdicts"
    )


def _compare_passages(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[tuple[list, np.ndarray, list]]:
    """Compare each text with its candidate sources, and yield its matched spans, unmatched spans and pieces.

    These are rows of (source_id, start, end), (digest, start, end) and (start, open, shingles), respectively.
    """
    candidates = to_tuple_lists(batch["candidates"])
    excerpts = []
    for doc_candidates, blocks in zip(candidates, to_tuple_lists(batch["blocks"])):
        words_by_block = {
            (source_id, block): words for source_id, block, words in blocks
        }
        for source_id, shift, first, last in doc_candidates:
            if source_id is not None:
                first_word = max(first + shift, 0)
                last_word = last + shift + rule.min_words - 1
                block_ids = range(
                    first_word // _BLOCK_WORDS, last_word // _BLOCK_WORDS + 1
                )
                excerpts.append(
                    b" ".join(
                        words_by_block.get((source_id, block_id), b"")
                        for block_id in block_ids
                    )
                )
    sources = _hash_words_and_shingles(pa.array(excerpts, pa.large_binary()), rule)

    for (words, shingles), doc_candidates in zip(
        _hash_words_and_shingles(batch["text"], rule), candidates
    ):
        digests = window_digests(shingles, rule.width)
        spans = []
        is_exact_duplicate, is_resolved, *category_masks = np.zeros(
            (5, len(digests)), bool
        )
        for source_id, shift, first, last in doc_candidates:
            starts = slice(first, last + 1)
            if source_id is None:
                category_masks[shift][starts] = True
                continue
            source_words, source_shingles = next(sources)
            offset = (
                first + shift - max(first + shift, 0) // _BLOCK_WORDS * _BLOCK_WORDS
            )
            query_shingles = shingles[first : last + rule.width]
            (shared_positions,) = is_in(query_shingles, source_shingles).nonzero()
            min_distinct = max(
                rule.width - len(query_shingles) + len(set(query_shingles.tolist())), 1
            )
            if (
                len(query_shingles) < rule.width
                or len(shared_positions) / min_distinct < rule.similarity
            ):
                continue
            is_exact = is_in(
                digests[starts], window_digests(source_shingles, rule.width)
            )
            is_exact_duplicate[starts] |= is_exact
            word_matches = _find_aligned_matches(
                words[first : last + rule.min_words], source_words, offset
            )
            for start, end, matched_starts in _find_similar_spans(
                query_shingles,
                source_shingles,
                offset,
                shared_positions,
                word_matches,
                is_exact,
                rule,
            ):
                spans.append((source_id, first + start, first + end))
                is_resolved[first + matched_starts] = True

        # A passage that is fully covered by removed spans needs no further search.
        if spans:
            _, span_starts, span_ends = np.array(spans, np.int64).T
            for first, last in zip(*find_covered_intervals(span_starts, span_ends - 1)):
                is_resolved[first : last + 2 - rule.min_words] = True
        pieces = list(
            _split_into_pieces(
                shingles,
                category_masks[_SHARED] & ~is_exact_duplicate,
                category_masks[_ECHOED] & ~is_resolved,
                rule,
            )
        )

        (unmatched_starts,) = (
            category_masks[_FAMILIAR] & ~is_exact_duplicate
        ).nonzero()
        yield spans, _build_unmatched_spans(digests, unmatched_starts, rule), pieces


def _build_unmatched_spans(
    digests: np.ndarray, starts: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Build (digest, start, end) rows for the passages at `starts`, merging consecutive ones with the same digest."""
    if not len(starts):
        return np.empty((0, 3), np.int64)
    _, first_idx, run_lengths = np.unique(
        assign_run_ids(digests[starts], starts - np.arange(len(starts))),
        True,
        return_counts=True,
    )
    return np.column_stack(
        [
            digests[starts[first_idx]],
            starts[first_idx],
            starts[first_idx] + run_lengths - 1 + rule.min_words,
        ]
    )


def _split_into_pieces(
    shingles: np.ndarray,
    is_candidate: np.ndarray,
    is_unresolved: np.ndarray,
    rule: PassageRule,
) -> Iterator[tuple]:
    """Split runs of candidate passages into pieces, yielding (first start, bitmask of unresolved starts, shingles)."""
    padded = np.zeros(len(is_candidate) + 2, bool)
    padded[1:-1] = is_candidate
    for run_start, run_end in (
        (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2).tolist()
    ):
        for start in range(run_start, run_end, STARTS_PER_PIECE):
            stop = min(start + STARTS_PER_PIECE, run_end)
            bitmask = int.from_bytes(
                np.packbits(is_unresolved[start:stop], bitorder="little").tobytes(),
                "little",
            )
            yield start, bitmask, shingles[start : stop + rule.width - 1]


def _find_aligned_matches(
    query: np.ndarray, source: np.ndarray, offset: int
) -> np.ndarray:
    """Return the positions `i` where `query[i]` equals `source[i + offset]`."""
    positions = np.arange(max(-offset, 0), min(len(query), len(source) - offset))
    return positions[query[positions] == source[positions + offset]]


def _find_similar_spans(
    query: np.ndarray,
    source: np.ndarray,
    offset: int,
    shared_positions: np.ndarray,
    word_matches: np.ndarray,
    is_exact: np.ndarray,
    rule: PassageRule,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the word spans of `query` whose passages are exact duplicates, or similar to `source` at `offset`.

    Each span is trimmed to its first and last shared shingle, so words that are only adjacent to a duplicate are kept.
    If the result is too short, it is extended to its first and last position in `word_matches`, since an edit near a
    boundary changes all shingles beyond it. Each span is yielded with the start positions of its passages.
    """
    is_similar = is_exact.copy()
    lo = max(-offset, 0)
    hi = min(len(query), len(source) - offset)
    if hi - lo >= rule.width and not is_exact.all():
        similarity = window_similarity(
            query[lo:hi], source[lo + offset : hi + offset], rule.width
        )
        is_similar[lo : lo + len(similarity)] |= similarity >= rule.similarity
    starts = np.flatnonzero(is_similar)
    for first, last in zip(*find_covered_intervals(starts, starts + rule.width - 1)):
        overlap = shared_positions[
            np.searchsorted(shared_positions, first) : np.searchsorted(
                shared_positions, last, "right"
            )
        ]
        if not len(overlap):
            continue
        start = overlap[0]
        end = overlap[-1] + rule.shingle_words
        if end - start < rule.min_words:
            aligned = word_matches[
                (word_matches >= first) & (word_matches < last + rule.shingle_words)
            ]
            start = aligned.min(initial=start)
            end = aligned.max(initial=end - 1) + 1
        if end - start >= rule.min_words:
            yield start, end, starts[
                np.searchsorted(starts, first) : np.searchsorted(starts, last, "right")
            ]


def _hash_words_and_shingles(
    texts: pa.Array, rule: PassageRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word hashes and shingle hashes of each text."""
    for rows in iter_text_slices(texts):
        words = TokenizedTexts(texts[rows])
        hashes = words.hashes()
        shingles = shingle_hashes(hashes, rule.shingle_words)
        for start, count in zip(words.bounds, words.counts):
            yield hashes[start : start + count], shingles[
                start : start + max(count - rule.shingle_words + 1, 0)
            ]


def _spans_to_arrow(spans_per_text: tuple, key_name: str) -> pa.Array:
    keys, starts, ends = np.vstack(
        [np.array(spans, np.int64).reshape(-1, 3) for spans in spans_per_text]
    ).T.copy()
    return to_list_array(
        to_struct_array(**{key_name: keys}, start=starts, end=ends),
        list(map(len, spans_per_text)),
    )


def _pieces_to_arrow(pieces_per_text: tuple) -> pa.Array:
    pieces = [piece for text_pieces in pieces_per_text for piece in text_pieces]
    starts, bitmasks = (
        np.array([piece[:2] for piece in pieces], np.int64).reshape(-1, 2).T.copy()
    )
    shingles = pa.array(
        [piece[2].view(np.int64) for piece in pieces], pa.list_(pa.int64())
    )
    return to_list_array(
        to_struct_array(start=starts, open=bitmasks, shingles=shingles),
        list(map(len, pieces_per_text)),
    )


def _remove_spans(texts, spans):
    """Remove the given word spans from each text, and return the cleaned texts with their merged spans."""
    results = []
    for rows in iter_text_slices(texts):
        words = TokenizedTexts(texts[rows])
        flat_spans = spans[rows].flatten()
        text_idx = spans[rows].value_parent_indices().to_numpy()
        offsets = text_idx.astype(np.int64) * _GROUP_STRIDE
        first, last = find_covered_intervals(
            offsets + flat_spans.field("start").to_numpy(),
            offsets + flat_spans.field("end").to_numpy() - 1,
        )
        (text_idx, start), end = (
            np.divmod(first, _GROUP_STRIDE),
            last % _GROUP_STRIDE + 1,
        )

        # `TokenizedTexts` appends a newline to each text, which must also be removed.
        text_ends = words.text_offsets[1:] - 1
        word_starts = np.append(words.starts, len(words.data))
        byte_starts = word_starts[words.bounds[text_idx] + start]
        byte_ends = np.minimum(
            word_starts[words.bounds[text_idx] + end], text_ends[text_idx]
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[text_ends] = keep_mask[
            concat_ranges(byte_starts, byte_ends - byte_starts)
        ] = False
        cleaned = from_utf8_buffers(
            words.data[keep_mask], np.append(0, np.cumsum(keep_mask)[text_ends])
        )
        removed = to_list_array(
            to_struct_array(start=start, end=end),
            np.bincount(text_idx, minlength=len(cleaned)),
        )
        results.append(to_struct_array(text=cleaned.cast(pa.string()), removed=removed))
    return pa.concat_arrays(results)
