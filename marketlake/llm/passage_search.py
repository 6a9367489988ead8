"""Exact similarity search for matching passages in earlier documents, using prefix filtering.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008). When each passage's shingles
are sorted by ascending frequency, two similar passages must share a shingle in their prefixes. A common phrase
therefore produces candidate pairs only for passages that contain almost no rarer shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, collect_list, count, expr, posexplode, struct

from marketlake.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from marketlake.llm.frames import materialize_and_release
from marketlake.storage.scratch import materialize

# Maximum passage start positions per piece (a chunk of text), so that any subset fits in a bigint bitmask.
STARTS_PER_PIECE = 63
_PIECES_PER_BATCH = 512
_PREFIX_KEY_COLUMNS = ("shingle", "size", "largest_partner")


def find_earlier_matches(pieces: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return ranges of passage starts (`first` to `last`) in `doc_id` that match `source_id` at offset `shift`.

    `pieces` must be read from storage. Each row has a unique `piece` id, its `doc_id`, its `start` in that document,
    its `shingles`, and `open`, a bitmask of the unresolved passage starts. A match is returned for every unresolved
    passage that is similar to a passage in a piece of an earlier document.
    """
    prefixes = materialize_and_release(
        _select_prefix_shingles(_with_shingle_counts(pieces), width, threshold),
        "prefixes",
    )
    queries = prefixes.filter("open <> 0")

    # Most members of a large near-duplicate cluster match its earliest member, which avoids comparing all pairs.
    first_pass = _verify_candidate_pairs(
        pieces, _find_candidate_pairs(queries, prefixes), width, threshold
    )
    resolved = first_pass.groupBy("piece").agg(bit_or("settled").alias("settled"))
    unresolved = materialize(
        queries.join(resolved, "piece", "left").filter("open & ~nvl(settled, 0) <> 0"),
        "unsettled",
    )
    second_pass = _verify_candidate_pairs(
        pieces, _find_candidate_pairs(unresolved, prefixes, "digest"), width, threshold
    )
    return first_pass.unionByName(second_pass).select(
        "doc_id", "source_id", "shift", "first", "last"
    )


def _with_shingle_counts(pieces: DataFrame) -> DataFrame:
    """Add `counts`: positions and frequencies of shingles that any unresolved piece shares with an earlier document."""
    occurrences = pieces.select(
        "piece", "doc_id", "open", posexplode("shingles").alias("place", "shingle")
    )
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg(
            count("*").alias("count"),
            expr("min(doc_id) < max(if(open <> 0, doc_id, NULL))").alias("is_shared"),
        )
        .filter("is_shared")
        .select("shingle", "count")
    )
    counts = (
        occurrences.join(
            materialize_and_release(shared_shingles, "shingles").hint("shuffle_hash"),
            "shingle",
        )
        .groupBy("piece")
        .agg(collect_list(struct("place", "count")).alias("counts"))
    )
    return pieces.join(materialize_and_release(counts, "counts"), "piece")


def _select_prefix_shingles(
    pieces: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return each piece's prefix shingles: those that could be the rarest one a passage shares with a similar passage.

    Each row covers the passages that have `size` distinct shingles and can match a passage with at most
    `largest_partner`. `open` is the bitmask of the unresolved ones, and `digest` is their combined hash, which is
    equal for rows that cover identical passages.
    """

    def compute_batch_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = batch["shingles"].value_lengths().to_numpy()
        flat_counts = batch["counts"].flatten()
        shingles, counts = np.zeros(
            (2, len(batch), STARTS_PER_PIECE + width - 1), np.int64
        )
        np.put(
            shingles,
            concat_ranges(np.arange(len(batch)) * shingles.shape[1], lengths),
            batch["shingles"].flatten(),
        )
        row_idx = np.repeat(np.arange(len(batch)), batch["counts"].value_lengths())
        counts[row_idx, flat_counts.field("place").to_numpy()] = flat_counts.field(
            "count"
        ).to_numpy()

        vocab, first_idx, shingle_ids = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        order = np.argsort(counts.ravel()[first_idx], kind="stable")
        vocab = vocab[order]
        is_shared = counts.ravel()[first_idx[order]] > 0
        ranks = np.argsort(order).astype(np.int32)[shingle_ids].reshape(shingles.shape)

        piece, start = np.nonzero(
            np.arange(STARTS_PER_PIECE) <= lengths[:, None] - width
        )
        passages = np.sort(sliding_window_view(ranks, width, axis=1)[piece, start])
        digests = mix64(
            sliding_window_view(shingles, width, axis=1)
            .sum(axis=2)[piece, start]
            .view(np.uint64)
        )
        is_new = np.diff(passages, prepend=np.int32(-1)) > 0
        remaining = np.cumsum(is_new[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
        passage, pos = np.nonzero(
            is_new
            & (remaining >= threshold * remaining[:, :1] - 1e-9)
            & is_shared[passages]
        )
        rank = passages[passage, pos]
        size = remaining[passage, 0]
        overlap = remaining[passage, pos]
        max_match_size = np.minimum(
            overlap / max(threshold, 1e-9) + overlap - size + 1e-9, width
        ).astype(np.int32)

        keys = ((piece[passage] * len(vocab) + rank) * (width + 1) + size) * (
            width + 1
        ) + max_match_size
        _, first_idx, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        bitmask, digest = np.zeros((2, len(first_idx)), np.int64)
        np.add.at(bitmask, group_ids, 1 << start[passage])
        np.add.at(digest, group_ids, digests[passage].view(np.int64))
        piece_cols = {
            name: batch[name].to_numpy()[piece[passage[first_idx]]]
            for name in ("piece", "doc_id", "start", "open")
        }
        key_cols = dict(
            zip(
                _PREFIX_KEY_COLUMNS,
                (vocab[rank[first_idx]], size[first_idx], max_match_size[first_idx]),
            )
        )
        return pa.record_batch(
            piece_cols
            | {"open": piece_cols["open"] & bitmask, "digest": digest}
            | key_cols
        )

    def find_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PIECES_PER_BATCH):
                yield compute_batch_prefixes(batch.slice(offset, _PIECES_PER_BATCH))

    return pieces.mapInArrow(
        find_prefixes,
        "piece bigint, doc_id bigint, start bigint, open bigint, digest bigint, "
        "shingle bigint, size int, largest_partner int",
    )


def _find_candidate_pairs(
    queries: DataFrame, prefixes: DataFrame, *extra_keys: str
) -> DataFrame:
    """Pair each query `piece` with the earliest `source_piece` of every group that shares a prefix shingle with it.

    Sources are grouped by the prefix key columns and any `extra_keys`.
    """
    sources = (
        prefixes.join(queries.select("shingle").distinct(), "shingle", "left_semi")
        .groupBy(*_PREFIX_KEY_COLUMNS, *extra_keys)
        .agg(
            F.min(struct("doc_id", "start", "piece", "size", "largest_partner")).alias(
                "source"
            )
        )
        .select("shingle", "source")
    )
    return (
        queries.join(materialize_and_release(sources, "sources"), "shingle")
        .filter(
            "source.doc_id < doc_id AND source.size <= largest_partner AND size <= source.largest_partner"
        )
        .selectExpr("piece", "source.piece AS source_piece")
        .distinct()
    )


def _verify_candidate_pairs(
    pieces: DataFrame, pairs: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Compare each pair's unresolved passages with all passages of its source, and materialize the alignments found.

    Starts are marked `settled` only if the shared shingles span a full passage length. A source with a shorter
    overlap may not qualify as a duplicate, so it must not end the search.
    """

    def build_membership_matrix(shingle_ids: np.ndarray, vocab_size: int) -> np.ndarray:
        starts = np.arange(len(shingle_ids) - width + 1)[:, None]
        matrix = np.zeros((len(starts), vocab_size), np.float32)
        matrix[starts, shingle_ids[starts + np.arange(width)]] = 1
        return matrix

    def find_alignments(row: dict) -> Iterator[tuple]:
        vocab, shingle_ids = np.unique(
            np.concatenate([row["shingles"], row["source_shingles"]]),
            return_inverse=True,
        )
        query_shingles, source_shingles = np.split(shingle_ids, [len(row["shingles"])])
        if not _passes_overlap_filter(
            query_shingles, source_shingles, width, threshold
        ):
            return
        query = build_membership_matrix(query_shingles, len(vocab))
        source = build_membership_matrix(source_shingles, len(vocab))
        intersection = (query @ source.T).astype(float)
        jaccard = intersection / (
            query.sum(axis=1)[:, None] + source.sum(axis=1) - intersection
        )
        is_unresolved = (row["open"] >> np.arange(len(query)) & 1).astype(bool)
        starts, source_starts = np.nonzero(
            (jaccard >= threshold) & is_unresolved[:, None]
        )
        if not len(starts):
            return
        # If a passage matches at several shifts, choose the one that aligns the most shingles.
        positions, source_positions = np.nonzero(
            query_shingles[:, None] == source_shingles
        )
        aligned_counts = np.bincount(
            source_positions - positions + len(query_shingles),
            minlength=len(shingle_ids),
        )
        order = np.argsort(
            -aligned_counts[source_starts - starts + len(query_shingles)], kind="stable"
        )
        starts, best_idx = np.unique(starts[order], return_index=True)
        shifts = source_starts[order[best_idx]] - starts
        for shift in np.unique(shifts):
            matched_starts = starts[shifts == shift]
            overlap = positions[
                (positions >= matched_starts[0])
                & (positions < matched_starts[-1] + width)
            ]
            resolved_mask = (
                (1 << matched_starts).sum()
                if len(overlap) and overlap[-1] - overlap[0] + 1 >= width
                else 0
            )
            alignment = (
                row["source_start"] + shift - row["start"],
                *(row["start"] + matched_starts[[0, -1]]),
            )
            yield row["piece"], resolved_mask, row["doc_id"], row[
                "source_id"
            ], *alignment

    columns = ["piece", "settled", "doc_id", "source_id", "shift", "first", "last"]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [match for row in _rows(batch) for match in find_alignments(row)]
            yield pa.record_batch(
                list(np.array(matches, np.int64).reshape(-1, len(columns)).T.copy()),
                columns,
            )

    sources = pieces.selectExpr(
        "piece AS source_piece",
        "doc_id AS source_id",
        "start AS source_start",
        "shingles AS source_shingles",
    )
    joined = (
        materialize(pairs, "pairs").join(sources, "source_piece").join(pieces, "piece")
    )
    return materialize_and_release(
        joined.mapInArrow(
            verify_batches, ", ".join(f"{name} bigint" for name in columns)
        ),
        "matches",
    )


def _passes_overlap_filter(
    query: np.ndarray, source: np.ndarray, width: int, threshold: float
) -> bool:
    """Return whether two pieces, given as dictionary-encoded shingles, overlap enough for any passages to match."""
    in_query, in_source = np.zeros((2, len(query) + len(source)), bool)
    in_query[query] = in_source[source] = True
    min_distinct = max(width - len(query) + np.count_nonzero(in_query), 1)
    return np.count_nonzero(in_query & in_source) / min_distinct >= threshold


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate over a batch of numeric and numeric list columns as row dicts, with lists as zero-copy arrays."""

    def column_to_list(column: pa.Array) -> list:
        if not pa.types.is_list(column.type):
            return column.to_numpy().tolist()
        values = column.flatten().to_numpy()
        offsets = lengths_to_offsets(column.value_lengths().to_numpy()).tolist()
        return [values[start:end] for start, end in zip(offsets, offsets[1:])]

    names = batch.column_names
    return (dict(zip(names, row)) for row in zip(*map(column_to_list, batch.columns)))
