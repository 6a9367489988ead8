"""Compact window generation for a slice of texts, and interval operations for merging the windows.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation"
(SIGMOD 2023). All intervals in this module are inclusive at both ends.
"""

from __future__ import annotations

import numpy as np

from marketlake.llm.arrays import lengths_to_offsets, concat_ranges

Intervals = tuple[np.ndarray, np.ndarray]

# Invertible position hash: multiply by this odd constant modulo 2^32 to hash, and by its inverse to recover.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_UINT32_MASK = 2**32 - 1


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes of each sequence's Cartesian tree whose subtrees span at least `width` hashes.

    Sequence i is the `lengths[i]` hashes starting at `starts[i]`. A node's centre is the minimum hash in its span,
    so every subsequence of the span that contains the centre has that min-hash. Returns each node's sequence index
    and centre, and the first and last start of such subsequences of length `width`, relative to the sequence.
    Every start belongs to exactly one node, and a sequence has about 2 * length / width nodes. All trees are built
    together, level by level.
    """
    seq_ids = np.flatnonzero(lengths >= width)
    hash_indices = concat_ranges(starts[seq_ids], lengths[seq_ids])
    # Break ties by hashed position; otherwise a text of one repeated word would produce a tree of linear depth.
    positions = (hash_indices - np.repeat(starts[seq_ids], lengths[seq_ids])).view(
        np.uint64
    )
    keys = np.append(hashes >> 32 << 32, np.uint64(0))
    keys[hash_indices] |= positions * _HASH_MULTIPLIER & _UINT32_MASK

    left = np.zeros(len(seq_ids), np.int64)
    end = lengths[seq_ids]
    nodes = [np.zeros((4, 0), np.int64)]
    while len(seq_ids):
        spans = (np.column_stack([left, end]) + starts[seq_ids, None]).ravel()
        centre = (
            np.minimum.reduceat(keys[: spans[-1] + 1], spans)[::2]
            * _HASH_MULTIPLIER_INVERSE
            & _UINT32_MASK
        ).view(np.int64)
        nodes.append(
            [
                seq_ids,
                centre,
                np.maximum(left, centre - width + 1),
                np.minimum(centre, end - width),
            ]
        )

        left = np.column_stack([left, centre + 1]).ravel()
        end = np.column_stack([centre, end]).ravel()
        is_wide_enough = end - left >= width
        seq_ids = np.repeat(seq_ids, 2)[is_wide_enough]
        left = left[is_wide_enough]
        end = end[is_wide_enough]
    return tuple(np.hstack(nodes))


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int = 1
) -> Intervals:
    """Return the maximal intervals covered by at least `min_coverage` input intervals, in ascending order."""
    starts = np.sort(starts)[min_coverage - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, ends = starts[starts <= ends], ends[starts <= ends]
    gaps = np.flatnonzero(starts[1:] > ends[:-1] + 1)
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def overlaps_any(starts: np.ndarray, ends: np.ndarray, others: Intervals) -> np.ndarray:
    """Return whether each interval overlaps any of `others`, which must be disjoint and sorted ascending."""
    return np.searchsorted(others[1], starts) < np.searchsorted(
        others[0], ends, "right"
    )


def window_digests(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash for each sliding window of `width` values."""
    prefix_sums = lengths_to_offsets(hashes.view(np.int64))
    return prefix_sums[width:] - prefix_sums[:-width]


def window_similarity(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return the Jaccard similarity of each pair of aligned windows of `width` values in two equal-length arrays."""
    positions = np.arange(len(left))

    def count_distinct(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count distinct values per window, skipping an occurrence if the window also contains the previous one."""
        order = np.lexsort((positions, values))
        values = values[order]
        positions = positions[order]
        after_previous = np.append(
            0, np.where(values[1:] == values[:-1], positions[:-1] + 1, 0)
        )
        range_starts = np.maximum(after_previous, positions - width + 1)
        range_stops = positions + 1
        deltas = np.bincount(range_starts, minlength=len(left) + 1) - np.bincount(
            range_stops, minlength=len(left) + 1
        )
        return np.cumsum(deltas)[: len(left) - width + 1]

    union_sizes = count_distinct(np.concatenate([left, right]), np.tile(positions, 2))
    return (
        count_distinct(left, positions) + count_distinct(right, positions) - union_sizes
    ) / union_sizes
