from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm.compact_windows import (
    compact_windows,
    find_covered_intervals,
    window_similarity,
)
from marketlake.llm.passages import (
    PassageRule,
    _find_first_occurrences,
    remove_repeated_passages,
)
from marketlake.llm.queries import substring_dedup
from tests.comparing import assert_rows, physical_plan
from tests.llm.corpus import (
    documents,
    generate_text,
    read_document_texts,
    with_clashing_columns,
    split_words,
)


def cartesian_tree_nodes(values, left, end, width):
    """Yield the Cartesian tree nodes that span at least `width` values (naive reference implementation)."""
    if end - left >= width:
        centre = min(range(left, end), key=values.__getitem__)
        yield centre, max(left, centre - width + 1), min(centre, end - width)
        yield from cartesian_tree_nodes(values, left, centre, width)
        yield from cartesian_tree_nodes(values, centre + 1, end, width)


def find_duplicate_word_positions(texts: dict, n: int) -> dict[int, set[int]]:
    """Return each document's word positions covered by n-grams that also occur in a document with a lower ID."""
    seen, positions = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [
            hash(tuple(words[start : start + n])) for start in range(len(words) - n + 1)
        ]
        positions[doc_id] = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(n)
        }
        seen.update(ngrams)
    return positions


def get_removed_word_positions(row) -> set[int]:
    return {pos for span in row["removed"] for pos in range(span["start"], span["end"])}


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 60), max_size=5), st.integers(1, 12), st.integers(0, 99))
def test_compact_windows_match_cartesian_tree_nodes(lengths, width, seed):
    lengths = np.array(lengths, np.int64)
    starts = np.cumsum(lengths) - lengths
    hashes = np.random.default_rng(seed).integers(
        2**64, size=lengths.sum(), dtype=np.uint64
    )
    expected = {
        (i, *node)
        for i, (start, length) in enumerate(zip(starts, lengths))
        for node in cartesian_tree_nodes(hashes[start:], 0, length, width)
    }
    assert set(zip(*compact_windows(hashes, starts, lengths, width))) == expected


def test_identical_hashes_produce_few_windows_covering_all_start_positions():
    _, _, first, last = compact_windows(
        np.full(50_000, 7, np.uint64), np.array([0]), np.array([50_000]), 46
    )
    assert len(first) < 50_000 / 15 and (last - first + 1).sum() == 50_000 - 45


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 8)), max_size=12),
    st.integers(1, 4),
)
def test_covered_intervals_match_points_with_min_coverage(intervals, min_coverage):
    starts, extents = np.array(intervals, np.int64).reshape(-1, 2).T
    points = [
        point
        for low, high in zip(
            *find_covered_intervals(starts, starts + extents, min_coverage)
        )
        for point in range(low, high + 1)
    ]
    assert points == [
        point
        for point in range(40)
        if ((starts <= point) & (point <= starts + extents)).sum() >= min_coverage
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=5, max_size=30),
    st.integers(1, 5),
)
def test_window_similarity_matches_jaccard_similarity(pairs, width):
    left, right = np.array(pairs).T
    sets = [
        (set(left[end - width : end]), set(right[end - width : end]))
        for end in range(width, len(left) + 1)
    ]
    assert window_similarity(left, right, width).tolist() == [
        len(a & b) / len(a | b) for a, b in sets
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus"])
def test_removes_all_exact_duplicates_with_spans_bounded_by_shared_words(
    spark, request, tables
):
    corpus_dir = request.getfixturevalue(tables)
    texts = read_document_texts(corpus_dir)
    duplicates = find_duplicate_word_positions(texts, 50)
    shared = find_duplicate_word_positions(texts, 5)
    rows = substring_dedup(spark, corpus_dir).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts) and any(
        duplicates.values()
    )
    for row in rows:
        doc_id, removed = row["doc_id"], get_removed_word_positions(row)
        assert duplicates[doc_id] <= removed and row["n_removed"] == len(removed)
        assert len(removed & shared[doc_id]) >= 0.9 * len(removed)
        assert all(
            {span["start"], span["end"] - 1} <= shared[doc_id]
            for span in row["removed"]
        )
        assert split_words(row["text"]) == [
            word
            for pos, word in enumerate(split_words(texts[doc_id]))
            if pos not in removed
        ]
        assert removed or row["text"] == texts[doc_id]


def test_finds_all_exact_duplicates_when_every_shingle_is_frequent(spark):
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randint(5, 60)))
        for doc_id in range(80)
    }
    rule = PassageRule(min_words=12, shingle_words=3)
    duplicates = find_duplicate_word_positions(texts, 12)
    for row in remove_repeated_passages(
        documents(spark, list(texts.values())), rule
    ).collect():
        assert duplicates[row["doc_id"]] <= get_removed_word_positions(row)


def test_near_duplicate_recall_is_high_at_similarity_threshold(spark):
    def generate_edited_text(seed, positions):
        return " ".join(
            "EDIT" if pos in positions else word
            for pos, word in enumerate(generate_text(seed, 50).split())
        )

    texts = [generate_text(seed, 50) for seed in range(120)]
    texts += [
        f"{generate_text(500 + seed, 30)} {generate_edited_text(seed, [25] if seed < 100 else [15, 35])} end"
        for seed in range(120)
    ]
    removed_counts = dict(
        remove_repeated_passages(documents(spark, texts))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert sum(removed_counts[doc_id] == 50 for doc_id in range(120, 220)) >= 90
    assert not any(removed_counts[doc_id] for doc_id in [*range(120), *range(220, 240)])


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"EDIT{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def find_near_duplicates(texts: list[str]) -> set[int]:
    """Return the indices of single-passage texts similar to an earlier text, using all-pairs Jaccard similarity."""
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(46)}
        for words in map(str.split, texts)
    ]
    return {
        i
        for i, a in enumerate(shingle_sets)
        if any(len(a & b) / len(a | b) >= 0.8 for b in shingle_sets[:i])
    }


@pytest.mark.parametrize("hidden_by", ["older versions", "common phrases"])
def test_finds_near_duplicates_when_signatures_first_occur_in_other_documents(
    spark, hidden_by
):
    # Synthetic data: near-duplicates that drift one word per version, or whose phrases all occur in earlier texts.
    texts = []
    for seed in range(200):
        passage = generate_text(seed, 50)
        if hidden_by == "older versions":
            texts += [
                replace_words(passage, *[8, 18, 28, 38][:n_edits])
                for n_edits in range(5)
            ]
        else:
            phrases = [
                " ".join(passage.split()[start : start + 20]) for start in (0, 15, 30)
            ]
            texts += [
                f"{phrase} {generate_text(1000 + 3 * seed + i, 30)}"
                for i, phrase in enumerate(phrases)
            ]
            texts += [passage, replace_words(passage, 25)]
    expected = find_near_duplicates(texts)
    rows = (
        remove_repeated_passages(documents(spark, texts))
        .filter("n_removed > 0")
        .collect()
    )
    assert all(
        row["doc_id"] in expected and row["source_ids"] == [row["doc_id"] - 1]
        for row in rows
    )
    assert all(row["n_removed"] == 50 for row in rows)
    assert len(rows) >= 0.95 * len(expected) > 0


def test_finds_short_near_duplicates_with_edit_near_either_end(spark):
    # Synthetic data: copies with one word replaced. Replacing the first or last word shortens the match by one word.
    cases = [(50, pos, 50) for pos in (1, 2, 3, 4, 45, 46, 47, 48)] + [
        (54, 4, 54),
        (54, 49, 54),
    ]
    cases += [(50, 0, 0), (50, 49, 0), (49, 2, 0), (49, 46, 0)]
    texts = []
    for seed, (length, pos, _) in enumerate(cases):
        passage = generate_text(seed, length)
        texts += [
            f"one {passage} two",
            f"{generate_text(500 + seed, 30)} {replace_words(passage, pos)} end",
        ]
    removed_counts = dict(
        remove_repeated_passages(documents(spark, texts))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert [removed_counts[doc_id] for doc_id in range(len(texts))] == [
        n for *_, count in cases for n in (0, count)
    ]


def test_handles_edge_case_rows(spark, long_text):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    rows = [
        (1, f"{passage} {short_passage} {passage}", None, 0),
        (2, f"é  {passage}\n\tkept ", "é  kept ", 50),
        (2, f"é  {passage}\n\tkept ", "é  kept ", 50),
        (2, "another text under that id", None, 0),
        (3, f"before {short_passage} after", None, 0),
        (None, passage, None, 0),
        (4, None, None, 0),
        (5, long_text, None, 0),
        (6, f"new {long_text}", "new ", 200_000),
    ]
    docs = with_clashing_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    )
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "n_removed", "removed", "source_ids"]
    assert_rows(
        result["doc_id", "text", "n_removed"],
        [(doc_id, deduped or text, count) for doc_id, text, deduped, count in rows],
    )


@pytest.mark.parametrize(
    "lowest, highest", [(-5, 9), (2**62, 2**62 + 2**32 - 1), (-(2**63), 2**63 - 1)]
)
def test_first_occurrences_use_sort_aggregate_only_for_wide_id_ranges(
    spark, lowest, highest
):
    rows = [
        (highest, 1, 0),
        (lowest, 1, 7),
        (lowest, 1, 3),
        (lowest, 2, 0),
        (highest - 1, 3, 2**31 - 1),
    ]
    windows_df = spark.createDataFrame(
        [*rows, (highest, 3, 2**31 - 1)], "doc_id bigint, signature bigint, centre int"
    )
    result = _find_first_occurrences(windows_df, lowest, highest)
    assert ("SortAggregate" in physical_plan(result)) == (highest - lowest >= 2**32)
    assert_rows(result, [(1, lowest, 3), (3, highest - 1, 2**31 - 1)])
