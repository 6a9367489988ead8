from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from marketlake.llm.queries import simhash_near_dedup
from marketlake.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
)
from marketlake.session import literal_frame
from tests.comparing import assert_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    generate_text,
    read_document_texts,
    with_clashing_columns,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(left: int, right: int, radius: int = 4) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= radius


def test_masks_cover_every_four_bit_difference_at_every_depth():
    fixed_mask = 0
    for max_free_bits in (64, 32, 16, 8):
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert 4 < len(free_bits) <= max_free_bits
        masks = [mask % 2**64 for mask in covering_masks(4, fixed_mask)]
        differences = np.array(list(map(sum, combinations(free_bits, 4))), np.uint64)
        assert np.any(
            [differences & np.uint64(mask) == 0 for mask in masks], axis=0
        ).all()
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        fixed_mask = min(masks, key=int.bit_count)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus"])
def test_clusters_match_brute_force_comparison(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_document_texts(data_dir).items()
    }
    clusters = reference_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*map(fingerprints.get, pair))
        ],
    )
    assert len(set(clusters.values())) < len(clusters)
    assert_rows(
        simhash_near_dedup(spark, data_dir),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.parametrize("bucket_rows", [4096, 25])
def test_splitting_oversized_buckets_preserves_connected_components(spark, bucket_rows):
    rng = random.Random(3)
    dense_cluster = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        for _ in range(400)
    }
    chain = {(1 << 2 * step) - 1 for step in range(15)}
    values = sorted(dense_cluster | chain)
    df = literal_frame(spark, [(value,) for value in values * 2], "fingerprint bigint")
    edges = collect_rows(link_fingerprints(df, radius=2, bucket_rows=bucket_rows))
    expected = reference_connected_components(
        values,
        [
            pair
            for pair in combinations(values, 2)
            if is_within_hamming_distance(*pair, radius=2)
        ],
    )
    assert reference_connected_components(values, edges) == expected
    assert 1 < len(set(expected.values())) < len(values) - 50


def test_long_text_is_fingerprinted_without_truncation(spark, long_text):
    assert documents(spark, [long_text]).select(fingerprint()).first()[
        0
    ] % 2**64 == reference_simhash(long_text)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 900)
    other_text = generate_text(2, 900)
    null_id_text = generate_text(3, 900)
    rows = [
        (4, text),
        (4, text),
        (6, f"{text} end"),
        (None, text),
        (4, other_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    rows += [(9, None), (8, " ")]
    docs_df = with_clashing_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(4, text), (4, other_text), (None, null_id_text), (8, " ")],
    )


def test_deduplication_shuffles_texts_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(
        documents(spark, [generate_text(seed % 3, 60) for seed in range(6)])
    )
    plan_after_window, _, _ = physical_plan(deduplicated_df).partition(
        "Window [row_number()"
    )
    assert "LeftSemi" in plan_after_window and "Exchange" not in plan_after_window
    assert_rows(deduplicated_df.select("doc_id"), [(0,), (1,), (2,)])
