from __future__ import annotations

import random

from marketlake.llm import decontamination
from marketlake.llm.decontamination import drop_contaminated, find_contamination
from marketlake.llm.tables import SCHEMAS
from marketlake.session import literal_frame
from tests.comparing import assert_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns

BENCHMARK_WORDS = generate_text(1, 20).split()


def benchmark(spark, rows):
    return literal_frame(spark, rows, SCHEMAS["benchmark"])


def test_counts_hits_and_applies_contamination_threshold(spark, long_text):
    window = " ".join(BENCHMARK_WORDS[3:16])
    rows = [
        (1, f"{window} {generate_text(2, 247)}", 260, 13, "10,9", True),
        (2, f"{generate_text(2, 248)} {window}", 261, 13, "10,9", False),
        (3, " ".join(BENCHMARK_WORDS[3:15]), 12, 0, "", False),
        (4, "--".join(BENCHMARK_WORDS).upper(), 20, 20, "10,9", True),
        (4, "--".join(BENCHMARK_WORDS).upper(), 20, 20, "10,9", True),
        (4, " ".join(reversed(BENCHMARK_WORDS)), 20, 0, "", False),
        (None, "an unnamed item here", 4, 2, "", True),
        (5, None, 0, 0, "", False),
        (6, f"{long_text} {window}", 200_013, 13, "10,9", False),
    ]
    benchmark_df = benchmark(
        spark,
        [(9, " ".join(BENCHMARK_WORDS))] * 2
        + [(10, window), (None, "Unnamed item"), (1, None), (2, "")],
    )
    docs = with_clashing_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    )
    result = find_contamination(docs, with_clashing_columns(benchmark_df))
    assert_rows(
        result.selectExpr(
            "doc_id", "n_words", "n_hit", "array_join(items, ',')", "contaminated"
        ),
        [(row[0], *row[2:]) for row in rows],
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id", "text"), [row[:2] for row in rows if not row[5]]
    )


def test_matches_brute_force_with_small_vocabulary_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_SCREEN_CELLS", 1)
    rng = random.Random(5)
    items = [rng.choices("abc", k=rng.randint(2, 9)) for _ in range(12)]
    texts = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(80)]

    def brute_force_search(words):
        spans = [
            (str(i), range(start, start + size))
            for i, item in enumerate(items)
            for size in [min(len(item), 5)]
            for start in range(len(words) - size + 1)
            if "".join(words[start : start + size]) in "".join(item)
        ]
        return len({pos for _, span in spans for pos in span}), ",".join(
            sorted({item_id for item_id, _ in spans})
        )

    result = find_contamination(
        documents(spark, list(map(" ".join, texts))),
        benchmark(spark, list(enumerate(map(" ".join, items)))),
        5,
    )
    expected = [
        (doc_id, *brute_force_search(words)) for doc_id, words in enumerate(texts)
    ]
    assert_rows(
        result.selectExpr("doc_id", "n_hit", "array_join(items, ',')"), expected
    )


def test_prefix_is_least_frequent_shingle_in_corpus(spark):
    docs = documents(spark, ["a b c d"] * 5 + ["c d e", "d e f", "d e f"])
    windows = decontamination._build_benchmark_windows(
        benchmark(spark, [(1, "a b c d e f")]), 13, 3
    )
    assert_rows(
        decontamination._select_prefix_shingles(docs, windows).select(
            "offset", "length"
        ),
        [(2, 6)],
    )


def test_empty_benchmark_produces_no_hits(spark):
    result = find_contamination(documents(spark, ["some words"]), benchmark(spark, []))
    assert_rows(result.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])
