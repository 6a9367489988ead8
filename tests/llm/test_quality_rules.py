from __future__ import annotations

from marketlake.llm.quality_rules import (
    assess_quality,
    drop_low_quality,
    measure,
    build_signal_histograms,
    thresholds,
)
from tests.comparing import assert_rows
from tests.llm.corpus import documents, generate_text, with_clashing_columns

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_long_word_text(seed: int) -> str:
    return " ".join(f"{word}keitsgrad" for word in generate_text(seed, 60).split())


def test_counts_match_hand_computed_values(spark, long_text):
    phrase = generate_text(5, 13)
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "é🙂 <b>\n \né🙂 <b>\n \né🙂 <b> ": (6, 15, 6, 1, 6, True),
        "a b c x a b c y a b": (10, 10, 0, 0, 6, True),
        f"{phrase} {phrase} {generate_text(6, 26)}": (52, None, 0, 0, 26, False),
        f"{phrase} {phrase} {generate_text(6, 25)}": (51, None, 0, 0, 26, True),
        generate_text(7, 49): (49, None, 0, 0, 0, True),
        generate_text(7, 50): (50, None, 0, 0, 0, False),
        f"{long_text}\n{long_text.partition(chr(10))[0]}": (
            200_012,
            None,
            0,
            1,
            24,
            False,
        ),
    }
    rows = [
        (doc_id, counts[0], len("".join((text or "").split())), *counts[2:])
        for doc_id, (text, counts) in enumerate(expected.items())
    ]
    assert_rows(
        measure(documents(spark, list(expected))).select("doc_id", *COUNTS), rows
    )


def test_outlier_thresholds_are_computed_per_group(spark):
    # Synthetic low-quality text: currency symbols after every word (typical of one source), and all caps.
    price_texts = [
        " ".join(f"{word} $" for word in generate_text(seed, 40).split())
        for seed in range(13)
    ]
    rows = [
        *((generate_text(seed, 60), "en", "news", "") for seed in range(40)),
        *((generate_long_word_text(seed), "de", None, "") for seed in range(12)),
        *((text, None, "shop", "") for text in price_texts[:12]),
        (generate_long_word_text(50), "en", "news", "mean_word_length"),
        (generate_text(51, 60), "de", None, "mean_word_length"),
        (price_texts[12], "en", "news", "mean_word_length,symbols_per_word"),
        (generate_text(52, 60).upper(), "en", "news", "capital_share"),
        (generate_long_word_text(53), "de", "too small for thresholds", ""),
        (
            generate_long_word_text(54),
            "en",
            "too small for thresholds",
            "mean_word_length",
        ),
        (generate_text(55, 60), "too small for thresholds", None, ""),
    ]
    texts, langs, sources, outliers = map(list, zip(*rows))
    result = assess_quality(
        documents(spark, texts, lang=langs, source=sources), min_documents=10
    )
    assert_rows(
        result.selectExpr("doc_id", "array_join(outliers, ',')", "kept"),
        [(doc_id, signals, not signals) for doc_id, signals in enumerate(outliers)],
    )


def test_threshold_uses_tail_quantile_when_iqr_is_zero(spark):
    # Synthetic data: texts with a repeated prefix or line, and symbol-heavy texts that dominate a distribution's tail.
    def generate_repetitive_text(seed, n_repeated):
        return (
            f"{generate_text(seed, 100 - n_repeated)} {generate_text(seed, n_repeated)}"
        )

    rows = [
        *(
            (generate_text(i, 100), source, False)
            for i in range(100)
            for source in ("news", "songs")
        ),
        *((generate_repetitive_text(100 + i, 5), "songs", False) for i in range(10)),
        *(
            (generate_text(110 + i, 100).replace(" ", "# "), "news", True)
            for i in range(10)
        ),
        (generate_repetitive_text(120, 10), "songs", False),
        (generate_repetitive_text(120, 10), "news", True),
        (generate_repetitive_text(121, 22), "songs", True),
        (generate_text(122, 100, 25) + "\nagain" * 6, "news", True),
        (generate_text(123, 100).replace(" ", "# ", 10), "news", True),
        (generate_text(124, 100).replace(" ", "# ", 1), "news", False),
    ]
    texts, sources, outlier_flags = map(list, zip(*rows))
    result = assess_quality(documents(spark, texts, source=sources))
    assert_rows(result.selectExpr("doc_id", "NOT kept"), list(enumerate(outlier_flags)))


def test_merged_histograms_give_same_thresholds_as_full_dataset(spark):
    signals_df = measure(
        documents(spark, [generate_text(i, 50 + i) for i in range(30)])
    )
    partial_histograms = build_signal_histograms(
        signals_df.filter("doc_id < 11")
    ).union(build_signal_histograms(signals_df.filter("doc_id >= 11")))
    actual, expected = (
        thresholds(histograms, min_documents=20).collect()
        for histograms in (partial_histograms, build_signal_histograms(signals_df))
    )
    assert len(expected) == 3 and sorted(actual) == sorted(expected)


def test_filters_rows_with_null_and_duplicate_ids_independently(spark):
    valid_text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    docs = with_clashing_columns(
        documents(
            spark,
            [valid_text, valid_text, "short", other_text, None, ""],
            [1, 1, 1, None, None, 2],
        )
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "kept"),
        [(1, valid_text, "extra")] * 2 + [(None, other_text, "extra")],
    )
