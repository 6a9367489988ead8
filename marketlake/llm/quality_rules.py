"""Quality rules with adaptive thresholds per language and source.

Each text quality signal is aggregated per group into a quantile sketch with logarithmic buckets (Masson et al.,
"DDSketch", VLDB 2019), and thresholds are derived from its quartiles. Sketches merge by summing counts, so multiple
crawls can be combined, small groups can fall back to broader ones, and results are independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    expr,
    greatest,
    least,
    lit,
    ln,
    map_from_entries,
    struct,
    when,
)

from marketlake.llm.arrays import (
    NOT_SPACE,
    STARTS_CODE_POINT,
    TokenizedTexts,
    build_byte_mask,
    factorize,
)
from marketlake.llm.frames import map_texts, to_struct_array
from marketlake.storage.scratch import materialize

GROUP_COLUMNS = ("lang", "source")

# Each bucket is 1% wider than the previous one. Values below 1e-6 are clamped to the lowest bucket.
_BUCKET_RATIO, _SMALLEST_VALUE = 1.01, 1e-6
# Tail length is measured from a quartile to the quantile with this fraction of documents beyond it.
_TAIL_SHARE = 0.025

_SYMBOLS, _CAPITALS, _NOT_LINE_BREAK = (
    build_byte_mask(rb"[#*$%&|<>]"),
    build_byte_mask(rb"[A-Z]"),
    build_byte_mask(rb"[^\n]"),
)
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_word_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of counts that is checked for high outliers, and also for low outliers if `two_sided` is set.

    When the interquartile range (IQR) is narrow, e.g. when most documents have no repetition, the tail length is used
    as the spread. `widest_tail` caps that length so that low-quality documents cannot inflate their own threshold.
    `least_spread` is a floor for groups that also have no tail, such as copies of one text, where any slightly
    different document would otherwise be rejected.
    """

    name: str
    formula: str
    least_spread: float
    two_sided: bool = False
    widest_tail: float = math.inf


SIGNALS = (
    QualitySignal(
        "mean_word_length", "word_chars / n_words", 0.1, two_sided=True, widest_tail=0.5
    ),
    QualitySignal("symbols_per_word", "n_symbols / n_words", 0.01, widest_tail=0.04),
    QualitySignal("capital_share", "n_capitals / word_chars", 0.005, widest_tail=0.1),
    QualitySignal(
        "repeated_line_share", "n_dup_lines / n_word_lines", 0.05, widest_tail=0.17
    ),
    QualitySignal(
        "repeated_word_share", "n_repeat_words / n_words", 0.02, widest_tail=0.15
    ),
)


def measure(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Compute text statistics per row and flag `base_failed`: under 50 words, or over half in repeated trigrams.

    Words are split on ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words in any trigram that occurs more than once. The output includes `passthrough_cols`.
    """
    counts = map_texts(
        _compute_text_stats, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    )
    return (
        docs.select("doc_id", *GROUP_COLUMNS, *passthrough_cols, counts.alias("counts"))
        .selectExpr("* EXCEPT (counts)", "counts.*")
        .withColumn(
            "base_failed", expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
        )
    )


def build_signal_histograms(
    stats_df: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Count the `documents` that pass the base rules per group, `signal` and `bucket`.

    A group has at most a few thousand buckets regardless of its size. To merge sketches, union them.
    """
    signal_values = stats_df.filter("NOT base_failed").unpivot(
        list(GROUP_COLUMNS),
        [expr(signal.formula).alias(signal.name) for signal in signals],
        "signal",
        "value",
    )
    bucket = F.round(
        ln(greatest("value", lit(_SMALLEST_VALUE))) / math.log(_BUCKET_RATIO)
    ).cast("int")
    return signal_values.groupBy(*GROUP_COLUMNS, "signal", bucket.alias("bucket")).agg(
        count("*").alias("documents")
    )


def thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    spread_factor: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute each signal's `limits` per `scope`, at `spread_factor` times the spread beyond its quartiles.

    The scopes are the whole `corpus`, plus each `lang` and each `source` within a language with at least
    `min_documents`. Quartiles are used because they tolerate up to 25% outliers in a group. The spread on each
    side is the larger of the IQR and that side's tail length. Documents more than `spread_factor` times
    `widest_tail` beyond the quartiles are excluded from the tail estimates.
    """
    scope_cols = ["scope", *GROUP_COLUMNS]
    scopes_expr = "stack(3, 'source', lang, source, 'lang', lang, NULL, 'corpus', NULL, NULL) AS (scope, lang, source)"
    merged = (
        sketches.selectExpr(scopes_expr, "signal", "bucket", "documents")
        .groupBy(*scope_cols, "signal", "bucket")
        .agg(F.sum("documents").alias("documents"))
        .repartition(*scope_cols)
    )
    sketch_window = Window.partitionBy(*scope_cols, "signal")
    ranked = merged.withColumn(
        "total", F.sum("documents").over(sketch_window)
    ).withColumn(
        "share", F.sum("documents").over(sketch_window.orderBy("bucket")) / col("total")
    )
    value = F.pow(lit(_BUCKET_RATIO), col("bucket"))
    lower = col("lower")
    upper = col("upper")

    def quantile(probability: float, cdf_col: str = "share") -> Column:
        return F.min(when(col(cdf_col) >= probability, value))

    def get_setting(name: str) -> Column:
        pairs = [
            lit(part)
            for signal in signals
            for part in (signal.name, getattr(signal, name))
        ]
        return create_map(*pairs)[col("signal")]

    def compute_margin(tail: Column) -> Column:
        return spread_factor * greatest(
            upper - lower,
            least(tail, get_setting("widest_tail")),
            get_setting("least_spread"),
        )

    max_distance = spread_factor * get_setting("widest_tail")
    inlier_count = F.sum(
        when(
            value.between(lower - max_distance, upper + max_distance), col("documents")
        )
    )
    limits = struct(
        when(
            get_setting("two_sided"), lower - compute_margin(lower - col("lowest"))
        ).alias("low"),
        (upper + compute_margin(col("highest") - upper)).alias("high"),
    )
    return (
        ranked.filter((col("total") >= min_documents) | (col("scope") == "corpus"))
        .withColumns(
            {
                "lower": quantile(0.25).over(sketch_window),
                "upper": quantile(0.75).over(sketch_window),
            }
        )
        .withColumn(
            "rank",
            inlier_count.over(sketch_window.orderBy("bucket"))
            / inlier_count.over(sketch_window),
        )
        .groupBy(*scope_cols, "signal", "lower", "upper")
        .agg(
            quantile(_TAIL_SHARE, "rank").alias("lowest"),
            quantile(1 - _TAIL_SHARE, "rank").alias("highest"),
        )
        .groupBy(*scope_cols)
        .agg(map_from_entries(collect_list(struct("signal", limits))).alias("limits"))
    )


def apply_quality_thresholds(
    stats_df: DataFrame, limits: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Add `outliers`, the signals outside the limits of the most specific available scope, and the `kept` flag."""
    # Materialize so Spark has size statistics: it can broadcast a small table, or else split skewed source partitions.
    limits = materialize(limits, "thresholds")
    df = stats_df
    for scope, join_keys in (("source", GROUP_COLUMNS), ("lang", GROUP_COLUMNS[:1])):
        scope_limits = limits.filter(col("scope") == scope).select(
            struct(*join_keys).alias("key"), col("limits").alias(f"{scope}_limits")
        )
        df = df.withColumn("key", struct(*join_keys)).join(scope_limits, "key", "left")
    corpus_limits = limits.filter("scope = 'corpus'").select("limits").scalar()
    df = df.withColumn(
        "limits", coalesce("source_limits", "lang_limits", corpus_limits)
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        value = expr(signal.formula)
        limit = col("limits")[signal.name]
        return when((value < limit["low"]) | (value > limit["high"]), signal.name)

    outliers = when(col("base_failed"), array()).otherwise(
        array_compact(array(*map(flag_outlier, signals)))
    )
    return df.select(*stats_df.columns, outliers.alias("outliers")).withColumn(
        "kept", expr("NOT base_failed AND size(outliers) = 0")
    )


def assess_quality(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    spread_factor: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Evaluate each row against thresholds computed from all of `docs`, which must include `lang` and `source`.

    A null language or source forms its own group. Null and empty texts fail the base rules. Duplicate rows are
    each counted and get the same result. Values equal to a threshold pass, and ids do not affect the result.
    """
    stats_df = materialize(measure(docs), "signals")
    return apply_quality_thresholds(
        stats_df,
        thresholds(
            build_signal_histograms(stats_df, signals),
            signals,
            spread_factor,
            min_documents,
        ),
        signals,
    )


def drop_low_quality(
    docs: DataFrame, signals: Sequence[QualitySignal] = SIGNALS, **options
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged. `options` are forwarded to `thresholds`.

    Text statistics are recomputed so rows can be filtered within their partitions. Joining to materialized results
    would shuffle the whole corpus, whereas the thresholds table grows only with the number of sources.
    """
    limits = thresholds(
        build_signal_histograms(measure(docs), signals), signals, **options
    )
    return (
        apply_quality_thresholds(
            measure(docs, struct("*").alias("row")), limits, signals
        )
        .filter("kept")
        .select("row.*")
    )


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    lines = TokenizedTexts(texts, _NOT_LINE_BREAK)
    word_row_ids = words.owners()

    def count_per_row(row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, minlength=len(texts))

    def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            byte_mask.take(words.data), words.text_offsets[:-1], dtype=np.int64
        )

    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    line_row_ids = lines.owners()[has_word]
    distinct_lines = np.unique(
        factorize(lines.array())[has_word] * len(texts) + line_row_ids
    )

    # Factorize trigrams in two steps so the keys fit in 64 bits without risking hash collisions.
    word_ids = factorize(words.array())
    starts = words.shingle_starts(3)
    bigram_ids = factorize(
        (word_row_ids[starts] * len(words) + word_ids[starts]) * len(words)
        + word_ids[starts + 1]
    )
    trigram_ids = factorize(bigram_ids * len(words) + word_ids[starts + 2])
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True

    return to_struct_array(
        n_words=words.counts,
        word_chars=count_matching_bytes(NOT_SPACE & STARTS_CODE_POINT),
        n_symbols=count_matching_bytes(_SYMBOLS),
        n_dup_lines=count_per_row(line_row_ids)
        - count_per_row(distinct_lines % len(texts)),
        n_repeat_words=count_per_row(word_row_ids[is_repeated]),
        n_word_lines=count_per_row(line_row_ids),
        n_capitals=count_matching_bytes(_CAPITALS),
    )
