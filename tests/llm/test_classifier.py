from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlake.llm.classifier import fit_classifier
from marketlake.llm.network import fit_temperature, fit_mlp
from marketlake.llm.queries import quality_classifier
from marketlake.llm.word_vectors import learn_word_vectors, pool_word_vectors
from marketlake.session import literal_frame
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels = pq.read_table(sample_tables / "labels.parquet").to_pandas()
    scored = quality_classifier(spark, sample_tables).toArrow().to_pandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )

    holdout = scored[scored.held_out].merge(labels)
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.85
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.03

    holdout_mask = labels.doc_id.isin(holdout.doc_id)
    labels.loc[holdout_mask, "quality"] = 1 - labels.quality[holdout_mask]
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pq.read_table(sample_tables / "documents.parquet").to_pandas()
    docs.assign(lang="xx", source="other").to_parquet(tmp_path / "documents.parquet")
    assert_rows(
        quality_classifier(spark, tmp_path),
        list(scored.itertuples(index=False, name=None)),
    )


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [
        f"{generate_text(seed, 1)} {word} {generate_text(seed + 50, 1)}"
        for seed in range(40)
        for word in ("cat", "dog")
    ]
    texts += [
        f"{generate_text(seed, 1)} tax {generate_text(seed + 50, 1)}"
        for seed in range(100, 140)
    ]
    embeddings = learn_word_vectors(documents(spark, texts))
    assert np.array_equal(
        embeddings, learn_word_vectors(documents(spark, texts[::-1], partitions=1))
    )
    cat, dog, tax = pool_word_vectors(pa.array(["cat", "dog", "tax"]), embeddings)[
        :, :32
    ]
    assert cat @ dog > 0.99 and cat @ tax < 0.5

    long_vec, short_vec = pool_word_vectors(
        pa.array(["cat " * 30_000 + "tax " * 10_000, "cat cat cat tax"]), embeddings
    )[:, :64]
    assert long_vec == pytest.approx(short_vec, abs=1e-3)


def test_rare_words_have_distinct_vectors_up_to_max_rows(spark):
    texts = [generate_text(seed, 1000) for seed in range(30)]
    docs = documents(spark, texts)
    words = pa.array(sorted(set(" ".join(texts).split())))

    def count_distinct_vectors(**kwargs):
        return len(
            np.unique(
                pool_word_vectors(words, learn_word_vectors(docs, **kwargs))[:, :32],
                axis=0,
            )
        )

    assert count_distinct_vectors() > 0.9 * len(words)
    assert count_distinct_vectors(max_rows=1000) == 1000


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    model = fit_mlp(features[:1000], labels[:1000])
    assert ((model.probabilities(features[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark, long_text):
    texts = [*edge_case_texts(), long_text, "repeated", "repeated"]
    docs = with_clashing_columns(
        documents(spark, texts, [None, *range(1, len(texts) - 2), 77, 77])
    )
    rows = [(3, 1), (3, 1), (77, 1), (4, 0), (4, 1), (5, None), (None, 0), (999, 0)]
    labels_df = with_clashing_columns(
        literal_frame(spark, rows, "doc_id bigint, quality int")
    )
    scored_df = fit_classifier(docs, labels_df).score(docs)
    assert scored_df.columns == docs.columns
    assert collect_rows(scored_df.select("score")) == [(0.75,)] * len(texts)
    assert fit_classifier(docs, labels_df, max_labelled=1).score(docs).first()[
        "score"
    ] == pytest.approx(2 / 3)
