"""Train a text-only classifier on labelled documents and use it to score the corpus."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from marketlake.llm.frames import to_list_array, map_texts, text_or_empty
from marketlake.llm.network import MLPClassifier, fit_mlp
from marketlake.llm.word_vectors import (
    MAX_SPELLING_ROWS,
    learn_packed_vectors,
    pool_word_vectors,
)
from marketlake.storage.scratch import materialize


@dataclass(frozen=True)
class TextClassifier:
    """An MLP over pooled word vectors, which are broadcast to the executors as a size-bounded table."""

    word_vectors: Broadcast
    network: MLPClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the calibrated probability of label 1.

        Null text is treated as empty, and identical texts get the same score.
        """
        vectors, network = self.word_vectors, self.network
        probability = map_texts(
            lambda texts: pa.array(
                network.probabilities(pool_word_vectors(texts, vectors.value))
            ),
            "double",
        )
        # Round because the last digits of a matrix product vary with the batch size.
        return docs.withColumn("score", F.round(probability, 9))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = 20_000,
    dimensions: int = 32,
    rows_per_word: int = 16,
    max_rows: int = MAX_SPELLING_ROWS,
) -> TextClassifier:
    """Train word vectors on all of `docs`, then fit the MLP on at most `max_labelled` labelled documents.

    `labels` has `doc_id` and a 0/1 column named by `label_col`. Sampling is deterministic, based on a hash of the
    id, and only the sample's pooled vectors are collected. Ids with null or conflicting labels, or with no matching
    document, are excluded; duplicate rows count once. With no labels, every score is 0.5.
    `dimensions`, `rows_per_word` and `max_rows` size the broadcast table, as in `learn_word_vectors`.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        learn_packed_vectors(docs, dimensions, rows_per_word, max_rows)
    )
    n_features = pool_word_vectors(pa.array([""]), vectors.value).shape[1]

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            pool_word_vectors(texts, vectors.value).ravel(), [n_features] * len(texts)
        )

    sample = materialize(
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled),
        "labelled",
    )
    examples = (
        docs.select("doc_id", text_or_empty())
        .join(broadcast(sample), "doc_id")
        .select(
            "doc_id",
            "label",
            map_texts(extract_features, "array<float>").alias("features"),
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    return TextClassifier(
        vectors, fit_mlp(feature_matrix, examples["label"].to_numpy())
    )
