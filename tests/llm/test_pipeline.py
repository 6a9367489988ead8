from __future__ import annotations

import numpy as np
from pyspark.sql.functions import inline

import corpus_pipeline
from marketlake.storage.scratch import materialize
from tests.comparing import assert_rows
from tests.llm.corpus import documents, edge_case_texts, with_clashing_columns


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_corpus):
    texts = edge_case_texts() * 2
    docs = documents(
        spark, texts, [None, *range(1, len(texts) // 2)] * 2, lang=None, source=None
    )
    docs = materialize(with_clashing_columns(docs), "odd")
    results = {
        name: stage(spark, docs, str(odd_corpus))
        for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("packing").select(inline("pieces")).filter(
        "start = 0"
    ).count() == len(texts)
    assert all(result.dtypes == docs.dtypes for result in results.values())
    assert {name: len(result.toArrow()) for name, result in results.items()} == {
        "quality_rules": 6,
        "line_dedup": 36,
        "simhash_near_dedup": 12,
        "benchmark_decontamination": 20,
    }
    assert_rows(
        results["line_dedup"]
        .filter("doc_id = 14")
        .select("text", "n_chars", "N_LINES"),
        [("", 0, "extra")] * 2,
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, str(empty_corpus)).isEmpty()
