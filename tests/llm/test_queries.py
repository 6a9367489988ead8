"""Test the built-in queries against their equivalent SQL and on empty tables."""

from __future__ import annotations

import duckdb
import pytest

from marketlake.catalogue import get_equivalent_sql
from marketlake.llm import queries
from marketlake.llm.tables import SCHEMAS
from marketlake.session import run_concurrently
from tests.comparing import assert_rows

EXACT_QUERIES = [
    queries.line_dedup,
    queries.benchmark_decontamination,
    queries.quality_rules,
]
OTHER_QUERIES = [
    queries.quality_classifier,
    queries.simhash_near_dedup,
    queries.substring_dedup,
    queries.harmonic_packing,
    queries.token_records,
]


@pytest.fixture
def sample_corpus(samples):
    return samples / "sf0.001"


@pytest.mark.parametrize("tables", ["sample_corpus", "odd_corpus"])
@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_equivalent_sql(spark, request, query, tables):
    corpus_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.execute(get_equivalent_sql(query))
        result = query(spark, corpus_dir)
        assert result.columns == [column[0] for column in expected.description]
        assert_rows(result, expected.fetchall())


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    tasks = [
        lambda query=query: query(spark, empty_corpus).collect()
        for query in EXACT_QUERIES + OTHER_QUERIES
    ]
    assert not any(run_concurrently(spark, tasks))
