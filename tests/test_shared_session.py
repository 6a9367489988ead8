"""Check that jobs also work when run sequentially in a shared SparkSession."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count_distinct

from marketlake.learning.queries import sale_price_model, sale_probability_model
from marketlake.plans.queries import listings_scd2_snapshot


@pytest.mark.parametrize(
    "query, result",
    [(sale_price_model, "predicted_eur"), (sale_probability_model, "probability")],
)
def test_models_predict_after_snapshot_job_in_same_session(
    spark, sample_tables, query, result
):
    assert not listings_scd2_snapshot(spark, sample_tables).isEmpty()
    assert query(spark, sample_tables).agg(count_distinct(result)).first()[0] > 1
