"""Tests for the ML models, including evaluation on held-out data."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from marketlake.learning.features import ATTRIBUTES
from marketlake.learning.pricing import PriceModel
from marketlake.learning.queries import (
    listing_recommendations,
    sale_price_model,
    sale_probability_model,
)
from marketlake.learning.recommending import EVENT_WEIGHTS, recommend
from marketlake.learning.selling import label_first_week_sales
from marketlake.models.lazy import Models
from marketlake.operators import sizing
from marketlake.serving.extracts import state_at
from marketlake.sources.feeds import EVENTS, LISTINGS
from marketlake.sources.raw import RawTables
from tests.comparing import assert_rows, physical_plan, collect_rows
from tests.made_up import (
    generate_edge_case_tables,
    event,
    make_df,
    listing,
    write_tables,
)


def log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sale_probability_model_meets_auc_threshold_and_beats_base_rate(
    spark, samples, scale
):
    scored = sale_probability_model(spark, samples / scale).toPandas()
    sold = scored.sold_in_week
    auc = (scored.probability.rank()[sold].mean() - (sold.sum() + 1) / 2) / (
        ~sold
    ).sum()

    labelled = label_first_week_sales(
        Models.open(spark, samples / scale).model("stg_listings")
    )
    base_rate = (
        labelled.where("created_at < '2026-09-05'")
        .selectExpr("avg(int(sold_in_week))")
        .first()[0]
    )
    loss_reduction = 1 - log_loss(sold, scored.probability) / log_loss(sold, base_rate)
    print(
        f"area under curve {auc:.3f}, log loss {loss_reduction:.1%} below the base rate's"
    )
    assert auc >= 0.55
    assert loss_reduction >= (0.03 if len(scored) >= 4000 else 0)


def test_price_model_fits_high_cardinality_brands(spark):
    null_features = [
        f"string(NULL) AS {name}" for name in ("title", *ATTRIBUTES) if name != "brand"
    ]
    columns = [
        "concat('brand ', id % 3000) AS brand",
        "exp(1 + id % 3000 / 500) AS price",
        *null_features,
    ]
    train_df = spark.range(0, 24_000, 1, 2).selectExpr(*columns)
    predictions = (
        PriceModel.fit(train_df, "price").predict(train_df.distinct()).toPandas()
    )
    assert predictions.predicted_eur.nunique() == 3000
    assert (
        np.abs(np.log(predictions.predicted_eur / predictions.price)).quantile(0.99)
        < 0.6
    )


def test_labelling_uses_first_version_and_exact_seven_day_window(spark):
    rows = [
        listing("on time", "09:00", price_eur=30.0),
        listing("on time", "09:00", status="sold", updated_at="2026-09-08T09:00:00Z"),
        listing("on time", "09:00", status="active", updated_at="2026-09-09T09:00:00Z"),
        listing("too late", "09:00", status="sold", updated_at="2026-09-08T09:00:01Z"),
        listing("corrected", "10:00", 1, status="sold"),
        listing("corrected", "10:00", 2, status="Sold", price_eur=None),
    ]
    versions = Models(lambda feed: make_df(spark, rows, LISTINGS.bronze_schema)).model(
        "stg_listings"
    )
    labelled = label_first_week_sales(versions).select(
        "listing_id", "price_eur", "sold_in_week"
    )
    assert_rows(
        labelled,
        [("on time", 30, True), ("too late", 10, False), ("corrected", None, False)],
    )


def test_future_amounts_do_not_leak_into_predictions(spark, awkward_tables, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    tables["transaction_feed"] = [
        (
            sale | {"amount_eur": 1.0}
            if sale["amount_eur"] and sale["created_at"] >= "2026-09-19"
            else sale
        )
        for sale in tables["transaction_feed"]
    ]
    original, altered = (
        dict(
            collect_rows(
                sale_price_model(spark, data_dir).select(
                    "transaction_id", "predicted_eur"
                )
            )
        )
        for data_dir in (awkward_tables, write_tables(tmp_path, **tables))
    )
    assert original and altered == pytest.approx(original)
    assert all(0 < price < 1e9 for price in original.values())


def test_predicted_prices_are_positive_without_training_data(spark, awkward_tables):
    predictions = sale_price_model(spark, awkward_tables, train_before="2000-01-01")
    assert_rows(predictions.select("predicted_eur").distinct(), [(1.0,)])


@pytest.mark.parametrize("train_before", ["2000-01-01", "2026-09-21"])
def test_probabilities_are_strictly_between_zero_and_one(
    spark, awkward_tables, train_before
):
    predictions = sale_probability_model(
        spark, awkward_tables, train_before, "2026-09-21", "2026-12-31"
    ).toPandas()
    assert (
        len(predictions)
        and predictions.probability.between(0, 1, inclusive="neither").all()
    )


@pytest.mark.parametrize(
    "query", [sale_price_model, sale_probability_model, listing_recommendations]
)
def test_empty_tables_produce_no_predictions(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()


def test_recommendations_match_brute_force_scoring(spark, samples):
    models = Models.open(spark, samples / "sf0.001")
    listings = {
        row.listing_id: row for row in models.model("listings_current").collect()
    }
    categories = {
        key: (row.category or "").strip(" ").lower() for key, row in listings.items()
    }
    interactions = {}
    for row in models.model("events").collect():
        if (
            row.user_id
            and row.listing_id in listings
            and row.event_type in EVENT_WEIGHTS
        ):
            weight, event_time = interactions.get(
                (row.user_id, row.listing_id), (0, datetime.min)
            )
            interactions[row.user_id, row.listing_id] = max(
                weight, EVENT_WEIGHTS[row.event_type]
            ), max(event_time, row.occurred_at)

    signals = [(key, 1, row.created_at) for key, row in listings.items()] + [
        (key, *v) for (_, key), v in interactions.items()
    ]
    signals = [signal for signal in signals if listings[signal[0]].status == "active"]
    latest_time = max(event_time for *_, event_time in signals)
    popularity = Counter()
    category_popularity = Counter()
    affinities = defaultdict(Counter)
    for key, weight, event_time in signals:
        decayed_weight = weight * 0.5 ** (
            (latest_time - event_time).total_seconds() / 86_400
        )
        popularity[key] += decayed_weight
        category_popularity[categories[key]] += decayed_weight
    for (user_id, key), (weight, _) in interactions.items():
        affinities[user_id][categories[key]] += weight

    recs = (
        listing_recommendations(spark, samples / "sf0.001", places=3)
        .toPandas()
        .sort_values("rank")
    )
    assert set(recs.user_id) <= set(affinities)
    for user_id, affinity in affinities.items():
        scores = {
            key: affinity[categories[key]]
            / affinity.total()
            * popularity[key]
            / category_popularity[categories[key]]
            for key in popularity
            if affinity[categories[key]]
            and (user_id, key) not in interactions
            and listings[key].seller_id != user_id
        }
        user_recs = recs[recs.user_id == user_id]
        assert list(user_recs.score) == pytest.approx(
            sorted(scores.values(), reverse=True)[:3], rel=1e-9, abs=0
        )
        assert list(user_recs.score) == pytest.approx(
            [scores[key] for key in user_recs.listing_id], rel=1e-9, abs=0
        )


def test_recommendations_beat_popularity_baseline_on_next_day_visits(spark, samples):
    raw = RawTables(spark, samples / "sf0.1")
    cutoff = "2026-09-28T00:00:00Z"
    events = Models(raw.feed).model("events")
    listings = state_at(raw.feed(LISTINGS), LISTINGS, cutoff)
    next_day = events.where(
        col("occurred_at").between("2026-09-28T00:00:01Z", "2026-09-29T00:00:00Z")
    )
    visits = next_day.select("user_id", "listing_id").distinct().toPandas()

    def count_hits(catalogue) -> int:
        return len(
            pd.merge(
                recommend(
                    events.where(col("occurred_at") <= cutoff), catalogue
                ).toPandas(),
                visits,
            )
        )

    # Putting all listings in one category removes user affinity, leaving a recent-popularity baseline.
    model_hits = count_hits(listings)
    baseline_hits = count_hits(listings.withColumn("category", lit("all")))
    print(
        f"{model_hits} recommended listings were visited, against {baseline_hits} popular ones"
    )
    assert model_hits > 1.25 * baseline_hits


def test_time_decay_applies_to_very_old_signals(spark):
    created_years = {"seen": 2026, "a": 2015, "b": 2020, "c": 2025, "d": 2026}
    listings = [
        listing(key, "10:00", created_at=f"{year}-09-01T00:00:00Z")
        for key, year in created_years.items()
    ]
    rows_by_feed = {
        LISTINGS: listings,
        EVENTS: [event("e1", "10:00", listing_id="seen")],
    }
    models = Models(lambda feed: make_df(spark, rows_by_feed[feed], feed.bronze_schema))
    recs = recommend(models.model("events"), models.model("listings_current"))
    assert_rows(recs.select("rank", "listing_id"), enumerate("dcba", 1))


def test_candidate_partition_count_scales_with_data_size(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "TASK_BYTES", 512)
    listing_exprs = [
        "'dealer' AS seller_id",
        "'active' AS status",
        "'Cycling' AS category",
    ]
    listings = spark.range(20).selectExpr(
        "string(id) AS listing_id",
        "timestamp_seconds(id) AS created_at",
        *listing_exprs,
    )
    event_exprs = ["'view' AS event_type", "timestamp_seconds(id) AS occurred_at"]
    events = spark.range(1000).selectExpr(
        "string(id) AS user_id", "string(id % 20) AS listing_id", *event_exprs
    )
    recs = recommend(events, listings, places=3)
    partition_counts = re.findall(
        r"hashpartitioning\(user_id#\d+, listing_id#\d+, (\d+)\)", physical_plan(recs)
    )
    assert partition_counts and min(map(int, partition_counts)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_rows(
        recs.selectExpr("count(*)", "count_if(int(user_id) % 20 = int(listing_id))"),
        [(3000, 0)],
    )
