"""Check that streaming jobs converge to their batch models despite out-of-order data, duplicates and restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit
from marketlake.plans.merge import MergedSalesFact
from marketlake.session import union_all
from marketlake.sources.feeds import EVENTS, LISTINGS, TRANSACTIONS, USERS
from marketlake.sources.landing import Landing
from marketlake.sources.pages import PAGE_SCHEMA
from marketlake.streaming import queries
from marketlake.streaming.ingest import PageIngestion
from marketlake.streaming.job import read_file_stream, replay
from marketlake.streaming.listings import CurrentListings, PriceHistory
from marketlake.streaming.totals import DailySalesByCategory, HourlyEngagement
from tests.comparing import assert_rows
from tests.made_up import at, event, make_df, listing, page, sale, user
from tests.observing import observed


def test_correction_can_remove_hourly_aggregate(spark, tmp_path):
    job = HourlyEngagement(spark, tmp_path)
    job.apply_batch(
        make_df(
            spark, [event("e1", "10:30", 1, event_type="bid")], EVENTS.bronze_schema
        ),
        0,
    )
    assert_rows(job.read(), [(at("10:00"), 1, 1, 1, 1, 0)])
    job.apply_batch(
        make_df(spark, [event("e1", "11:30", 2, user_id=None)], EVENTS.bronze_schema), 1
    )
    assert_rows(job.read(), [(at("11:00"), 1, 0, 1, 0, 0)])


def test_resume_fails_when_tables_exist_without_checkpoint(spark, tmp_path):
    job = CurrentListings(spark, tmp_path / "job")
    job.apply_batch(make_df(spark, [listing("l1", "10:00")], LISTINGS.bronze_schema), 0)
    (tmp_path / "feed").mkdir()
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        job.catch_up(read_file_stream(spark, tmp_path / "feed", LISTINGS.bronze_schema))


def test_late_arriving_listing_recategorizes_sale(spark, tmp_path):
    job = DailySalesByCategory(spark, tmp_path)
    batches = [
        ([sale("t1", "l1", "11:00", amount_eur=None)], [], None),
        ([], [listing("l1", "10:00")], "Cycling"),
    ]
    for batch_id, (sales, listings, category) in enumerate(batches):
        feed_dfs = make_df(spark, sales, TRANSACTIONS.bronze_schema), make_df(
            spark, listings, LISTINGS.bronze_schema
        )
        job.apply_batch(job.combine(*feed_dfs), batch_id)
        assert_rows(job.read().drop("sold_date"), [(category, 1, None)])


def test_pages_are_ingested_exactly_once_across_restarts_and_idle_runs(
    spark, tmp_path, stop_before_publishing
):
    landing = Landing(spark, tmp_path / "landing")
    job = PageIngestion(spark, tmp_path / "bronze")
    query = job.start(landing.stream(), interval="100 milliseconds")
    try:
        # The invalid record and malformed body are synthetic test data.
        first_pages = [
            page(1, "events", 1, [{}, event("e1", "10:00")]),
            page(2, "users", 1, "<h1>oops</h1>"),
        ]
        landing.land(make_df(spark, first_pages, PAGE_SCHEMA))
        # Wait twice: the first call can return after a directory listing that started before the pages landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    second_pages = [
        page(3, "events", 2, [event("e1", "10:00")]),
        page(4, "users", 2, [user("u1")]),
    ]
    landing.land(
        make_df(spark, [*second_pages, page(5, "listings_full", 2, None)], PAGE_SCHEMA)
    )
    stop_before_publishing(f"users/version={len(job.table(USERS).versions())}")
    with pytest.raises(StreamingQueryException, match="Stopped before"):
        job.catch_up(landing.stream())
    job.catch_up(landing.stream())
    versions = job.table(EVENTS).versions()
    job.catch_up(landing.stream())

    assert job.table(EVENTS).versions() == versions
    assert_rows(
        job.table(EVENTS).read().select("page_id", "item_no", "load_id"),
        [(1, 2, 1), (3, 1, 2)],
    )
    assert_rows(job.table(USERS).read().select("user_id"), [("u1",)])
    assert_rows(
        job.quarantine.read().select("page_id", "reason"),
        [(1, "missing_id"), (2, "unreadable_body")],
    )


def test_ingestion_preserves_new_and_retyped_fields_across_restart(
    spark, tmp_path, land, stop_before_publishing
):
    job = PageIngestion(spark, tmp_path / "bronze")
    # The schema drift is synthetic. The `page_id` field collides with a metadata column added by the table.
    first_items = [
        listing("l1", "10:00", photos=3, shipping={"cost_eur": 4.25}, page_id="own")
    ]
    second_items = [
        listing("l2", "11:00", photos="9+", price_eur="free"),
        listing("l3", "11:00"),
    ]
    job.catch_up(land(page(1, "listings", 1, first_items)).stream())
    landing = land(page(2, "listings", 2, second_items))
    stop_before_publishing("listings/version=1")
    with pytest.raises(StreamingQueryException, match="Stopped before"):
        job.catch_up(landing.stream())
    job.catch_up(landing.stream())
    job.catch_up(land(page(3, "users", 3, [user("u1")])).stream())

    table = job.table(LISTINGS)
    assert_rows(
        table.read_widened().select(
            "listing_id", "price_eur", "photos", "shipping__cost_eur", "page_id_2"
        ),
        [
            ("l1", "10.0", "3", 4.25, "own"),
            ("l2", "free", "9+", None, None),
            ("l3", "10.0", None, None, None),
        ],
    )
    assert_rows(
        table.read().select("page_id", "item_no", "price_eur"),
        [(1, 1, 10.0), (2, 1, None), (2, 2, 10.0)],
    )
    assert job.quarantine.read().isEmpty()


def test_replay_adds_batches_to_respect_byte_limit(spark, tmp_path):
    spark.range(0, 6000, 1, 18).write.parquet(str(tmp_path / "feed"))
    max_batch_bytes = 4 * max(
        file.stat().st_size for file in tmp_path.glob("feed/*.parquet")
    )
    row_counts = []
    stream_df = replay(
        spark, tmp_path / "feed", "id bigint", batches=2, batch_bytes=max_batch_bytes
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: row_counts.append(batch_df.count())
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert (len(row_counts), sum(row_counts)) == (5, 6000)


def make_feeds(ids_df, load_id: int) -> dict:
    """Build a DataFrame per feed with one record per `id`, timestamped `id` minutes before a fixed reference time."""
    timestamp_expr = "date_format(timestamp_seconds(1790000000 - 60 * id), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")"
    exprs_by_type = {
        "text": "format_string('x%05d', 50000 - id)",
        "money": f"{load_id}D",
        "time": timestamp_expr,
    }
    ids_df = ids_df.withColumn("load_id", lit(load_id).cast("bigint"))
    return {
        feed: ids_df.selectExpr(
            *(
                f"{exprs_by_type[field_type]} AS {name}"
                for name, field_type in feed.fields.items()
            ),
            "load_id",
        )
        for feed in (EVENTS, LISTINGS, TRANSACTIONS)
    }


def engagement_step(spark, folder, batches):
    HourlyEngagement(spark, folder).apply_batch(batches[-1][EVENTS], len(batches))


def one_listings_history_step(spark, folder, batches):
    PriceHistory(spark, folder).apply_batch(
        batches[-1][LISTINGS].withColumn("listing_id", lit("l1")), len(batches)
    )


def daily_sales_step(spark, folder, batches):
    job = DailySalesByCategory(spark, folder)
    listings_df = batches[-1][LISTINGS].withColumn("category", lit("Cycling"))
    job.apply_batch(job.combine(batches[-1][TRANSACTIONS], listings_df), len(batches))


def merge_step(spark, folder, batches):
    def stage_feed(feed):
        return union_all(batch[feed] for batch in batches).selectExpr(
            *feed.staged_columns
        )

    MergedSalesFact(spark, folder).merge(
        stage_feed(TRANSACTIONS), stage_feed(LISTINGS), through_load=len(batches)
    )


@pytest.mark.parametrize(
    "step", [engagement_step, one_listings_history_step, daily_sales_step, merge_step]
)
def test_shuffle_for_batch_with_late_row_stays_bounded_with_10x_history(
    spark, tmp_path, step
):
    shuffled_rows = []
    for history_size in (1440, 14_400):
        history = make_feeds(spark.range(0, history_size, 1, 2), load_id=1)
        batch = make_feeds(
            spark.range(-20, 0, 1, 1).union(
                spark.range(history_size - 1, history_size, 1, 1)
            ),
            load_id=2,
        )
        step(spark, tmp_path / f"job-{history_size}", [history])
        with observed(spark, tmp_path / f"log-{history_size}") as metrics:
            step(spark, tmp_path / f"job-{history_size}", [history, batch])
        shuffled_rows.append(metrics.shuffled_rows)
    # Only per-hour or per-day state may grow: the aggregates and each listing's daily boundary records.
    hours_added = (14_400 - 1440) / 60
    assert 0 < shuffled_rows[1] <= shuffled_rows[0] + hours_added
