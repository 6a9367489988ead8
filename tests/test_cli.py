from __future__ import annotations

import pytest

from marketlake.cli import main
from marketlake.sources.landing import Landing
from marketlake.sources.pages import PAGE_SCHEMA
from tests.comparing import assert_rows
from tests.made_up import event, make_df, listing, page, sale, user, make_wire_timestamp


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    pages = [
        page(1, "users", 1, [user("u1")]),
        page(2, "listings", 1, [listing("l1", "10:00")]),
        page(
            3,
            "transactions",
            1,
            [sale("t1", "l1", "11:00"), sale("t2", "l1", "11:00", amount_eur=None)],
        ),
        page(4, "events", 1, [event("e1", "10:30")]),
    ]
    landing_dir = tmp_path_factory.mktemp("landing")
    Landing(spark, landing_dir, "json").land(make_df(spark, pages, PAGE_SCHEMA))
    return ["--landing", str(landing_dir), "--landing-format", "json"]


@pytest.fixture(scope="module")
def refreshed(landing, tmp_path_factory):
    options = [
        "--warehouse",
        str(tmp_path_factory.mktemp("warehouse")),
        "--prefix",
        "cli_",
    ]
    assert main(["refresh", *options, *landing]) == 0
    return options


def test_second_refresh_is_noop(refreshed, landing, capsys):
    assert main(["refresh", *refreshed, *landing]) == 0
    assert "Refreshed loads: none" in capsys.readouterr().out


def test_metric_can_be_queried_by_name(spark, refreshed, tmp_path):
    metric_args = [
        "sales",
        "--by",
        "category",
        "--measures",
        "sales_count",
        "--where",
        "seller_kyc=true",
    ]
    assert (
        main(["metric", *metric_args, *refreshed, "--output", str(tmp_path / "answer")])
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), [("Cycling", 2)])


@pytest.mark.parametrize(
    "command, status, printed",
    [
        (["register"], 0, "events: already registered"),
        (["dashboard"], 0, "gmv_by_kyc"),
        (["gate"], 1, "fct_transactions: skipped"),
        (
            ["freshness", "--at", make_wire_timestamp("23:00")],
            0,
            "listings: warn (13.0 hours old)",
        ),
        (["freshness", "--at", "2026-10-01"], 1, "listings: error"),
        (["metric", "sales", "--by", "colour"], 2, ""),
        (["obsolete"], 0, ""),
    ],
)
def test_exit_code_and_output_reflect_command_outcome(
    refreshed, capsys, command, status, printed
):
    assert main([*command, *refreshed]) == status
    assert printed in capsys.readouterr().out


def test_rejected_extract_is_reported_and_fails_run(land, tmp_path, capsys):
    landing = land(page(1, "listings_full", 1, []))
    options = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        "refusing_",
        "--landing",
        str(landing.folder),
    ]
    assert main(["refresh", *options]) == 1
    assert "load 1 is refused: The extract is empty" in capsys.readouterr().out
    assert main(["refresh", *options]) == 0


def test_nonexistent_warehouse_path_is_rejected(spark, tmp_path):
    assert main(["gate", "--warehouse", str(tmp_path / "typo")]) == 2
    assert not (tmp_path / "typo").exists()


def test_streaming_job_consumes_ingested_bronze_data(spark, landing, tmp_path):
    bronze_args = ["--bronze", str(tmp_path / "bronze")]
    output_path = str(tmp_path / "result")
    assert main(["ingest", *landing, *bronze_args]) == 0
    assert main(["compact", *bronze_args]) == 0
    assert (
        main(
            [
                "maintain",
                "daily-sales",
                *bronze_args,
                "--target",
                str(tmp_path / "job"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(output_path).drop("sold_date"), [("Cycling", 2, 10)])


def test_predefined_query_runs_by_name(spark, small_tables, capsys):
    assert main(["query", "gmv_per_kyc", "--data", str(small_tables)]) == 0
    assert "not verified" in capsys.readouterr().out


def test_query_parameters_are_exposed_as_cli_options(spark, small_tables, tmp_path):
    options = [
        "--cursor",
        f"{make_wire_timestamp('11:00')}|e1",
        "--size",
        "1",
        "--output",
        str(tmp_path / "page"),
    ]
    assert main(["query", "keyset_page", "--data", str(small_tables), *options]) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "page")).select("event_id", "has_more"),
        [("e2", True)],
    )
