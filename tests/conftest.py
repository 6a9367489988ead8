from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from marketlake.operators import joins, sizing
from marketlake.plans.warehouse import Warehouse
from marketlake.session import build_session
from marketlake.sources.landing import Landing
from marketlake.sources.pages import PAGE_SCHEMA
from marketlake.storage.paths import StoragePath
from tests import made_up
from tests.observing import observed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(samples) -> Path:
    return samples / "sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> Path:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_tables(tmp_path_factory) -> Path:
    return made_up.write_tables(
        tmp_path_factory.mktemp("small"), **made_up.small_marketplace()
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, tmp_path / "warehouse", prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes pages to the test's landing zone and returns the landing zone."""
    return lambda *pages: Landing(spark, tmp_path / "landing").land(
        made_up.make_df(spark, list(pages), PAGE_SCHEMA)
    )


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Inject a one-time failure just before the job publishes a directory whose path has the given suffix."""
    suffixes = []
    original_move_to = StoragePath.move_to

    def move_or_fail(staging_path: StoragePath, target: StoragePath) -> bool:
        for suffix in suffixes:
            if str(target).endswith(suffix):
                suffixes.remove(suffix)
                raise InterruptedError(f"Stopped before {suffix}")
        return original_move_to(staging_path, target)

    monkeypatch.setattr(StoragePath, "move_to", move_or_fail)
    return suffixes.append


@pytest.fixture(params=["keys broadcast", "too many keys to broadcast"])
def either_lookup(request, monkeypatch):
    """Run the test with and without broadcasting the batch keys used to filter a table."""
    if request.param != "keys broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def settings(spark):
    """Override Spark session settings and restore them after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def memory_growth(spark, settings, monkeypatch, tmp_path):
    """Measure the growth factor of a job's peak task memory when its input, a Parquet table of IDs, grows 10x."""
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(sizing, "TASK_BYTES", 64 * 1024)

    def measure_peak_memory(job, n_rows: int) -> int:
        spark.range(0, n_rows, 1, 2).write.parquet(
            path := str(tmp_path / f"ids {n_rows}")
        )
        with observed(spark, tmp_path / f"log{n_rows}") as metrics:
            job(spark.read.parquet(path), n_rows)
        return metrics.task_memory

    return lambda job: measure_peak_memory(job, 600_000) / measure_peak_memory(
        job, 60_000
    )
