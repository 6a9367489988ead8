from __future__ import annotations

import random
import time
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from marketlake.session import literal_frame, run_concurrently
from marketlake.storage import catalog
from marketlake.storage.keyed import KeyedTable
from marketlake.storage.lock import AlreadyRunningError, exclusive_run
from marketlake.storage.scratch import materialize, scratch_location
from marketlake.storage.tables import AppendTable, ReplaceTable
from marketlake.storage.versions import ConcurrentWriteError, VersionedFolder
from tests.comparing import assert_rows


def make_failing_df(spark):
    return spark.range(0, 10, 1, 2).selectExpr(
        "if(id < 9, id, raise_error('disk full')) AS id"
    )


@pytest.mark.parametrize("kind", [AppendTable, ReplaceTable])
def test_table_without_versions_is_empty(spark, tmp_path, kind):
    df = kind(spark, tmp_path / "absent", "id bigint").read()
    assert (df.dtypes, df.count()) == ([("id", "bigint")], 0)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint")
    table.append(spark.range(2), version=9)
    table.append(spark.range(50), version=9)
    table.append(spark.range(1), version=10)
    assert table.versions() == [9, 10]
    assert_rows(table.read(), [(0,), (0,), (1,)])


@pytest.mark.parametrize(
    "kind, write",
    [(AppendTable, AppendTable.append), (ReplaceTable, ReplaceTable.replace)],
)
def test_failed_or_interrupted_write_leaves_table_unchanged(
    spark, tmp_path, stop_before_publishing, kind, write
):
    table = kind(spark, tmp_path, "id bigint")
    write(table, spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        write(table, make_failing_df(spark))
    stop_before_publishing("version=2")
    with pytest.raises(InterruptedError):
        write(table, spark.range(5))
    assert_rows(table.read(), [(0,)])
    assert table.obsolete() and all(
        "_draft-" in str(folder) for folder in table.obsolete()
    )


def test_replace_does_not_affect_existing_reader(spark, tmp_path):
    table = ReplaceTable(spark, tmp_path, "id bigint")
    table.replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    table.replace(table.read().limit(0))
    assert_rows(original_df, [(0,), (1,)])
    assert_rows(table.read(before=3), [(10,), (11,)])
    assert_rows(table.read(), [])
    assert [str(folder) for folder in table.obsolete()] == [f"{tmp_path}/version=1"]


@pytest.mark.parametrize("column", ["id AS other", "array(id) AS id"])
def test_append_rejects_schema_mismatch(spark, tmp_path, column):
    with pytest.raises(AnalysisException):
        AppendTable(spark, tmp_path, "id bigint").append(
            spark.range(1).selectExpr(column)
        )


def test_slower_writer_raises_concurrent_write_error(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError):
        folder.publish(
            1,
            lambda staging_dir: folder.publish(1, note={"by": "faster"}),
            note={"by": "slower"},
        )
    assert folder.note(1) == {"by": "faster"}


def test_keyed_table_upserts_match_dict_updates_across_compactions(spark, tmp_path):
    rng, expected = random.Random(1), {}
    table = KeyedTable(spark, tmp_path, "id int, value string", ["id"], fold=2)
    for version in range(5):
        previous_state = dict(expected)
        changes = {
            rng.randrange(12): rng.choice([None, "a", f"v{version}"]) for _ in range(6)
        }
        expected |= changes
        table.upsert(literal_frame(spark, list(changes.items()), table.schema), version)
        assert_rows(table.read(), expected.items())
    assert_rows(table.read(before=4), previous_state.items())
    assert table.live_versions() == [3, 4]
    assert [str(folder)[-1] for folder in table.obsolete()] == ["0", "1", "2"]

    lookup_keys_df = literal_frame(
        spark, [(key,) for key in (1, 1, 2, 3, 99, None)], "id int"
    )
    assert_rows(
        table.read(around=lookup_keys_df),
        [item for item in expected.items() if item[0] in (1, 2, 3)],
    )
    with pytest.raises(ValueError, match="looked up by"):
        table.read(around=lookup_keys_df.toDF("value"))


def test_ordered_table_ignores_stale_upserts(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, "id int, changed int", ["id"], order=["changed"], fold=3
    )
    for rows in ([(1, 5), (1, 4), (2, 1)], [(1, 3), (2, 7)], [(2, 6)]):
        table.upsert(literal_frame(spark, rows, table.schema))
    assert_rows(table.read(before=3), [(1, 5), (2, 7)])
    assert_rows(table.read(), [(1, 5), (2, 7)])


def test_lock_is_exclusive_and_released_after_failure(spark, tmp_path):
    with pytest.raises(AlreadyRunningError), exclusive_run(
        spark, tmp_path
    ), exclusive_run(spark, tmp_path):
        pass
    with exclusive_run(spark, tmp_path):
        pass


def test_exactly_one_concurrent_run_acquires_lock(spark, tmp_path):
    locks = [exclusive_run(spark, tmp_path) for _ in range(6)]

    def try_acquire(lock):
        try:
            lock.__enter__()
        except AlreadyRunningError:
            return None
        return lock

    (acquired_lock,) = filter(
        None,
        run_concurrently(
            spark, [lambda lock=lock: try_acquire(lock) for lock in locks]
        ),
    )
    acquired_lock.__exit__(None, None, None)


def test_lock_is_renewed_while_running_and_expires_without_heartbeat(spark, tmp_path):
    with exclusive_run(spark, tmp_path, timeout_seconds=4):
        time.sleep(5)
        with pytest.raises(AlreadyRunningError), exclusive_run(
            spark, tmp_path, timeout_seconds=4
        ):
            pass

    # Simulate a killed run by creating a lease that is never released.
    VersionedFolder(spark, tmp_path).publish(
        write=lambda lease: (lease / "heartbeat").write_text("")
    )
    with pytest.raises(AlreadyRunningError), exclusive_run(spark, tmp_path):
        pass
    time.sleep(0.5)
    with exclusive_run(spark, tmp_path, timeout_seconds=0.4):
        pass


def make_fake_cluster_session(conf: dict):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_location_is_under_checkpoint_dir():
    location = scratch_location(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "step"
    )
    assert location.startswith("hdfs:///shared/marketlake-app-1/step-")


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(make_fake_cluster_session({}), "step")


def test_materialize_returns_file_backed_dataframe(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.inputFiles()
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_set_table_location_updates_location_schema_and_descriptions(
    spark, warehouse, tmp_path
):
    table_name = warehouse.name("gold", "numbers")
    widened_df = spark.range(3).selectExpr("id", "'x' AS tag")
    steps = [(spark.range(1), "it's"), (spark.range(2), "it's"), (widened_df, "a\\b")]
    for index, (df, description) in enumerate(steps):
        location = tmp_path / f"step {index}"
        df.write.parquet(str(location))
        catalog.set_table_location(
            spark, table_name, location, df.schema, description, {"id": description}
        )
        assert spark.table(table_name).orderBy("id").collect() == df.collect()
        assert spark.catalog.getTable(table_name).description == description
        assert spark.catalog.listColumns(table_name)[0].description == description


def test_set_table_location_does_not_replace_managed_table(spark, warehouse, tmp_path):
    table_name = warehouse.name("gold", "numbers")
    spark.range(2).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="managed table"):
        catalog.set_table_location(
            spark,
            table_name,
            tmp_path,
            spark.range(1).toDF("other").schema,
            "Other numbers.",
        )
    assert spark.table(table_name).count() == 2
