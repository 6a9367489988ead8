from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from marketlake.llm.line_dedup import LineIndex, dedup_lines
from tests.comparing import assert_rows, get_file_mtimes, physical_plan
from tests.llm.corpus import documents, with_clashing_columns


def test_dedup_keeps_line_in_lowest_doc_id_including_edge_cases(spark, long_text):
    rows = [
        (
            5,
            "  SHARED Line One\t\nshort\nown line of five\nshared line one",
            "short\nown line of five",
            4,
            2,
        ),
        (
            2,
            "shared line one\nshort\nShared line one",
            "shared line one\nshort\nShared line one",
            3,
            0,
        ),
        (
            7,
            "ÄÄÄÄÄÄÄÄÄÄ\n123456789\n1234567890",
            "ÄÄÄÄÄÄÄÄÄÄ\n123456789\n1234567890",
            3,
            0,
        ),
        (8, "ääääääääää\n123456789\n1234567890\n", "ääääääääää\n123456789\n", 4, 1),
        (9, "shared line one", "", 1, 1),
        (9, "shared line one", "", 1, 1),
        (9, "another text, same id\nshared line one", "another text, same id", 2, 1),
        (
            None,
            "shared line one\nown line of five",
            "shared line one\nown line of five",
            2,
            0,
        ),
        (10, None, "", 1, 0),
        (11, long_text, long_text, 16_667, 0),
        (
            12,
            f"{long_text}\nonly the end is new",
            "only the end is new",
            16_668,
            16_667,
        ),
    ]
    docs = with_clashing_columns(
        documents(spark, [row[1] for row in rows], [row[0] for row in rows], lang=None)
    )
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped"]
    assert_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped", "row"),
        [(r[0], *r[2:], "extra") for r in rows],
    )
    assert "Python" not in physical_plan(result)


def test_index_builds_levelled_sorted_runs_and_recovers_from_failure(
    spark, tmp_path, stop_before_publishing
):
    def make_batch(batch_id):
        """Build a batch. Later batches get lower doc IDs, so only batch order can decide which one keeps a line."""
        return documents(
            spark,
            [f"line of batch {batch_id}\nline of batch {batch_id // 2}"],
            [100 - batch_id],
        )

    index, run_counts = (
        LineIndex(spark, tmp_path / "it's here", fanout=2, buckets=2),
        [],
    )
    for batch_id in range(4):
        if batch_id == 3:
            stop_before_publishing("version=3")
            with pytest.raises(InterruptedError):
                index.dedup(make_batch(3), 3)
            index = LineIndex(spark, tmp_path / "it's here", fanout=2, buckets=5)
        assert index.dedup(make_batch(batch_id), batch_id).first()["n_dropped"] == (
            batch_id > 0
        )
        run_counts.append([len(runs) for runs in index.levels()])
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1]]
    orphaned_staging_dir, *superseded_runs = map(str, index.obsolete())
    assert "_draft-" in orphaned_staging_dir
    assert {run.rpartition("=")[2] for run in superseded_runs} == {
        "0/own",
        "1/own",
        "1/compacted",
        "2/own",
    }

    buckets = [
        pq.read_table(file)
        for file in (tmp_path / "it's here" / index.levels()[2][0]).glob("*.parquet")
    ]
    assert len(buckets) <= 2 and sum(map(len, buckets)) == 4
    assert all(bucket == bucket.sort_by("hash_high") for bucket in buckets)

    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows(index.dedup(make_batch(2), 2).select("text"), [("line of batch 2",)])
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]

    lines_df = spark.range(9).selectExpr(
        "id AS hash_high", "-id AS hash_low", "id AS doc_id"
    )
    plan = physical_plan(index.unseen(lines_df))
    join_subtree = plan[plan.index("SortMergeJoin") :].splitlines()
    assert "LeftAnti" in join_subtree[0] and "Bucketed: true" in join_subtree[-1]
    index_side = [
        line for line in join_subtree[1:] if not line.lstrip().startswith(":")
    ]
    assert not any("Exchange" in line or "Sort" in line for line in index_side)
