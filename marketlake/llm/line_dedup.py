"""Deduplicate lines across documents using an incrementally updated index.

The index is a set of sorted runs of line hashes. All runs use the same bucketing, so a batch is shuffled once and
then sort-merge joined against each run; the runs themselves are shuffled only during compaction. No Python runs on
the executors.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_set,
    expr,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from marketlake.llm.frames import pack_rows, row_key, text_or_empty, unpack_rows
from marketlake.operators.joins import lookup_join
from marketlake.session import union_all
from marketlake.storage.paths import Location, StoragePath
from marketlake.storage.scratch import materialize, scratch_location
from marketlake.storage.versions import VersionedFolder

# A 128-bit hash in two halves. A single 64-bit hash would have thousands of collisions in a trillion lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high bigint, hash_low bigint, doc_id bigint"


class LineIndex:
    """An LSM-style index of sorted runs that maps each line hash to the document that keeps the line.

    Each batch adds one run at level 0. When a level reaches `fanout` runs, they are compacted into one run at the
    next level, so after n batches there are about log(n) runs and each hash has been rewritten about log(n) times.
    `min_chars` and `buckets` (by default the session's shuffle partitions) are fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        min_chars: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("Runs are compacted at least two at a time")
        # Without this, Spark ignores the sort order within buckets and re-sorts every run for every batch.
        spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        self.spark, self.fanout = spark, fanout
        self._batches = VersionedFolder(spark, location)
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._empty = {"min_chars": min_chars, "buckets": buckets, "levels": []}

    def dedup(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch as in `dedup_lines`, also dropping lines seen in earlier batches regardless of `doc_id`.

        Batch ids must be increasing. Each batch is committed atomically, and replaying one is idempotent.
        """
        lines = materialize(_hash_lines(docs, self._state()["min_chars"]), "lines")
        return _drop_duplicate_lines(docs, lines, self.admit(lines, batch_id))

    def admit(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of hashed lines and return its run: each new hash with its minimum `doc_id`."""
        if not self._batches.path(batch_id).exists():
            self._add(lines, batch_id)
        return self._scan(self._batches.path(batch_id) / "own")

    def levels(self) -> list[list[str]]:
        """Return the active runs at each level, as paths relative to the index root."""
        return self._state()["levels"]

    def obsolete(self) -> list[StoragePath]:
        """List superseded runs and orphaned staging folders for a retention job.

        Once they are deleted, only the latest batch can be replayed.
        """
        retained = (
            f"version={self._batches.latest()}/own",
            *(run for runs in self.levels() for run in runs),
        )
        superseded = [
            run
            for run in self._batches.folder.glob("version=*/{own,compacted}")
            if not run.endswith(retained)
        ]
        return [
            *self._batches.obsolete(),
            *(StoragePath(self.spark, run) for run in superseded),
        ]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the hashes in `lines` that are not yet indexed, each with its minimum `doc_id`."""
        # Aggregate before bucketing to avoid skew: each task shuffles a frequent line only once.
        new_hashes = self._bucketed(
            lines.groupBy(*_HASH_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
        )
        for runs in self.levels():
            for run in runs:
                new_hashes = new_hashes.join(
                    self._scan_by_bucket(self._batches.folder / run).hint("merge"),
                    _HASH_COLUMNS,
                    "left_anti",
                )
        return new_hashes

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        if batch_id < (self._batches.latest() or 0):
            raise ValueError(
                f"Batch {batch_id} is older than the newest batch of {self._batches.folder}"
            )
        levels, runs_to_compact, level = [*self.levels(), []], [], 0
        while len(levels[level]) + 1 >= self.fanout:
            runs_to_compact += levels[level]
            levels[level], level = [], level + 1
        levels[level].append(
            f"version={batch_id}/{'compacted' if runs_to_compact else 'own'}"
        )

        def write_runs(staging_path: StoragePath) -> None:
            self._write(self.unseen(lines), staging_path / "own")
            if runs_to_compact:
                runs = [
                    staging_path / "own",
                    *(self._batches.folder / run for run in runs_to_compact),
                ]
                self._write(
                    self._bucketed(self._scan(*runs)), staging_path / "compacted"
                )

        self._batches.publish(
            batch_id,
            write_runs,
            self._state() | {"levels": levels if levels[-1] else levels[:-1]},
        )

    def _state(self) -> dict:
        return self._batches.latest_note() or self._empty

    def _bucketed(self, hashes: DataFrame) -> DataFrame:
        return hashes.repartition(self._state()["buckets"], *_HASH_COLUMNS)

    def _write(self, run: DataFrame, folder: StoragePath) -> None:
        with self._passing_name() as table:
            writer = run.write.bucketBy(
                self._state()["buckets"], *_HASH_COLUMNS
            ).sortBy(*_HASH_COLUMNS)
            writer.saveAsTable(table, format="parquet", path=str(folder.absolute()))

    def _scan(self, *folders: StoragePath) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *map(str, folders), recursiveFileLookup=True
        )

    def _scan_by_bucket(self, folder: StoragePath) -> DataFrame:
        key = ", ".join(_HASH_COLUMNS)
        location = str(folder.absolute()).replace("\\", "\\\\").replace("'", "\\'")
        with self._passing_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._state()['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def dedup_lines(docs: DataFrame, min_chars: int = 10, n_batches: int = 4) -> DataFrame:
    """Remove lines from `text` that also occur under a lower `doc_id`; add the original `n_lines` and `n_dropped`.

    Lines are compared after trimming whitespace and lowercasing A-Z. Lines shorter than `min_chars` after trimming
    are always kept, as are repeats within the document that keeps a line. The corpus is loaded into a new
    `LineIndex` in `n_batches` id ranges; the result does not depend on the number of batches.

    Null text counts as one empty line and is returned as an empty string. Rows that share an id are not
    deduplicated against each other, and rows with a null id are neither deduplicated nor indexed. Input columns
    with the same name as an output column are replaced.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, scratch_location(spark, "line-index"), min_chars)
    lines = materialize(_hash_lines(docs, min_chars), "lines")
    quantiles = [i / n_batches for i in range(n_batches)]
    boundaries = sorted(
        set(lines.agg(percentile_approx("doc_id", quantiles, 1000)).first()[0] or [])
    )[1:]

    runs, remaining = [], lines
    for boundary in boundaries:
        runs.append(index.admit(remaining.filter(col("doc_id") < boundary), len(runs)))
        remaining = lines.filter(col("doc_id") >= boundary)
    runs.append(index.admit(remaining, len(runs)))
    return _drop_duplicate_lines(docs, lines, union_all(runs))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the line number and hash of each normalized line with at least `min_chars` characters."""
    line = col("line")
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    lowercased = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        docs.filter(col("doc_id").isNotNull())
        .select(row_key(), text_or_empty())
        .select("row_key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", btrim(line, lit(string.whitespace)))
        .filter(length(line) >= min_chars)
        .withColumn("line", lowercased)
        .select(
            "row_key",
            col("row_key.doc_id").cast("bigint").alias("doc_id"),
            "line_no",
            *(
                xxhash64(lit(hash_col), line).alias(hash_col)
                for hash_col in _HASH_COLUMNS
            ),
        )
    )


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Rebuild the texts without duplicate lines. Every key includes `doc_id`, so frequent lines cannot cause skew."""
    duplicate_lines = (
        lines.join(first_occurrences, [*_HASH_COLUMNS, "doc_id"], "left_anti")
        .groupBy("row_key")
        .agg(collect_set("line_no").alias("dropped"))
    )
    joined = lookup_join(pack_rows(docs), duplicate_lines, ["row_key"]).selectExpr(
        "row",
        "coalesce(dropped, array()) AS dropped",
        r"split(coalesce(row.text, ''), '\n') AS lines",
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    return unpack_rows(
        joined,
        text=array_join(expr(retained_lines_expr), "\n"),
        n_lines=size("lines").cast("bigint"),
        n_dropped=size("dropped").cast("bigint"),
    )
