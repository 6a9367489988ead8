"""The landing zone, where pollers write API responses for the loader.

The layout is `load_id=N/feed=NAME/*`. A load's directory must appear atomically, once all its pages are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import BATCH_BYTES
from marketlake.sources.pages import PAGE_SCHEMA
from marketlake.storage.paths import Location, StoragePath


class Landing:
    """Landed pages with schema `PAGE_SCHEMA`, stored as Parquet or JSON Lines.

    A malformed response body is an API error and is quarantined downstream. A corrupt file is a poller error and
    fails the read, because loading it partially would advance the watermark past the missing records.
    """

    def __init__(
        self, spark: SparkSession, location: Location, file_format: str = "parquet"
    ):
        self.spark = spark
        self.folder = StoragePath(spark, location)
        self.file_format = file_format

    def land(self, pages_df: DataFrame) -> Landing:
        """Write pages partitioned by load and feed, skipping loads that have already landed."""
        if existing_ids := self.load_ids():
            pages_df = pages_df.filter(
                f"load_id NOT IN ({', '.join(map(str, existing_ids))})"
            )
        staging_dir = self.folder.draft()
        pages_df.write.partitionBy("load_id", "feed").save(
            str(staging_dir), self.file_format
        )
        for load_id in staging_dir.numbered_children("load_id"):
            (staging_dir / f"load_id={load_id}").move_to(self._load_folder(load_id))
        return self

    def load_ids(self) -> list[int]:
        """Return the ids of the landed loads, oldest first."""
        return self.folder.numbered_children("load_id")

    def read(self, load_id: int | None = None) -> DataFrame:
        """Read the pages of one load, or of all loads if `load_id` is None."""
        source = self.folder if load_id is None else self._load_folder(load_id)
        reader = self.spark.read.options(mode="FAILFAST", basePath=str(self.folder))
        return reader.load(str(source), self.file_format, PAGE_SCHEMA)

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the pages as a stream, which can start before any data has landed."""
        self.folder.make_folder()
        reader = self.spark.readStream.options(
            mode="FAILFAST", maxBytesPerTrigger=batch_bytes
        )
        return reader.load(str(self.folder), self.file_format, PAGE_SCHEMA)

    def _load_folder(self, load_id: int) -> StoragePath:
        return self.folder / f"load_id={load_id}"
