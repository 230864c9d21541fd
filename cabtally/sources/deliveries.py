"""Sources that list delivered trip files and read only those a job still needs to process."""

from __future__ import annotations

from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.functions.times import EPOCH, add_seconds
from cabtally.operators.lookups import LookupTable
from cabtally.paths import escape_glob_path, list_files
from cabtally.sources.text_files import read_lines

# Sort key that orders deliveries with the same file name from earliest to latest.
DELIVERY_ORDER = ("delivered_ts", "file_id")

# Use an IN filter for up to this many file IDs, so predicate pushdown can skip other files' lines.
NAMED_FILES = 1_000


class DeliverySource(Protocol):
    """A source of delivered files."""

    files: DataFrame
    """One row per delivery: `file_id`, `file_name`, `data_month` and `delivered_ts`."""

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Read the lines of a subset of `self.files`. Numbering can cost a scan, so it is left to `number_lines`."""


class TableDeliverySource:
    """A delivery source backed by the `trip_files` and `trip_lines` tables."""

    def __init__(self, files: DataFrame, lines: DataFrame) -> None:
        self.files = files
        self._lines = lines

    def lines_of(self, files: DataFrame) -> DataFrame:
        file_ids_df = files.select("file_id")
        collected_ids = [file_id for (file_id,) in file_ids_df.take(NAMED_FILES + 1)]
        if len(collected_ids) <= NAMED_FILES:
            return self._lines.where(F.col("file_id").isin(collected_ids))
        return LookupTable(file_ids_df, ["file_id"]).attach(self._lines, "left_semi")


class FolderDeliverySource:
    """A delivery source backed by text files listed recursively under a folder or glob.

    `file_id` is the file's URI, `delivered_ts` is its modification time, and `data_month` is the month
    declared by a `yyyy-MM` in its name. A corrected file has the same name in another subfolder.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        mtime_by_uri = list_files(spark, path)
        self.uris = list(mtime_by_uri)
        rows = [
            (uri, unquote(uri.rpartition("/")[2]), mtime)
            for uri, mtime in mtime_by_uri.items()
        ]
        listing_df = spark.createDataFrame(
            rows, "file_id string, file_name string, modified bigint"
        )
        self.files = listing_df.select(
            "file_id",
            "file_name",
            F.regexp_extract("file_name", r"(?<!\d)\d{4}-\d\d(?!\d)", 0)
            .try_cast("date")
            .alias("data_month"),
            add_seconds(EPOCH, (F.col("modified") / 1000).cast("decimal(18,3)")).alias(
                "delivered_ts"
            ),
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        # Spark holds a scan's file listing on the driver anyway, so collecting these paths is safe.
        paths = [escape_glob_path(uri) for (uri,) in files.select("file_id").collect()]
        return read_lines(files.sparkSession, paths)
