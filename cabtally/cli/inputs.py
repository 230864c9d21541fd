"""Reader for the trip table passed to a command."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.sinks.stored_table import read_latest_commit, read_stored_table


def read_trip_input(spark: SparkSession, path: str) -> DataFrame:
    """Read trips from a Parquet table or a stored table.

    If `trip_id` is missing, trips loaded from files get a surrogate key hashed from `file_id` and `line_no`.
    """
    trips_df = (
        read_stored_table(spark, path)
        if read_latest_commit(spark, path)["version"]
        else spark.read.parquet(path)
    )
    if "trip_id" not in trips_df.columns and {"file_id", "line_no"} <= set(
        trips_df.columns
    ):
        return trips_df.withColumn("trip_id", F.xxhash64("file_id", "line_no"))
    return trips_df
