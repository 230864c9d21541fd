"""Schemas and readers for the Parquet tables in a data folder, each stored as `NAME.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_FIELDS = (
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
)
TRIP_FIELD_TYPES = (
    "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, trip_distance double, "
    "pickup_longitude double, pickup_latitude double"
)

SCHEMAS = {
    "trips": f"trip_id bigint, {TRIP_FIELD_TYPES}",
    "trip_feed": f"message_id bigint, trip_id bigint, sent_ts timestamp_ntz, {TRIP_FIELD_TYPES}",
    "trip_files": "file_id bigint, file_name string, data_month date, delivered_ts timestamp_ntz",
    "trip_lines": "file_id bigint, line_no bigint, line string",
    "count_lines": "run_id bigint, line_no bigint, kind string, data_month date, line string",
}

# Cap the micro-batch size so that little work is lost if a job is interrupted while processing a backlog.
BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def read_parquet_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream existing and new Parquet files from a folder or glob, using the schema of `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(path)
    )


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's files as a stream."""
    # The braces make the path a glob, which lets the streaming source accept a single file as well as a folder.
    return read_parquet_stream(
        spark, f"{data_dir}/{{{table_name}.parquet}}", table_name
    )
