"""Ingestion and data quality checks for raw trip files.

All jobs read their lines from the `trip_lines` table or, through `read_lines`, from text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtally import paths
from cabtally.functions.times import month_start
from cabtally.operators.aggregates import sum_columns
from cabtally.operators.lookups import LookupTable
from cabtally.session import create_empty_df
from cabtally.sinks.folders import read_back, replace_table
from cabtally.sources.deliveries import (
    DELIVERY_ORDER,
    DeliverySource,
    TableDeliverySource,
)
from cabtally.sources.tables import read_table
from cabtally.sources.text_files import is_header, number_lines, skip_headers
from cabtally.sources.trip_lines import (
    ALL_FIELDS,
    PICKUP,
    data_lines,
    extract_raw_fields,
    has_valid_fields,
    parse_fields,
)
from cabtally.workspace import make_temp_path

# The partition directory where Spark writes rows with a null `pickup_month`.
_NULL_MONTH_PARTITION = "pickup_month=__HIVE_DEFAULT_PARTITION__"


def parse_trips(lines: DataFrame) -> DataFrame:
    """Parse each line with a valid pickup time into a trip. Other fields are null if they cannot be parsed."""
    trips = parse_fields(data_lines(lines)).where(has_valid_fields([PICKUP]))
    return trips.drop("line").withColumn("pickup_month", month_start())


def load_trip_table(lines: DataFrame, table_path: str, rejected_path: str) -> DataFrame:
    """Overwrite `table_path` with the typed trips, partitioned by pickup month, and return the table.

    Each line is parsed once and there is no shuffle: an input file mostly covers one month, so each
    task already writes few files. Lines without a valid pickup time go to the null partition in the
    same write, with their raw text in `undated_line`. That partition is copied to `rejected_path`
    and then renamed so that Spark ignores it on read.
    """
    spark = lines.sparkSession
    paths.validate_output_paths(lines, table_path, rejected_path)
    lines = number_lines(lines)
    derived_cols = {
        "undated_line": F.when(~has_valid_fields([PICKUP]), F.col("line")),
        "pickup_month": month_start(),
    }
    parsed = parse_fields(data_lines(lines)).withColumns(derived_cols).drop("line")
    replace_table(parsed, table_path, ["pickup_month"])

    if paths.exists(
        spark, null_partition_path := f"{table_path}/{_NULL_MONTH_PARTITION}"
    ):
        rejected_lines = read_back(parsed, null_partition_path).withColumnRenamed(
            "undated_line", "line"
        )
        replace_table(rejected_lines.select(*lines.columns), rejected_path)
        paths.rename(spark, null_partition_path, f"{table_path}/_undated")
    else:
        replace_table(create_empty_df(spark, lines.schema), rejected_path)
    return read_back(parsed.drop("undated_line"), table_path)


def validate_trips(lines: DataFrame, rejected_path: str) -> DataFrame:
    """Write invalid lines unchanged to `rejected_path` and return one row per invalid field.

    An invalid field is `missing` if absent or empty, otherwise `malformed`. A blank line has all five fields missing.
    """
    lines = number_lines(lines)
    invalid_lines = (
        parse_fields(skip_headers(lines))
        .where(~has_valid_fields(ALL_FIELDS))
        .select(*lines.columns)
    )
    replace_table(invalid_lines, rejected_path)
    checks = (
        F.struct(
            F.lit(field.name).alias("field"),
            F.nullif(field.name, F.lit("")).alias("raw_value"),
            field.in_range(field.parse(F.col(field.name))).isNull().alias("is_bad"),
        )
        for field in ALL_FIELDS
    )
    check_results = extract_raw_fields(read_back(invalid_lines, rejected_path)).select(
        "file_id", "line_no", F.inline(F.array(*checks))
    )
    error_type = (
        F.when(F.isnull("raw_value"), "missing").otherwise("malformed").alias("problem")
    )
    return check_results.where("is_bad").select(
        "file_id", "line_no", "field", error_type, "raw_value"
    )


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per listed file with a missing-header flag and counts of invalid and out-of-month lines.

    `loses_first_trip` is true if the line that every job skips as a header is actually a trip record.
    """
    is_data = ~is_header(lines)
    monthly_stats = (
        parse_fields(lines)
        .withColumn("data_pickup", F.when(is_data, F.col("pickup_ts")))
        .groupBy("file_id", month_start("data_pickup").alias("pickup_month"))
        .agg(
            F.bool_or(~is_data & has_valid_fields([PICKUP])).alias("loses_first_trip"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & ~has_valid_fields(ALL_FIELDS)).alias("bad_lines"),
            F.min("data_pickup").alias("first_pickup"),
            F.max("data_pickup").alias("last_pickup"),
        )
    )
    outside_month_count = F.when(
        F.col("pickup_month") != F.trunc("data_month", "month"), F.col("data_lines")
    )
    return (
        files.join(monthly_stats, "file_id", "left")
        .groupBy("file_id", "file_name")
        .agg(
            F.bool_or("loses_first_trip").alias("loses_first_trip"),
            *sum_columns("data_lines", "bad_lines"),
            F.sum(outside_month_count.when(F.isnotnull("data_month"), 0)).alias(
                "outside_month"
            ),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
        .fillna({"loses_first_trip": False, "data_lines": 0, "bad_lines": 0})
    )


def redelivery_changes(deliveries: DeliverySource) -> DataFrame:
    """Return the lines whose occurrence count differs between consecutive deliveries of a file.

    Lines are compared by exact text, ignoring order. Only redelivered files are read.
    """
    previous_file_id = F.lag("file_id").over(
        Window.partitionBy("file_name").orderBy(*DELIVERY_ORDER)
    )
    pairs = deliveries.files.select(
        F.col("file_id").alias("later_file_id"),
        previous_file_id.alias("previous_file_id"),
    )
    # An intermediate delivery belongs to two pairs: as the later file in one and the previous file in the next.
    pair_files = pairs.dropna().withColumn(
        "file_id", F.explode(F.array("later_file_id", "previous_file_id"))
    )
    pair_lookup = LookupTable(pair_files, ["file_id"])
    lines = skip_headers(
        deliveries.lines_of(pair_lookup.rows.select("file_id").distinct())
    )
    is_later = F.col("file_id") == F.col("later_file_id")
    return (
        pair_lookup.attach(lines)
        .groupBy("later_file_id", "previous_file_id", "line")
        .agg(
            F.count_if(~is_later).alias("copies_before"),
            F.count_if(is_later).alias("copies_after"),
        )
        .where(F.col("copies_before") != F.col("copies_after"))
        .withColumnRenamed("later_file_id", "file_id")
    )


def load_trip_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw lines into a typed table partitioned by month and return it."""
    base_path = make_temp_path(spark, "loaded-trips")
    return load_trip_table(
        read_table(spark, data_dir, "trip_lines"),
        f"{base_path}/trips",
        f"{base_path}/rejected",
    )


def validate_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid field in the raw lines, for the data providers to correct."""
    return validate_trips(
        read_table(spark, data_dir, "trip_lines"), make_temp_path(spark, "faulty-lines")
    )


def audit_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each delivered file."""
    return audit_files(
        read_table(spark, data_dir, "trip_files"),
        read_table(spark, data_dir, "trip_lines"),
    )


def redelivery_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-level changes in each redelivered file."""
    files = read_table(spark, data_dir, "trip_files")
    lines = read_table(spark, data_dir, "trip_lines")
    return redelivery_changes(TableDeliverySource(files, lines))
