"""Parse the lines of raw trip files into typed records.

Lines are split on every comma, with no quote handling, and fields are selected by position. A job
validates only the fields it needs. The functions accept any DataFrame with a `line` column; its other
columns identify the line's source and are preserved if the line is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtally.functions.evaluation import pushdown_barrier
from cabtally.functions.measures import is_finite
from cabtally.functions.text import parse_decimal, parse_timestamp
from cabtally.operators.aggregates import AggregationSpec
from cabtally.sources.screening import ParseResult, unreadable_line_error
from cabtally.sources.text_files import skip_headers
from cabtally.workspace import store


@dataclass(frozen=True)
class Field:
    """A trip file field: its column name, zero-based position in the line, and data type."""

    name: str
    position: int
    data_type: str

    @property
    def is_time(self) -> bool:
        return self.data_type == "timestamp_ntz"

    def parse(self, text: Column) -> Column:
        return (
            parse_timestamp(text)
            if self.is_time
            else parse_decimal(text, self.data_type)
        )

    def in_range(self, value: Column) -> Column:
        """Return `value`, or null if it is a number outside the finite 32-bit float range."""
        return value if self.is_time else F.when(is_finite(value.cast("float")), value)


# The layout of a trip file. The other fields are never read.
PICKUP = Field("pickup_ts", 1, "timestamp_ntz")
DROPOFF = Field("dropoff_ts", 2, "timestamp_ntz")
DISTANCE = Field("trip_distance", 4, "double")
LONGITUDE = Field("pickup_longitude", 5, "double")
LATITUDE = Field("pickup_latitude", 6, "double")
DROPOFF_POINT = (
    Field("dropoff_longitude", 9, "float"),
    Field("dropoff_latitude", 10, "float"),
)

ALL_FIELDS = (PICKUP, DROPOFF, DISTANCE, LONGITUDE, LATITUDE)
# Locations are derived from floats. Parse directly to float, since going through a double rounds twice.
LOCATION_FIELDS = (
    PICKUP,
    replace(LONGITUDE, data_type="float"),
    replace(LATITUDE, data_type="float"),
)


def data_lines(lines: DataFrame) -> DataFrame:
    """Filter out each file's header and any blank lines."""
    return skip_headers(lines).where(F.ltrim("line") != "")


def extract_raw_fields(
    lines: DataFrame, fields: Sequence[Field] = ALL_FIELDS
) -> DataFrame:
    """Add each field as a raw string column; null where the line has too few fields."""
    parts = F.split("line", ",", max(field.position for field in fields) + 2)
    raw_cols = (F.get("_parts", field.position).alias(field.name) for field in fields)
    return lines.withColumn("_parts", parts).select(*lines.columns, *raw_cols)


def parse_fields(lines: DataFrame, fields: Sequence[Field] = ALL_FIELDS) -> DataFrame:
    """Add each field as a typed column; null where it is missing or malformed."""
    parsed_df = extract_raw_fields(lines, fields).withColumns(
        {f.name: f.parse(F.col(f.name)) for f in fields}
    )
    return parsed_df.select(
        *lines.columns,
        pushdown_barrier(*(f.in_range(F.col(f.name)).alias(f.name) for f in fields)),
    )


def has_valid_fields(fields: Sequence[Field]) -> Column:
    """Return a predicate that is true where `parse_fields` successfully parsed all `fields`."""
    return reduce(and_, (F.isnotnull(field.name) for field in fields))


def summarize_lines(
    lines: DataFrame,
    agg_spec: AggregationSpec,
    required: Sequence[Field],
    expected: Sequence[Field] = (),
    optional: Sequence[Field] = (),
    strict: bool = False,
) -> ParseResult:
    """Aggregate trips from headerless lines, rejecting lines with an invalid `required` or `expected` field.

    Both outputs come from one scan: each rejected line passes through the aggregation as its own group.
    If its required fields are valid, it is also aggregated, into a separate row that the caller must merge
    with the others. With `strict`, the first invalid line fails the job, even if `agg_spec` would filter it out.
    """
    is_valid = has_valid_fields([*required, *expected])
    trips = parse_fields(lines, [*required, *expected, *optional])
    if strict:
        parse_error = unreadable_line_error(
            ", ".join(field.name for field in (*required, *expected)), lines.columns
        )
        trips = trips.where(F.when(is_valid, True).otherwise(parse_error))
    is_included = has_valid_fields(required) & agg_spec.wanted
    rejected_cols = [
        F.when(~is_valid, F.col(name)).alias(name) for name in lines.columns
    ]
    grouped = trips.where(~is_valid | agg_spec.wanted).groupBy(
        *agg_spec.keys, is_included.alias("_counts"), *rejected_cols
    )
    # Columnar storage lets later reads of the aggregates skip the text of the rejected lines.
    aggregated_df = store(grouped.agg(*agg_spec.aggregates))
    return ParseResult(
        accepted=agg_spec.finish(
            aggregated_df.where("_counts").drop("_counts", *lines.columns)
        ),
        rejected=aggregated_df.where(F.isnotnull("line")).select(*lines.columns),
    )
