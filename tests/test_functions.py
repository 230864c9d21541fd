"""Test column expressions on synthetic input against hand-computed values and exact decimal arithmetic."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabtally.functions.measures import log_bucket
from cabtally.functions.places import AREA_GRID, LOCATION_GRID, cell_indexes
from cabtally.functions.text import parse_count, parse_timestamp
from cabtally.functions.times import (
    clock_seconds,
    elapsed_seconds,
    seconds_of_day,
    weekday_name,
)
from cabtally.periods import Period
from cabtally.sources.trip_lines import DISTANCE, LOCATION_FIELDS, parse_fields
from tests.made_up import EDGE_NUMBER_STRINGS, EDGE_TIME_STRINGS, trip, make_trips_df


def values(df) -> list:
    return [value for (value,) in df.collect()]


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def get_grid_labels(spark, points, grid=LOCATION_GRID) -> list:
    trips = make_trips_df(spark, [trip("2016-01-01", point=point) for point in points])
    return values(trips.select(*grid.nullable_keys).select(grid.label))


def test_location_labels(spark):
    expected = {
        (40.78125, -73.96875): "(40.7813,-73.9688)",
        (40.75005, -73.99): "(40.7500,-73.9900)",
        (40.99996, -0.99996): "(41.0000,-1.0000)",
        (1e-5, -1e-5): "(0.0000,-0.0000)",
        (-0.0, 740.5): "(-0.0000,740.5000)",
        (2.0**40, -(2.0**50)): "(1099511627776.0000,-1125899906842624.0000)",
        (0.0, 0.0): None,
        (1e-60, 0.0): None,
        (1e300, 1.0): None,
        (None, 1.0): None,
        (float("nan"), 1.0): None,
    }
    assert get_grid_labels(spark, expected) == list(expected.values())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-(2.0**50), 2.0**50, width=32) | st.floats(-180, 180),
        min_size=50,
        max_size=100,
    )
)
def test_labels_round_exact_float32_value(spark, latitudes):
    for grid in (LOCATION_GRID, AREA_GRID):
        step = Decimal(10) ** -grid.decimals
        rounded = [
            Decimal(float(np.float32(latitude))).quantize(step, ROUND_HALF_UP)
            for latitude in latitudes
        ]
        expected = [
            f"({latitude:f},{Decimal(1).quantize(step)})" for latitude in rounded
        ]
        assert (
            get_grid_labels(spark, [(latitude, 1.0) for latitude in latitudes], grid)
            == expected
        )


def test_cell_indexes_round_half_away_from_zero(spark):
    trips = make_trips_df(
        spark,
        [
            trip("2016-01-01", point=point)
            for point in [(40.78125, -73.96875), (-1e-5, 180.0)]
        ],
    )
    assert trips.select(*cell_indexes()).collect() == [(407813, -739688), (0, 1800000)]


def test_time_functions_ignore_session_timezone_and_handle_midnight(spark):
    trips = make_trips_df(
        spark,
        [
            trip("2016-03-13 02:30:00", 2_400),
            trip("2016-01-02 23:50:00", 1_200),
            trip(None),
        ],
    )
    assert trips.select(
        seconds_of_day(), elapsed_seconds(), clock_seconds(), weekday_name()
    ).collect() == [
        (9_000, 2_400, 2_400, "SUNDAY"),
        (85_800, 1_200, -85_200, "SATURDAY"),
        (None, None, None, None),
    ]


def test_parses_only_valid_timestamps_in_strict_format(spark):
    valid_timestamps = ["2016-02-29 23:59:59", "2016-03-13 02:30:00"]
    parsed = make_lines_df(spark, valid_timestamps + EDGE_TIME_STRINGS).select(
        parse_timestamp(F.col("line")).cast("string")
    )
    assert values(parsed) == valid_timestamps + [None] * len(EDGE_TIME_STRINGS)


def test_parses_only_finite_ascii_decimals(spark):
    parsed = parse_fields(
        make_lines_df(spark, [f",,,,{text}" for text in EDGE_NUMBER_STRINGS]),
        [DISTANCE],
    ).dropna()
    expected = {
        ".5": 0.5,
        "5.": 5,
        "+2.10": 2.1,
        "-0": 0,
        "1.25e1": 12.5,
        "1E-2": 0.01,
        " 3.5 ": 3.5,
        "1e-60": 1e-60,
    }
    assert {line[4:]: value for line, value in parsed.collect()} == expected


def test_coordinate_parsing_avoids_double_rounding(spark):
    # The value is just above the midpoint of two floats, but lands exactly on it if parsed as a double first.
    parsed = parse_fields(
        make_lines_df(spark, [",,,,,1,1.00000005960464477539062500001"]),
        LOCATION_FIELDS,
    )
    assert parsed.first().pickup_latitude == 1 + 2**-23


def test_parse_count_accepts_only_64_bit_integers(spark):
    expected = {
        "+007": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "3.0": None,
        "４": None,
    }
    assert values(
        make_lines_df(spark, expected).select(parse_count(F.col("line")))
    ) == list(expected.values())


def test_log_bucket_is_monotonic(spark):
    sorted_values = [-1e308, -1e160, -5.0, -1e-9, 0.0, 1e-9, 0.5, 0.51, 1e160, 1e308]
    buckets = values(
        spark.createDataFrame([(value,) for value in sorted_values], "v double").select(
            log_bucket(F.col("v"), 100)
        )
    )
    assert buckets == sorted(buckets) and buckets[0] == -buckets[-1]


def test_parses_valid_periods():
    assert Period.parse("2016") == Period(date(2016, 1, 1), date(2017, 1, 1))
    assert Period.parse("2016-12") == Period(date(2016, 12, 1), date(2017, 1, 1))
    assert Period.parse("2016-02-28..2016-03-01").days == 3


@pytest.mark.parametrize(
    "text", ["16", "2016-13", "2016-01-05", "2016-02-02..2016-02-01", "soon"]
)
def test_rejects_invalid_periods(text):
    with pytest.raises(ValueError):
        Period.parse(text)
