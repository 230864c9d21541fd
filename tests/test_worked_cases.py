"""Check each family of analyses against hand-calculated results on small synthetic trip datasets."""

from __future__ import annotations

import math
from datetime import date, datetime

from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.plans import demand, distributions, flows, history, layouts, locations
from cabtally.sources.tables import TRIP_FIELDS
from tests.comparing import assert_same_rows
from tests.made_up import make_df, trip, make_trips_df

JANUARY = date(2016, 1, 1)
NORTH, SOUTH = (2.0, 1.0), (1.0, 1.0)


def lines_of(spark, lines: list[str]):
    return make_df(
        spark, "trip_lines", [(1, line_no, line) for line_no, line in enumerate(lines)]
    )


def test_busiest_weekday_can_differ_by_total_and_daily_average(spark):
    trips_df = make_trips_df(
        spark, [trip("2016-01-01")] * 10 + [trip("2016-01-04")] * 9 + [trip(None)]
    )
    expected = [
        (JANUARY, "FRIDAY", 10, 5, 2.0, True, False),
        (JANUARY, "MONDAY", 9, 4, 2.25, False, True),
    ]
    assert_same_rows(demand.busiest_weekdays(trips_df), expected)


def test_daily_trend_lookback_includes_days_before_period(spark):
    trips_df = make_trips_df(
        spark, [trip("2015-12-26")] * 7 + [trip("2016-01-01")] * 14
    )
    expected = [(JANUARY, 14, 3.0, 14, 14), (date(2016, 1, 2), 0, 2.0, -7, 14)]
    assert_same_rows(
        demand.daily_trend(trips_df, Period(JANUARY, date(2016, 1, 3))), expected
    )


def test_back_to_back_trips_do_not_overlap(spark):
    trips = [
        trip("2016-01-01 00:10", 600),
        trip("2016-01-01 00:20", 3_000),
        trip("2016-01-01 01:05", 60),
    ]
    hourly_df = demand.trips_under_way(make_trips_df(spark, trips), DEFAULT_YEAR).where(
        "peak_trips > 0"
    )
    assert_same_rows(
        hourly_df,
        [(datetime(2016, 1, 1, 0), 1, 3_000), (datetime(2016, 1, 1, 1), 2, 660)],
    )


def test_distance_percentiles_and_trimmed_means(spark):
    distances = [*map(float, range(1, 100)), 5_050.0, math.nan, None]
    trips_df = make_trips_df(
        spark, [trip("2016-01-09", None, distance) for distance in distances]
    )
    expected = [(JANUARY, "distance", 100, 1.0, 50.0, 90.0, 99.0, 5_050.0)]
    assert_same_rows(distributions.monthly_percentiles(trips_df), expected)
    assert_same_rows(
        distributions.monthly_trimmed_means(trips_df),
        [(JANUARY, "distance", 100, 98, 100.0, 50.5)],
    )


def test_share_denominator_includes_locations_outside_top_n(spark):
    points = [NORTH] * 2 + [SOUTH] * 2 + [(3.0, 1.0), (0.0, 0.0)]
    top_df = locations.top_locations(
        make_trips_df(spark, [trip("2016-05-01", point=point) for point in points]),
        DEFAULT_YEAR,
        2,
    )
    assert_same_rows(
        top_df,
        [(1, "(1.0000,1.0000)", 2, 0.4, 0.4), (2, "(2.0000,1.0000)", 2, 0.4, 0.8)],
    )


def test_turnover_tracks_location_churn_and_reactivation(spark):
    pickups = [
        ("2015-12-31", NORTH),
        ("2016-01-05", NORTH),
        ("2016-01-05", SOUTH),
        ("2016-03-05", SOUTH),
    ]
    monthly_df = locations.turnover(
        make_trips_df(spark, [trip(day, point=point) for day, point in pickups]), 2016
    )
    expected = [
        (2, 1, 1, 0, 0),
        (0, 0, 0, 0, 2),
        (1, 0, 0, 1, 0),
        (0, 0, 0, 0, 1),
        *[(0, 0, 0, 0, 0)] * 8,
    ]
    assert [row[1:] for row in sorted(monthly_df.collect())] == expected


def test_pickup_gaps_span_midnight(spark):
    times = [
        "2016-01-01 23:58",
        "2016-01-01 23:58",
        "2016-01-01 23:59",
        "2016-01-02 00:01",
        "2016-01-02 00:10",
    ]
    gaps_df = locations.pickup_gaps(
        make_trips_df(spark, [trip(time, point=SOUTH) for time in times]), DEFAULT_YEAR
    )
    assert_same_rows(gaps_df, [("(1.0000,1.0000)", 4, 180.0, 90.0, 540)])


def test_area_flows_report_lower_median_and_reverse_trip_count(spark):
    make_line = "1,2016-01-05 10:00:00,2016-01-05 10:{:02}:00,1,2.0,1,{},,,1,{}".format
    lines_df = lines_of(
        spark,
        [
            "header",
            make_line(1, 1, 2),
            make_line(4, 1, 2),
            make_line(2, 1, 1),
            make_line(3, 2, 1),
            make_line(3, 2, "x"),
        ],
    )
    south, north = "(1.00,1.00)", "(2.00,1.00)"
    expected = [
        (south, north, 2, 2 / 3, 1, 60),
        (south, south, 1, 1 / 3, 1, 120),
        (north, south, 1, 1.0, 2, 180),
    ]
    assert_same_rows(flows.compute_area_flows(lines_df, DEFAULT_YEAR), expected)


def test_field_profiles_count_absent_and_empty_fields_as_missing(spark):
    lines_df = lines_of(
        spark,
        ["when,far", "2016-01-05 10:00:00,.5", "2016-01-32 10:00:00,-2,", "", " ,.5"],
    )
    expected = [
        (1, 0, "when", 1, 1, 0, 2, 3, None, None),
        (1, 1, "far", 1, 0, 3, 0, 2, -2.0, 0.5),
        (1, 2, None, 4, 0, 0, 0, 0, None, None),
    ]
    assert_same_rows(layouts.field_profiles(lines_df), expected)


def test_creates_new_version_only_when_values_change(spark):
    days = [datetime(2016, 2, day) for day in range(1, 5)]
    existing_df = make_trips_df(spark, [trip("2016-01-05", distance=0.0)])
    messages = [
        (n, 1, days[n], *trip("2016-01-05", distance=distance))
        for n, distance in enumerate([-0.0, math.nan, math.nan, 0.0])
    ]
    versions_df = history.build_trip_versions(
        existing_df, make_df(spark, "trip_feed", messages * 2)
    )
    actual_df = versions_df.select(
        "version_no", "trip_distance", "message_id", "valid_from", "valid_to"
    )
    expected = [
        (1, 0.0, None, None, days[1]),
        (2, math.nan, 1, days[1], days[3]),
        (3, 0.0, 3, days[3], None),
    ]
    assert_same_rows(actual_df, expected)
    snapshots = [
        history.get_trips_as_of(versions_df, day).select("trip_distance").collect()
        for day in days
    ]
    assert [[math.isnan(distance) for (distance,) in rows] for rows in snapshots] == [
        [False],
        [True],
        [True],
        [False],
    ]


def test_single_trip_versions_span_multiple_tasks(spark, many_tasks):
    messages = [
        (n, 1, datetime(2016, 2, 1), *trip("2016-01-05", distance=float(n // 300)))
        for n in range(1_000)
    ]
    messages_df = make_df(spark, "trip_feed", messages)
    versions_df = history.build_trip_versions(
        messages_df.select("trip_id", *TRIP_FIELDS).limit(0), messages_df
    )
    expected = [(number + 1, 300 * number, number < 3) for number in range(4)]
    assert_same_rows(
        versions_df.selectExpr("version_no", "message_id", "isnotnull(valid_to)"),
        expected,
    )
