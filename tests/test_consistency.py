"""Consistency checks across jobs that aggregate the same trips in different ways."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabtally.functions.places import has_known_point, has_point_on_earth
from cabtally.periods import DEFAULT_MONTH, DEFAULT_YEAR, Period
from cabtally.plans import demand, locations, maps, quality
from cabtally.plans.reports import location_report, weekday_report
from cabtally.sources.tables import read_trips
from tests.comparing import assert_same_rows

PERIODS = pytest.mark.parametrize(
    "period",
    [DEFAULT_YEAR, Period.parse("2015-12-28..2016-03-13")],
    ids=["year", "days"],
)


@pytest.fixture
def trips(spark, edge_dir):
    return read_trips(spark, edge_dir)


def total(df, column: str = "pickups") -> int:
    return df.agg(F.sum(column)).first()[0]


@PERIODS
def test_pickup_totals_match_period_trip_count(trips, period):
    period_trips = period.select(trips)
    for job in (weekday_report().of, demand.week_profile, demand.daily_trend):
        assert total(job(trips, period)) == period_trips.count()
    for job in (location_report().of, locations.location_profiles):
        assert (
            total(job(trips, period)) == period_trips.where(has_known_point()).count()
        )
    assert (
        total(maps.heat_map(trips, period, [7]))
        == period_trips.where(has_point_on_earth()).count()
    )


@PERIODS
def test_location_gap_count_is_pickups_minus_one(trips, period):
    expected = (
        location_report()
        .of(trips, period)
        .where("pickups > 1")
        .selectExpr("location", "pickups - 1")
    )
    assert_same_rows(
        locations.pickup_gaps(trips, period).select("location", "gaps"), expected
    )


def test_monthly_location_pickups_do_not_exceed_yearly(trips):
    yearly_pickups = {
        location: pickups
        for pickups, location in location_report().of(trips, DEFAULT_YEAR).collect()
    }
    assert all(
        pickups <= yearly_pickups[location]
        for pickups, location in location_report().of(trips, DEFAULT_MONTH).collect()
    )


def test_hourly_active_trips_match_across_overlapping_periods(trips):
    march = Period.month(2016, 3)
    full_year_df = demand.trips_under_way(trips, DEFAULT_YEAR)
    assert_same_rows(
        demand.trips_under_way(trips, march),
        full_year_df.where(march.holds("hour_start")),
    )
    assert full_year_df.where("busy_seconds > 3600 * peak_trips").isEmpty()


def test_elapsed_and_clock_durations_differ_by_whole_days(trips):
    assert (
        quality.derived_fields(trips)
        .where("(elapsed_seconds - clock_seconds) % 86400 != 0")
        .isEmpty()
    )


def test_location_report_is_independent_of_partitioning(trips, many_tasks):
    repartitioned_df = trips.repartition(13, "trip_id")
    assert (
        location_report().of(repartitioned_df, DEFAULT_YEAR).collect()
        == location_report().of(trips, DEFAULT_YEAR).collect()
    )
