"""Check that models beat simple baselines on held-out trips, without label leakage."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabtally.models import areas, durations, long_trips, oddness
from cabtally.models.linear import HELD_OUT_PERIOD, TRAINING_PERIOD
from cabtally.periods import DEFAULT_YEAR
from cabtally.sources.tables import read_trips
from cabtally.sql_parts import TRIPS
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.made_up import trip, make_trips_df


@pytest.fixture(params=["small_dir", "medium_dir"])
def usual_dir(request) -> str:
    return request.getfixturevalue(request.param)


def split(data_dir: str, columns: str, valid_filter: str) -> list[np.ndarray]:
    """Return the given columns of valid trips as training and held-out arrays, ordered by `trip_id`."""
    sql = f"SELECT {columns} FROM {TRIPS} WHERE in_year AND {valid_filter} AND month(pickup_ts) {{}} 11 ORDER BY trip_id"
    return [
        np.array(fetch_sql_rows(data_dir, sql.format(operator)), float).T
        for operator in ("<", ">=")
    ]


def test_duration_model_beats_linear_baseline(spark, usual_dir):
    valid_filter = "distance > 0 AND distance <= 100 AND duration BETWEEN 1 AND 10800"
    training, (distances, seconds) = split(
        usual_dir, "distance, duration", valid_filter
    )
    _, actual, predicted = np.array(
        sorted(durations.predicted_durations_query(spark, usual_dir).collect())
    ).T
    baseline = np.polyval(np.polyfit(*training, 1), distances)
    assert (actual == seconds).all()
    assert np.abs(predicted - actual).mean() < 0.8 * np.abs(baseline - actual).mean()


def test_long_trip_model_beats_base_rate(spark, usual_dir):
    (training,), (held_out,) = split(
        usual_dir, "distance > 5", "distance > 0 AND area IS NOT NULL"
    )
    _, is_long, probability = np.array(
        sorted(long_trips.predicted_long_trips_query(spark, usual_dir).collect())
    ).T
    assert (is_long == held_out).all()
    assert ((probability - is_long) ** 2).mean() < 0.8 * (
        (training.mean() - is_long) ** 2
    ).mean()


def test_predictions_stay_in_range_for_invalid_trips(spark, edge_dir):
    seconds = [
        row.predicted_seconds
        for row in durations.predicted_durations_query(spark, edge_dir).collect()
    ]
    probabilities = [
        row.probability
        for row in long_trips.predicted_long_trips_query(spark, edge_dir).collect()
    ]
    assert seconds and all(0 < value < math.inf for value in seconds)
    assert probabilities and all(0 <= value <= 1 for value in probabilities)


def test_empty_training_data_returns_no_rows(spark, empty_dir):
    for query in (
        durations.predicted_durations_query,
        long_trips.predicted_long_trips_query,
        areas.forecast_query,
        areas.rhythm_groups_query,
        oddness.trip_scores_query,
    ):
        assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("distance", [2.0, 9.0])
def test_models_fit_on_one_trip_and_predict_without_labels(spark, distance):
    trips = make_trips_df(
        spark,
        [trip("2016-05-01", 700, distance), trip("2016-11-02", 100, 4.0, (1.0, 1.0))],
    )
    no_dropoff_df = HELD_OUT_PERIOD.select(trips).drop("dropoff_ts")
    duration_df = durations.predict_durations(
        durations.fit_duration_model(trips, TRAINING_PERIOD), no_dropoff_df
    )
    no_distance_df = no_dropoff_df.drop("trip_distance")
    long_trip_df = long_trips.predict_long_trips(
        long_trips.fit_long_trip_model(trips, TRAINING_PERIOD), no_distance_df
    )
    assert duration_df.first().predicted_seconds == pytest.approx(700)
    assert long_trip_df.first().probability == pytest.approx(float(distance > 5))


def test_forecasts_beat_the_weaker_of_two_baselines(spark, usual_dir):
    sql = f"SELECT area, pickup_date, count(*) FROM {TRIPS} WHERE in_year AND area IS NOT NULL GROUP BY ALL"
    counts = {(area, day): count for area, day, count in fetch_sql_rows(usual_dir, sql)}
    start, means = date(2016, 12, 1), {}
    for (area, day), count in counts.items():
        if day < start:
            means[area] = means.get(area, 0) + count / 335
    rows = sorted(areas.forecast_query(spark, usual_dir).collect())
    area_days = [
        (area, start + timedelta(offset))
        for area in sorted(means)
        for offset in range(14)
    ]
    assert [row[:3] for row in rows] == [
        (*key, counts.get(key, 0)) for key in area_days
    ]

    actual = np.array([row.actual_pickups for row in rows])
    last_week = [
        counts.get((area, start + timedelta((day - start).days % 7 - 7)), 0)
        for area, day in area_days
    ]
    predictions = (
        [row.forecast_pickups for row in rows],
        [means[area] for area, _ in area_days],
        last_week,
    )
    error, *baseline_errors = (
        ((actual - predicted) ** 2).sum() for predicted in predictions
    )
    assert (
        min(predictions[0]) >= 0
        and error < max(baseline_errors)
        and error < 1.05 * min(baseline_errors)
    )


def test_forecasts_learn_weekly_seasonality_without_future_leakage(spark):
    fridays = [
        trip(str(date(2016, 1, 1) + timedelta(weeks=week))) for week in range(48)
    ] * 100
    history_only_df, with_future_df = (
        areas.forecast_pickups(
            make_trips_df(spark, trips), areas.FORECAST_HISTORY
        ).drop("area", "actual_pickups")
        for trips in (fridays, fridays + [trip("2016-12-05")] * 500)
    )
    assert_same_rows(with_future_df, history_only_df)
    assert all(
        forecast > 90 if day.weekday() == 4 else forecast < 2
        for day, forecast in history_only_df.collect()
    )


# Daily pickup counts for one area from 1 January to 14 December. The first 335 days are the training history.
DEMAND_PATTERNS = {
    "opens in November": lambda day: 100 * (day >= 305),
    "closes in November": lambda day: 100 * (day < 305),
    "closes as the forecast starts": lambda day: 100 * (305 <= day < 335),
    "is flooded on one day": lambda day: 10 + 2_000 * (day == 332),
}


@pytest.mark.parametrize("name", DEMAND_PATTERNS)
def test_forecasts_beat_the_weaker_baseline_when_demand_shifts(spark, name):
    counts = np.array([[DEMAND_PATTERNS[name](day) for day in range(349)], [50] * 349])
    daily_counts = [
        (int(area + 1), int(day), int(count))
        for (area, day), count in np.ndenumerate(counts)
    ]
    trips = spark.createDataFrame(
        daily_counts, "area int, day int, pickups int"
    ).selectExpr(
        "TIMESTAMP_NTZ '2016-01-01' + make_dt_interval(day) AS pickup_ts",
        "double(area) AS pickup_latitude",
        "1D AS pickup_longitude",
        "explode(array_repeat(0, pickups))",
    )
    forecast = np.array(
        [
            row[3]
            for row in sorted(
                areas.forecast_pickups(trips, areas.FORECAST_HISTORY).collect()
            )
        ]
    )
    predictions = (
        forecast.reshape(2, 14),
        counts[:, :335].mean(axis=1, keepdims=True),
        np.tile(counts[:, 328:335], 2),
    )
    error, *baseline_errors = (
        ((counts[:, 335:] - predicted) ** 2).sum() for predicted in predictions
    )
    assert error < max(baseline_errors) * (
        1 if name == "closes as the forecast starts" else 0.01
    )


@pytest.mark.parametrize("folder", ["medium_dir", "edge_dir"])
def test_hourly_profile_clusters_match_or_beat_morning_share_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT area, list(pickup_hour) FROM {TRIPS} WHERE in_year AND area IS NOT NULL GROUP BY area
        HAVING count(*) >= 20 ORDER BY avg((pickup_hour BETWEEN 6 AND 11)::INT), area"""
    area_hours = dict(fetch_sql_rows(data_dir, sql))
    rows = {
        row.area: row for row in areas.rhythm_groups_query(spark, data_dir).collect()
    }
    assert {area: row.pickups for area, row in rows.items()} == {
        area: len(hours) for area, hours in area_hours.items()
    }

    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for hours in area_hours.values()]
    )
    labels, dists = np.array([rows[area][2:] for area in area_hours]).T
    assert set(labels) == set(range(1, min(4, len(area_hours)) + 1))
    assert dists == pytest.approx(
        [
            np.linalg.norm(p - profiles[labels == k].mean(0))
            for p, k in zip(profiles, labels)
        ]
    )
    buckets = [bucket for bucket in np.array_split(profiles, 4) if len(bucket)]
    assert (dists**2).sum() <= sum(
        ((bucket - bucket.mean(0)) ** 2).sum() for bucket in buckets
    ) + 1e-12


def test_hourly_profile_clusters_recover_synthetic_patterns(spark):
    trips = [
        trip(f"2016-05-01 {hour:02}:00", point=(hour, area))
        for hour in (2, 8, 17, 22)
        for area in range(1, hour)
    ]
    rows = areas.rhythm_groups(
        make_trips_df(spark, trips), DEFAULT_YEAR, fewest_pickups=1
    ).collect()
    assert {row.group_no for row in rows} == {1, 2, 3, 4} and max(
        row.gap for row in rows
    ) < 1e-9


def test_hourly_profile_cluster_count_is_preserved_when_most_profiles_are_identical(
    spark,
):
    hours = [1] * 9 + [6, 7, 8]
    trips = [
        trip(f"2016-05-01 {hour:02}:00", point=(1, area))
        for area, hour in enumerate(hours, 1)
    ] * 20
    rows = areas.rhythm_groups(make_trips_df(spark, trips), DEFAULT_YEAR).collect()
    assert {row.group_no for row in rows} == {1, 2, 3, 4} and {
        row.gap for row in rows
    } == {0}


def test_recurring_anomalies_are_not_learned_as_normal(spark, medium_dir, tmp_path):
    # These anomalies are synthetic.
    taxi_stand = (40.7463, -73.9716)
    injected = [
        ("date", trip("2030-05-04 09:00", 600, 2.0, taxi_stand)),
        ("place", trip("2016-05-04 09:00", 600, 2.0, (48.85, 2.35))),
        ("distance", trip("2016-05-04 09:00", 400_000, 2_400.0, taxi_stand)),
        ("duration", trip("2016-05-04 09:00", 80_000, 2.0, taxi_stand)),
        ("duration", trip("2016-05-04 09:00", 30, 10.0, (40.9, -73.8))),
    ]
    anomalies_df = make_trips_df(spark, [row for _, row in injected] * 60).withColumn(
        "trip_id", F.expr("-trip_id")
    )
    read_trips(spark, medium_dir).union(anomalies_df).write.parquet(
        f"{tmp_path}/trips.parquet"
    )
    scored = {
        row.trip_id: row
        for row in oddness.trip_scores_query(spark, str(tmp_path)).collect()
    }
    actual = [
        scored[trip_id]
        for trip_id in sorted(
            (row.trip_id for row in anomalies_df.collect()), reverse=True
        )
    ]
    assert [(row.is_odd, row.oddest) for row in actual] == [
        (True, feature) for feature, _ in injected
    ] * 60

    def filter_scored_rows(condition: str) -> list:
        matches = fetch_sql_rows(
            medium_dir, f"SELECT trip_id FROM {TRIPS} WHERE {condition}"
        )
        return [scored[trip_id] for (trip_id,) in matches]

    extreme_outliers = filter_scored_rows(
        "distance >= 200 OR duration > 72000 OR year(pickup_ts) IN (2009, 2041)"
    )
    assert extreme_outliers and all(row.is_odd for row in extreme_outliers)
    complete_rows = filter_scored_rows(
        "distance > 0 AND duration > 0 AND area IS NOT NULL"
    )
    assert np.mean([row.is_odd for row in complete_rows]) < 0.01
    assert sum(not row.is_incomplete for row in scored.values()) == len(
        complete_rows
    ) + len(actual)


def test_every_trip_gets_a_finite_anomaly_score(spark, edge_dir):
    rows = oddness.trip_scores_query(spark, edge_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows], fetch_sql_rows(edge_dir, "SELECT trip_id FROM trips")
    )
    assert all(0 <= row.score < math.inf for row in rows)
