"""Commands for analysing a typed trip table and for training and applying models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cabtally.cli.commands import (
    OUTPUT_ARG,
    NEW_OUTPUT_ARG,
    TRIP_TABLE_ARG,
    Commands,
    NewFolder,
    argument,
    period_option,
)
from cabtally.cli.inputs import read_trip_input
from cabtally.models import areas, durations, long_trips, oddness
from cabtally.periods import DEFAULT_YEAR, Period
from cabtally.plans import demand, distributions, estimates, locations, maps, quality
from cabtally.sinks.folders import create_table

commands = Commands()

WHOLE_TABLE_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "derived-fields": quality.derived_fields,
    "quality": quality.quality_by_month,
    "without-copies": quality.without_copies,
    "midnight-error": quality.midnight_error,
    "period-means": demand.period_means,
    "busiest-weekdays": demand.busiest_weekdays,
    "percentiles": distributions.monthly_percentiles,
    "trimmed-means": distributions.monthly_trimmed_means,
    "clipped-means": distributions.monthly_clipped_means,
    "location-sketches": estimates.daily_location_sketches,
    "odd-trips": oddness.odd_trips,
}

PERIOD_ANALYSES: dict[str, Callable[[DataFrame, Period], DataFrame]] = {
    "pace-outliers": quality.pace_outliers,
    "week-profile": demand.week_profile,
    "daily-trend": demand.daily_trend,
    "unusual-days": demand.unusual_days,
    "trips-under-way": demand.trips_under_way,
    "histogram": distributions.joint_histogram,
    "top-locations": locations.top_locations,
    "top-locations-by-hour": locations.top_locations_by_hour,
    "location-profiles": locations.location_profiles,
    "month-shares": lambda trips, period: locations.month_shares(
        trips, period.start.year, period.start.month
    ),
    "concentration": locations.concentration,
    "turnover": lambda trips, period: locations.turnover(trips, period.start.year),
    "pickup-gaps": locations.pickup_gaps,
    "neighbourhoods": maps.neighbourhoods,
    "catchments": maps.catchments,
    "hot-regions": maps.hot_regions,
    "peak-basins": maps.peak_basins,
    "stands": maps.place_stands,
    "frequent-locations": estimates.frequent_locations,
    "area-percentiles": estimates.area_percentiles,
    "duration-lines": durations.duration_lines,
    "forecast": areas.forecast_pickups,
    "rhythm-groups": areas.rhythm_groups,
}

MODELS = {
    "duration": (durations.fit_duration_model, durations.predict_durations),
    "long-trips": (long_trips.fit_long_trip_model, long_trips.predict_long_trips),
}
MODEL_KIND_ARG = argument("kind", "what the model predicts", choices=list(MODELS))
MODEL_ARG = argument("model", "the folder of a saved model")
NEW_MODEL_ARG = argument("model", "a new folder for the model", type=NewFolder)


@commands.add(
    argument(
        "name",
        "one of %(choices)s",
        choices=[*WHOLE_TABLE_ANALYSES, *PERIOD_ANALYSES],
        metavar="name",
    ),
    TRIP_TABLE_ARG,
    NEW_OUTPUT_ARG,
    period_option(
        None,
        purpose="pickups to use, by default 2016, or all for an analysis that needs no period",
    ),
)
def analyse(
    spark: SparkSession, name: str, trips: str, output: str, period: Period | None
) -> None:
    """Run one analysis and write its result as a Parquet table."""
    trips_df = read_trip_input(spark, trips)
    if name in PERIOD_ANALYSES:
        create_table(PERIOD_ANALYSES[name](trips_df, period or DEFAULT_YEAR), output)
    else:
        create_table(
            WHOLE_TABLE_ANALYSES[name](period.select(trips_df) if period else trips_df),
            output,
        )


@commands.add(TRIP_TABLE_ARG, OUTPUT_ARG, period_option("2016"))
def heat_map(spark: SparkSession, trips: str, output: str, period: Period) -> None:
    """Write map tiles of pickup counts, one subfolder per zoom level."""
    maps.write_heat_map(read_trip_input(spark, trips), period, output)


@commands.add(
    argument(
        "sketches", "a folder or glob of results of the analysis location-sketches"
    ),
    NEW_OUTPUT_ARG,
)
def distinct_locations(spark: SparkSession, sketches: str, output: str) -> None:
    """Estimate distinct locations per day, month and year from saved daily sketches."""
    create_table(
        estimates.estimate_distinct_locations(spark.read.parquet(sketches)), output
    )


@commands.add(
    TRIP_TABLE_ARG,
    argument("drawn", "a new folder for the drawn trips", type=NewFolder),
    NEW_OUTPUT_ARG,
    period_option("2016"),
    argument("--one-in", "draw one trip in this many", type=int, default=10),
)
def sample(
    spark: SparkSession,
    trips: str,
    drawn: str,
    output: str,
    period: Period,
    one_in: int,
) -> None:
    """Save a deterministic sample of trips and estimate weekday totals from it."""
    sample_df = create_table(
        estimates.sample_trips(read_trip_input(spark, trips), period, one_in), drawn
    )
    create_table(estimates.estimate_weekday_pickups(sample_df, one_in), output)


@commands.add(MODEL_KIND_ARG, TRIP_TABLE_ARG, NEW_MODEL_ARG, period_option("2016"))
def train(
    spark: SparkSession, kind: str, trips: str, model: str, period: Period
) -> None:
    """Fit a model to a period's trips and save it."""
    fit_fn, _ = MODELS[kind]
    fitted_model = fit_fn(read_trip_input(spark, trips), period)
    if fitted_model is None:
        raise ValueError("the period has no usable trips to learn from")
    fitted_model.save(model)


@commands.add(
    MODEL_KIND_ARG, TRIP_TABLE_ARG, MODEL_ARG, NEW_OUTPUT_ARG, period_option(None)
)
def predict(
    spark: SparkSession,
    kind: str,
    trips: str,
    model: str,
    output: str,
    period: Period | None,
) -> None:
    """Apply a saved model to trips."""
    trips_df = read_trip_input(spark, trips)
    _, predict_fn = MODELS[kind]
    create_table(
        predict_fn(
            PipelineModel.load(model), period.select(trips_df) if period else trips_df
        ),
        output,
    )
