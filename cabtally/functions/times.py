"""Column expressions for wall-clock timestamps (`timestamp_ntz`).

All are independent of the session time zone and locale. This rules out `timestamp_diff`,
`date_trunc` and `date_format`, which shift timestamps that fall in a daylight saving gap. Most use
`unix_timestamp` instead, which on this type is a simple division with no time zone conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

# Weekday names used in reports, indexed by `weekday_no`.
WEEKDAYS = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)

EPOCH = date(1970, 1, 1)
_REFERENCE_MONDAY = date(1970, 1, 5)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def calendar_date(ts_col: str = "pickup_ts") -> Column:
    return F.col(ts_col).cast("date")


def month_start(ts_col: str = "pickup_ts") -> Column:
    return F.trunc(calendar_date(ts_col), "month")


def date_parts(ts_col: str = "pickup_ts") -> list[Column]:
    """Return the `year_no`, `month_no` and `day_no` columns."""
    day = calendar_date(ts_col)
    return [
        F.year(day).alias("year_no"),
        F.month(day).alias("month_no"),
        F.day(day).alias("day_no"),
    ]


def period_label(grain: str, ts_col: str = "pickup_ts") -> Column:
    """Format a timestamp as `yyyy-MM-dd`, `yyyy-MM` or `yyyy` for the grain `day`, `month` or `year`."""
    num_parts = {"year": 1, "month": 2, "day": 3}[grain]
    return F.substring_index(calendar_date(ts_col).cast("string"), "-", num_parts)


def weekday_no(ts_col: str = "pickup_ts") -> Column:
    """Return the weekday index, from 0 (Monday) to 6 (Sunday)."""
    return _offset_in_week(ts_col, DAY)


def weekday_label(weekday_index: Column) -> Column:
    """Map a `weekday_no` value to its weekday name."""
    return F.get(F.split(F.lit(" ".join(WEEKDAYS)), " "), weekday_index)


def weekday_name(ts_col: str = "pickup_ts") -> Column:
    return weekday_label(weekday_no(ts_col))


def is_weekend(ts_col: str = "pickup_ts") -> Column:
    return weekday_no(ts_col) >= WEEKDAYS.index("SATURDAY")


def hour_of_week(ts_col: str = "pickup_ts") -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return _offset_in_week(ts_col, HOUR)


def _offset_in_week(ts_col: str, unit_seconds: int) -> Column:
    return (F.pmod(seconds_since(_REFERENCE_MONDAY, ts_col), WEEK) / unit_seconds).cast(
        "int"
    )


def weekday_and_hour(hour_of_week_col: str) -> list[Column]:
    """Split an `hour_of_week` column into `weekday` and `pickup_hour`."""
    return [
        weekday_label((F.col(hour_of_week_col) / 24).cast("int")).alias("weekday"),
        (F.col(hour_of_week_col) % 24).cast("int").alias("pickup_hour"),
    ]


def seconds_of_day(ts_col: str = "pickup_ts") -> Column:
    return F.pmod(F.unix_timestamp(ts_col), DAY).cast("int")


def seconds_since(origin: date, ts_col: str = "pickup_ts") -> Column:
    return F.unix_timestamp(ts_col) - (origin - EPOCH).days * DAY


def add_seconds(origin: date, seconds: Column) -> Column:
    """Return the timestamp `seconds` after the start of `origin`. Inverse of `seconds_since`."""
    return start_of_day(origin) + seconds.cast("interval second")


def slot_index(slot_seconds: int, ts_col: str = "pickup_ts") -> Column:
    """Return the index of the epoch-aligned tumbling window of `slot_seconds` that contains `ts_col`."""
    return F.floor(seconds_since(EPOCH, ts_col) / slot_seconds)


def slot_start(slot_seconds: int, slot_col: str) -> Column:
    """Return the window start timestamp for the `slot_index` value in `slot_col`."""
    return add_seconds(EPOCH, F.col(slot_col) * slot_seconds)


def elapsed_seconds() -> Column:
    """Compute trip duration from the full timestamps: 23:50 to 00:10 the next day is 1,200 seconds."""
    return F.unix_timestamp("dropoff_ts") - F.unix_timestamp("pickup_ts")


def clock_seconds() -> Column:
    """Compute trip duration from time of day only: 23:50 to 00:10 is -85,200 seconds."""
    return (seconds_of_day("dropoff_ts") - seconds_of_day("pickup_ts")).cast("long")


DURATION_RULES = {"elapsed": elapsed_seconds, "clock": clock_seconds}
