"""DuckDB SQL equivalents of the standard reports."""

from cabtally.sql_parts import LINE_TRIPS


def _build_mean_sql(label: str, value_col: str, period_filter: str) -> str:
    return f"""
        SELECT '{label}' AS metric, avg({value_col}) AS value
        FROM {LINE_TRIPS} WHERE {period_filter} HAVING count({value_col}) > 0"""


def _counts(key: str, period_filter: str, count_type: str = "BIGINT") -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY count(*)::{count_type}, {key}) AS position,
               count(*) AS pickups, {key}
        FROM {LINE_TRIPS} WHERE {period_filter} AND {key} IS NOT NULL GROUP BY {key}"""


YEAR_DISTANCE = _build_mean_sql("Average Distance", "distance", "in_year")
MONTH_DURATION = _build_mean_sql("Average Duration", "duration", "in_month")
MONTH_CLOCK_DURATION = _build_mean_sql("Average Duration", "clock_duration", "in_month")
YEAR_LOCATIONS = _counts("location", "in_year")
MONTH_LOCATIONS = _counts("location", "in_month")
MONTH_WEEKDAYS = _counts("weekday", "in_month")
MONTH_WEEKDAYS_TEXT_ORDER = _counts("weekday", "in_month", "VARCHAR")
