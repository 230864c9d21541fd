"""DuckDB reference SQL for the individual report steps."""

from cabtally import sql_parts
from cabtally.plans.quality_sql import DERIVED_FIELDS
from cabtally.sources.tables import TRIP_FIELDS
from cabtally.sql_parts import SAVED_COUNTS, TRIPS

_FIELDS = ", ".join(TRIP_FIELDS)
_COUNTS = f"(SELECT location, count(*) AS pickups FROM {TRIPS} WHERE location IS NOT NULL GROUP BY ALL)"

FIELD_TEXTS = f"SELECT file_id, line_no, {_FIELDS} FROM {sql_parts.FIELD_TEXTS} WHERE line_no <> 0 AND NOT is_blank"
TYPED_FIELDS = f"SELECT file_id, line_no, {_FIELDS} FROM {sql_parts.TYPED_FIELDS} WHERE line_no <> 0 AND NOT is_blank"

YEAR_TRIPS = f"SELECT trip_id, {_FIELDS} FROM {TRIPS} WHERE in_year"
MONTH_TRIPS = f"SELECT trip_id, {_FIELDS} FROM {TRIPS} WHERE in_month"
LOCATED_TRIPS = f"SELECT trip_id, {_FIELDS} FROM {TRIPS} WHERE location IS NOT NULL"

DATE_PARTS = (
    f"SELECT trip_id, pickup_date, year_no, month_no, day_no FROM ({DERIVED_FIELDS})"
)
WEEKDAY = f"SELECT trip_id, weekday FROM {TRIPS}"
SECONDS_OF_DAY = """
    SELECT trip_id, epoch(pickup_ts::TIME)::INT AS pickup_second, epoch(dropoff_ts::TIME)::INT AS dropoff_second
    FROM trips"""
DURATIONS = f"SELECT trip_id, clock_seconds, elapsed_seconds FROM ({DERIVED_FIELDS})"
LOCATION = f"SELECT trip_id, location FROM {TRIPS}"

MEAN_DISTANCE = f"SELECT 'Average Distance' AS metric, avg(distance) AS value FROM {TRIPS} HAVING count(distance) > 0"
WEEKDAY_COUNTS = f"SELECT weekday, count(*) AS pickups FROM {TRIPS} WHERE weekday IS NOT NULL GROUP BY ALL"
SWAPPED_COUNTS = f"SELECT pickups, count_key FROM {SAVED_COUNTS}"

COUNTS_BY_KEY = (
    f"SELECT *, row_number() OVER (ORDER BY location) AS position FROM {_COUNTS}"
)
COUNTS_BY_NUMBER = f"SELECT *, row_number() OVER (ORDER BY pickups, location) AS position FROM {_COUNTS}"
COUNTS_BY_TEXT = f"SELECT *, row_number() OVER (ORDER BY pickups::VARCHAR, location) AS position FROM {_COUNTS}"

REPLACED_COUNTS = f"""
    SELECT location, count(*) AS pickups FROM {TRIPS} WHERE in_month AND location IS NOT NULL GROUP BY ALL"""
WRITTEN_COUNTS = COUNTS_BY_NUMBER
