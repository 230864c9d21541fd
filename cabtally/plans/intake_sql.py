"""The ingestion and data quality jobs in DuckDB SQL."""

from cabtally.sources.tables import TRIP_FIELDS
from cabtally.sql_parts import FIELD_TEXTS, LINE_TRIPS, TYPED_FIELDS

LOAD_TRIP_TABLE = (
    f"SELECT file_id, line_no, {', '.join(TRIP_FIELDS)}, pickup_month FROM {LINE_TRIPS}"
)

_BAD_FIELDS = " UNION ALL ".join(
    f"""SELECT file_id, line_no, '{field}' AS field, nullif(texts.{field}, '') AS raw_value
        FROM texts JOIN typed USING (file_id, line_no, is_blank)
        WHERE line_no <> 0 AND typed.{field} IS NULL"""
    for field in TRIP_FIELDS
)
VALIDATE_TRIPS = f"""
    WITH texts AS {FIELD_TEXTS}, typed AS {TYPED_FIELDS}
    SELECT file_id, line_no, field, if(raw_value IS NULL, 'missing', 'malformed') AS problem, raw_value
    FROM ({_BAD_FIELDS})"""

AUDIT_FILES = f"""
    SELECT file_id, file_name,
           count(pickup_ts) FILTER (line_no = 0) > 0 AS loses_first_trip,
           count(*) FILTER (line_no <> 0) AS data_lines,
           count(*) FILTER (line_no <> 0 AND ({" IS NULL OR ".join(TRIP_FIELDS)} IS NULL)) AS bad_lines,
           CASE WHEN data_month IS NOT NULL THEN count(*) FILTER (
               line_no <> 0 AND date_trunc('month', pickup_ts) <> date_trunc('month', data_month))
           END AS outside_month,
           min(pickup_ts) FILTER (line_no <> 0) AS first_pickup,
           max(pickup_ts) FILTER (line_no <> 0) AS last_pickup
    FROM trip_files LEFT JOIN {TYPED_FIELDS} USING (file_id)
    GROUP BY file_id, file_name, data_month"""

REDELIVERY_CHANGES = """
    WITH pairs AS (
        SELECT file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY delivered_ts, file_id) AS previous_file_id
        FROM trip_files QUALIFY previous_file_id IS NOT NULL)
    SELECT p.file_id, previous_file_id, line,
           count(*) FILTER (l.file_id = previous_file_id) AS copies_before,
           count(*) FILTER (l.file_id = p.file_id) AS copies_after
    FROM pairs p JOIN trip_lines l ON l.file_id IN (p.file_id, previous_file_id) AND line_no <> 0
    GROUP BY p.file_id, previous_file_id, line HAVING copies_before <> copies_after"""
