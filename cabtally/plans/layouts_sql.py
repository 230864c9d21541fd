"""The field profiles in DuckDB SQL."""

from cabtally.sql_parts import parse_number_sql, parse_timestamp_sql

FIELD_PROFILES = f"""
    WITH fields AS (
        SELECT file_id, line_no, unnest(parts) AS text, (generate_subscripts(parts, 1) - 1)::INT AS field_no
        FROM (SELECT *, string_split(line, ',') AS parts FROM trip_lines)),
    kinds AS (
        SELECT *, {parse_timestamp_sql("value")} AS time, {parse_number_sql("value")} AS number
        FROM (SELECT *, CASE WHEN line_no <> 0 THEN nullif(text, '') END AS value FROM fields)),
    files AS (SELECT file_id, count(*) FILTER (line_no <> 0) AS data_lines FROM trip_lines GROUP BY file_id)
    SELECT file_id, field_no, max(text) FILTER (line_no = 0) AS header_text,
           data_lines - count(value) AS missing_values, count(time) AS time_values, count(number) AS number_values,
           count(value) - count(time) - count(number) AS text_values, count(DISTINCT value) AS distinct_values,
           min(number) AS lowest, max(number) AS highest
    FROM kinds JOIN files USING (file_id) GROUP BY file_id, field_no, data_lines"""
