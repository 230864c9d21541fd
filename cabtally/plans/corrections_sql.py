"""DuckDB reference queries for meter feed corrections."""

from cabtally.sources.tables import TRIP_FIELDS
from cabtally.sql_parts import LATEST_MESSAGES, TRIPS, enrich_trips_sql

MERGED_TRIPS = f"""
    SELECT trip_id, {", ".join(TRIP_FIELDS)}, message_id,
           if(trip_id IN (SELECT trip_id FROM trips), 'updated', 'inserted') AS outcome
    FROM {LATEST_MESSAGES}
    UNION ALL
    SELECT trip_id, {", ".join(TRIP_FIELDS)}, NULL, 'kept' FROM trips ANTI JOIN trip_feed USING (trip_id)"""

COUNT_CHANGES = f"""
    SELECT pickup_month, location, count(*) FILTER (is_old) AS pickups_before,
           count(*) FILTER (NOT is_old) AS pickups_after, pickups_after - pickups_before AS difference
    FROM (SELECT pickup_month, location, true AS is_old FROM {TRIPS}
          UNION ALL SELECT pickup_month, location, false FROM {enrich_trips_sql(f"({MERGED_TRIPS})")})
    WHERE pickup_month IS NOT NULL AND location IS NOT NULL
    GROUP BY pickup_month, location HAVING difference <> 0"""
