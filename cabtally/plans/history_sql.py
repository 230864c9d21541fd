"""Trip version history in DuckDB SQL."""

from cabtally.sources.tables import TRIP_FIELDS

_FIELDS = ", ".join(TRIP_FIELDS)
_HAS_CHANGED = " OR ".join(
    f"{field} IS DISTINCT FROM lag({field}) OVER in_order" for field in TRIP_FIELDS
)
_VERSION_WINDOW = (
    "WINDOW in_order AS (PARTITION BY trip_id ORDER BY sent_ts NULLS FIRST, message_id)"
)

TRIP_VERSIONS = f"""
    WITH states AS (FROM trips UNION ALL BY NAME SELECT DISTINCT * FROM trip_feed),
    starts AS (FROM states {_VERSION_WINDOW} QUALIFY row_number() OVER in_order = 1 OR {_HAS_CHANGED})
    SELECT trip_id, row_number() OVER in_order AS version_no, {_FIELDS}, message_id,
           sent_ts AS valid_from, lead(sent_ts) OVER in_order AS valid_to
    FROM starts {_VERSION_WINDOW}"""
