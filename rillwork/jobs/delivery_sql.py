"""DuckDB reference queries for the delivery jobs.

JSON formatting and partition assignment are implementation-defined, so queries whose names end
in ``_FIELDS`` omit those columns.
"""

from rillwork.jobs.shared_sql import utc

_BASE_COLUMNS = "guid, session_id, event_name, event_ts"
_BUCKET = f"strftime({utc('arrived_at')}, '%Y-%m-%d--%H') AS bucket"
_NOTE = "properties['note'] AS note"
_PROPERTY_COUNT = "cardinality(properties)::INT AS property_count"

EVENT_ARCHIVE_PARQUET = f"""
SELECT seq, {_BUCKET}, {_BASE_COLUMNS}, {_PROPERTY_COUNT}
FROM app_events
WHERE guid IS NOT NULL AND session_id IS NOT NULL AND event_name IS NOT NULL
    AND event_ts IS NOT NULL AND properties IS NOT NULL
"""

EVENT_ARCHIVE_JSON_LINES = (
    f"SELECT seq, {_BUCKET}, {_BASE_COLUMNS}, {_NOTE} FROM app_events"
)

EVENT_EXPORT_CSV = f"SELECT seq, {_BASE_COLUMNS}, {_NOTE} FROM app_events"

CUSTOM_SOURCE_REPLAY = f"SELECT seq, {_BASE_COLUMNS}, {_PROPERTY_COUNT} FROM app_events"

EVENT_PUBLISH_LOG_FIELDS = (
    f"SELECT seq, 'event-log' AS topic, {_BASE_COLUMNS} FROM app_events"
)

EVENT_ROUTE_BY_PARITY_FIELDS = """
SELECT seq, if(guid % 2 = 0, 'abcy', 'abcx') AS topic, 'user_id:' || guid AS rec_key,
    event_name AS rec_value
FROM app_events
WHERE guid IS NOT NULL
"""

LATEST_EVENT_UPSERT_FIELDS = """
SELECT guid, seq, session_id, event_name, event_ts
FROM app_events
WHERE guid IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY guid)
"""

EVENT_KEY_VALUE_CACHE_FIELDS = """
SELECT coalesce(guid::VARCHAR, 'null') || '-' || coalesce(session_id, 'null')
        || '-' || coalesce(event_ts::VARCHAR, 'null') AS cache_key,
    seq, 'event-logs' AS hash_name, event_name AS hash_value
FROM app_events
QUALIFY seq = max(seq) OVER (PARTITION BY cache_key)
"""

EVENT_SIDE_OUTPUTS_FIELDS = """
SELECT 'main' AS output_name, seq, guid, event_name, event_ts FROM app_events
UNION ALL
SELECT 'launch', seq, guid, event_name, event_ts FROM app_events WHERE event_name = 'appLaunch'
UNION ALL
SELECT 'back', seq, guid, event_name, event_ts FROM app_events WHERE event_name = 'putBack'
"""
