"""DuckDB reference queries for the arrival-window jobs."""

from rillwork.jobs.shared_sql import bounds, floor_to, sessions, starts

_SCOPED_EVENTS = """
    SELECT 'user' AS scope, guid, epoch_us(arrived_at) AS us FROM app_events WHERE guid IS NOT NULL
    UNION ALL
    SELECT 'all', NULL, epoch_us(arrived_at) FROM app_events
"""
_ARRIVAL_MS = f"({floor_to('us', 1000)} // 1000)"

ARRIVAL_TIME_WINDOWS = f"""
SELECT shape, scope, guid, {bounds(30_000)}, count(*) AS event_count
FROM (
    SELECT 'tumbling' AS shape, *, {starts(_ARRIVAL_MS, 30_000)} FROM ({_SCOPED_EVENTS})
    UNION ALL
    SELECT 'sliding', *, {starts(_ARRIVAL_MS, 30_000, 10_000)} FROM ({_SCOPED_EVENTS})
)
GROUP BY shape, scope, guid, start
UNION ALL
SELECT 'session', scope, guid, make_timestamp(min(us)), make_timestamp(max(us) + 30000000), count(*)
FROM {sessions(_SCOPED_EVENTS, "scope, guid", "us", 30_000_000)}
GROUP BY scope, guid, session
"""

USER_COUNT_WINDOWS = """
SELECT guid, window_no, min(seq) AS first_seq, max(seq) AS last_seq,
    sum(duration_ms)::BIGINT AS total_ms
FROM (
    SELECT *, (row_number() OVER (PARTITION BY guid ORDER BY seq) + 9) // 10 AS window_no
    FROM app_events
    WHERE guid IS NOT NULL
)
GROUP BY guid, window_no
HAVING count(*) = 10
"""

_LAST_TEN_AGGREGATES = """
    row_number() OVER w AS row_no, count(*) OVER w AS event_count, min(seq) OVER w AS first_seq,
    seq AS last_seq, (sum(duration_ms) OVER w)::BIGINT AS total_ms
"""

USER_COUNT_WINDOWS_SLIDING = f"""
SELECT guid, {_LAST_TEN_AGGREGATES}
FROM app_events
WHERE guid IS NOT NULL
WINDOW w AS (PARTITION BY guid ORDER BY seq ROWS 9 PRECEDING)
QUALIFY row_no % 2 = 0
"""

GLOBAL_COUNT_WINDOWS = f"""
SELECT {_LAST_TEN_AGGREGATES}, row_no % 10 = 0 AS is_tumbling
FROM app_events
WINDOW w AS (ORDER BY seq ROWS 9 PRECEDING)
QUALIFY row_no % 2 = 0
"""
