"""DuckDB reference queries for the activity jobs."""

from rillwork.jobs.shared_sql import at, bounds, sessions, starts

_TIMESTAMPED_EVENTS = "SELECT * FROM app_events WHERE event_ts IS NOT NULL"
_SLIDING = (
    f"(SELECT *, {starts('event_ts', 30_000, 10_000)} FROM ({_TIMESTAMPED_EVENTS}))"
)
_TUMBLING = f"(SELECT *, {starts('event_ts', 30_000)} FROM ({_TIMESTAMPED_EVENTS}))"
_SESSION_BOUNDS = f"{at('min(event_ts)')} AS window_start, {at('max(event_ts) + 30000')} AS window_end"

USER_ACTIVITY_SLIDING = f"""
SELECT guid, {bounds(30_000)}, count(*) AS event_count, sum(duration_ms)::BIGINT AS total_ms,
    avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms,
    first(seq ORDER BY duration_ms DESC, seq) FILTER (duration_ms NOT NULL) AS longest_seq,
    first(event_name ORDER BY duration_ms DESC, seq) FILTER (duration_ms NOT NULL) AS longest_event
FROM {_SLIDING}
WHERE guid IS NOT NULL
GROUP BY guid, start
"""

LONGEST_ACTIONS_SLIDING = f"""
SELECT guid, {bounds(30_000)},
    row_number() OVER (PARTITION BY guid, start ORDER BY duration_ms DESC, seq) AS rn,
    seq, event_name, page_id, duration_ms
FROM {_SLIDING}
WHERE guid IS NOT NULL AND duration_ms IS NOT NULL
QUALIFY rn <= 2
"""

PAGE_TOP_EVENTS_SLIDING = f"""
WITH means AS (
    SELECT page_id, start, event_name, sum(duration_ms)::DOUBLE / count(*) AS avg_ms
    FROM {_SLIDING}
    WHERE page_id IS NOT NULL AND event_name IS NOT NULL AND duration_ms IS NOT NULL
    GROUP BY ALL
)
SELECT page_id, {bounds(30_000)},
    row_number() OVER (PARTITION BY page_id, start ORDER BY avg_ms DESC, event_name) AS rn,
    event_name, avg_ms
FROM means
QUALIFY rn <= 2
"""

USER_WINDOW_TRAILS = f"""
SELECT guid, {bounds(30_000)}, count(*) AS event_count,
    string_agg(event_name, '>' ORDER BY event_ts, seq) AS trail
FROM {_TUMBLING}
WHERE guid IS NOT NULL AND event_name IS NOT NULL
GROUP BY guid, start
"""

EVICTED_WINDOW_COUNTS = f"""
WITH tagged AS (
    SELECT *, event_ts > max(event_ts) OVER (PARTITION BY guid, start) - 10000
        AND event_name IS DISTINCT FROM 'e0x' AS kept
    FROM {_TUMBLING}
    WHERE guid IS NOT NULL
)
SELECT guid, {bounds(30_000)}, count(*) FILTER (kept) AS kept_count,
    count(*) FILTER (NOT kept) AS evicted_count, (sum(duration_ms) FILTER (kept))::BIGINT AS kept_ms
FROM tagged
GROUP BY guid, start
"""

USER_SESSIONS = f"""
SELECT guid, {_SESSION_BOUNDS}, count(*) AS event_count, sum(duration_ms)::BIGINT AS total_ms
FROM {sessions(_TIMESTAMPED_EVENTS, "guid", "event_ts", 30_000)}
WHERE guid IS NOT NULL
GROUP BY guid, session
"""

SITE_BUSY_PERIODS = f"""
SELECT {_SESSION_BOUNDS}, count(*) AS event_count
FROM {sessions(_TIMESTAMPED_EVENTS, "true", "event_ts", 30_000)}
GROUP BY session
"""
