"""DuckDB reference queries for the late-event jobs."""

from rillwork.jobs.shared_sql import at, bounds, starts

_EVENTS_WITH_MAX_TS = """(
    SELECT *,
        max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM app_events
)"""

# A row with no prior max event time (``front`` is null) is treated as on time.
_EVENTS_WITH_LATENESS = f"""(
    SELECT *, coalesce(front - (start + 10000), -1) AS overdue_ms
    FROM (SELECT *, {starts("event_ts", 10_000)} FROM {_EVENTS_WITH_MAX_TS} WHERE guid IS NOT NULL)
)"""

WATERMARK_AUDIT = f"""
SELECT seq, event_ts, front - 2001 AS watermark_ms, front - 1 AS strict_watermark_ms,
    coalesce(event_ts <= watermark_ms, false) AS is_late,
    coalesce(event_ts <= strict_watermark_ms, false) AS is_out_of_order
FROM {_EVENTS_WITH_MAX_TS}
"""

CART_WINDOWS_ON_TIME = f"""
SELECT page_id, {bounds(600_000)},
    count(*) FILTER (front IS NULL OR front < start + 602000) AS on_time_count,
    count(*) FILTER (front >= start + 602000) AS missed_count
FROM (SELECT *, {starts("event_ts", 600_000, 300_000)} FROM {_EVENTS_WITH_MAX_TS} WHERE event_name = 'addcart')
GROUP BY page_id, start
"""

LATE_EVENT_DIVERSION = f"""
SELECT seq, guid, event_name, event_ts, {at("start + 10000")} AS window_end, overdue_ms
FROM {_EVENTS_WITH_LATENESS}
WHERE overdue_ms >= 2000
"""

LATE_WINDOW_FIRINGS = f"""
WITH kept AS (SELECT * FROM {_EVENTS_WITH_LATENESS} WHERE overdue_ms < 2000),
firings AS (
    SELECT guid, start, NULL AS seq, 'on_time' AS kind, count(*) AS event_count
    FROM kept
    WHERE overdue_ms < 0
    GROUP BY guid, start
    UNION ALL
    SELECT guid, start, seq, 'late', count(*) OVER (PARTITION BY guid, start ORDER BY seq)
    FROM kept
    QUALIFY overdue_ms >= 0
)
SELECT guid, {bounds(10_000)},
    (row_number() OVER (PARTITION BY guid, start ORDER BY seq NULLS FIRST))::INT AS firing_no,
    kind, event_count
FROM firings
"""

MARKER_WINDOW_FIRINGS = f"""
WITH kept AS (
    SELECT guid, {at("start")} AS window_start, seq, event_name IS DISTINCT FROM 'e0x' AS ordinary
    FROM {_EVENTS_WITH_LATENESS}
    WHERE overdue_ms < 0
)
SELECT guid, window_start, seq AS marker_seq, 'early' AS kind,
    count(*) FILTER (ordinary) OVER (PARTITION BY guid, window_start ORDER BY seq) AS event_count
FROM kept
QUALIFY NOT ordinary
UNION ALL
SELECT guid, window_start, NULL, 'final', count(*)
FROM kept
WHERE ordinary
GROUP BY guid, window_start
"""
