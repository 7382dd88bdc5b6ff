"""DuckDB reference queries for the user-state jobs."""

_SESSION_EVENTS = (
    "(SELECT * FROM app_events WHERE session_id IS NOT NULL AND event_name IS NOT NULL)"
)

USER_RUNNING_DURATION = """
SELECT seq, guid, count(*) OVER w AS action_count, (sum(duration_ms) OVER w)::BIGINT AS total_ms,
    total_ms / action_count AS avg_ms
FROM app_events
WHERE guid IS NOT NULL AND duration_ms IS NOT NULL
WINDOW w AS (PARTITION BY guid ORDER BY seq)
"""

SESSION_EVENT_HISTORY = f"""
SELECT own.seq, session_id, string_agg(item.event_name, '' ORDER BY item.seq) AS history,
    count(*) AS item_count
FROM {_SESSION_EVENTS} own JOIN {_SESSION_EVENTS} item USING (session_id)
WHERE item.seq <= own.seq
GROUP BY own.seq, session_id
"""

SESSION_RECENT_EVENTS = f"""
SELECT own.seq, session_id,
    string_agg(item.event_name, '' ORDER BY item.arrived_at, item.seq) AS recent,
    count(*) AS item_count
FROM {_SESSION_EVENTS} own JOIN {_SESSION_EVENTS} item USING (session_id)
WHERE (item.arrived_at, item.seq) <= (own.arrived_at, own.seq)
    AND epoch_us(own.arrived_at) - epoch_us(item.arrived_at) < 4000000
GROUP BY own.seq, session_id
"""

USER_LATEST_PROPERTIES = """
SELECT guid, entry.key AS attr_name, entry.value AS attr_value, seq AS set_seq
FROM (SELECT guid, seq, unnest(map_entries(properties)) AS entry FROM app_events)
WHERE guid IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY guid, attr_name) AND attr_value IS NOT NULL
"""
