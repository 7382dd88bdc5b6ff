"""DuckDB reference queries for the joins of event counts and profile updates."""

from rillwork.jobs.shared_sql import floor_to, utc

_WINDOW_START = (
    f"make_timestamp({floor_to('epoch_us(arrived_at)', 20_000_000)}) AS window_start"
)
_JOIN_INPUT_CTES = f"""
WITH c AS (SELECT *, seq AS count_seq, {utc("arrived_at")} AS clock, {_WINDOW_START} FROM event_counts),
u AS (SELECT *, seq AS update_seq, {utc("arrived_at")} AS clock, {_WINDOW_START} FROM user_updates)
"""

COUNTS_UPDATES_JOIN = f"""{_JOIN_INPUT_CTES}
SELECT count_seq, update_seq, guid, event_name, cnt, gender, city FROM c JOIN u USING (guid)
"""

COUNTS_LEFT_JOIN_CHANGELOG = f"""{_JOIN_INPUT_CTES},
padded AS (SELECT * FROM c WHERE NOT EXISTS (FROM u WHERE u.guid = c.guid AND u.clock <= c.clock))
SELECT count_seq, update_seq, '+I' AS kind, greatest(c.clock, u.clock) AS emitted_at,
    guid, event_name, city
FROM c JOIN u USING (guid)
UNION ALL
SELECT count_seq, NULL, '+I', clock, guid, event_name, NULL FROM padded
UNION ALL
SELECT count_seq, NULL, '-D', min(u.clock), guid, event_name, NULL
FROM padded JOIN u USING (guid)
GROUP BY count_seq, guid, event_name
"""

ARRIVAL_WINDOW_COGROUP = f"""{_JOIN_INPUT_CTES}
SELECT count_seq, update_seq, window_start, guid, event_name, age, city
FROM c LEFT JOIN u USING (guid, window_start)
"""
