"""DuckDB reference queries for the text feed jobs."""

from rillwork.jobs.shared_sql import full_upper, integer, utc

ACTION_LINES_INGEST = f"""
WITH lines AS (SELECT seq, string_split(line, ',') AS f FROM text_lines WHERE feed = 'actions'),
valid AS (
    SELECT seq, {integer("f[1]")} AS guid, f[2] AS event_name, {integer("f[3]")} AS event_ts,
        f[4] AS page_id, {integer("f[5]", "INT")} AS duration_ms
    FROM lines
    WHERE len(f) = 5 AND guid IS NOT NULL AND event_ts IS NOT NULL AND duration_ms IS NOT NULL
)
SELECT seq, guid IS NOT NULL AS is_valid, guid, event_name, event_ts, page_id, duration_ms
FROM lines LEFT JOIN valid USING (seq)
"""

_FIELD_PATTERN = r"(\|(?:[^|]|\|\|)*\||[^|,][^,]*|)"

QUOTED_CSV_LOAD = rf"""
WITH matched AS (
    SELECT regexp_extract(line, '^{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}$', ['id', 'name', 'age']) AS m
    FROM text_lines
    WHERE feed = 'people' AND NOT starts_with(line, '#')
),
unquoted AS (
    SELECT list_transform(
        [m.id, m.name, m.age],
        lambda f: nullif(nullif(if(f[1] = '|', replace(f[2:-2], '||', '|'), f), ''), '\N')
    ) AS f
    FROM matched
)
SELECT {integer("f[1]")} AS id, f[2] AS name, f[3] AS age FROM unquoted WHERE id IS NOT NULL
"""

HOURLY_ORDERS_COMMIT = r"""
WITH lines AS (
    SELECT line, epoch_us(arrived_at) AS us, string_split(line, ',') AS f
    FROM text_lines
    WHERE feed = 'orders'
)
SELECT f[3] AS dt, f[4] AS hour, count(*) AS order_count,
    sum(try_cast(f[2] AS DOUBLE)) AS total_amount,
    (SELECT max(us) FROM lines) - min(us) > 3600000000 AS committed
FROM lines
WHERE regexp_full_match(line, '[^,]*,-?\d+(\.\d+)?,\d{4}-\d\d-\d\d,([01]\d|2[0-3])')
    AND try_cast(f[3] AS DATE) >= DATE '0001-01-01'
GROUP BY 1, 2
"""

CODE_PREFIX_ROUTING = f"""
WITH lines AS (
    SELECT seq, string_split({full_upper("line")}, ',') AS f FROM text_lines WHERE feed = 'codes'
)
SELECT seq, piece_no, left(code, 2) AS prefix, code || '>' AS marked
FROM (SELECT seq, generate_subscripts(f, 1)::INT AS piece_no, lower(unnest(f)) AS code FROM lines)
WHERE starts_with(code, 'b') AND length(code) >= 2
"""

METERED_UPPER_LINES = f"""
SELECT count(*) AS lines_in, count(line) AS lines_out,
    coalesce(sum(length({full_upper("line")})), 0)::BIGINT AS chars_out
FROM text_lines
"""

MERGED_ACTIVITY_FEED = f"""
SELECT source, seq, {utc("arrived_at")} AS arrived_at, 'app_' || text AS message
FROM (
    SELECT 'event_counts' AS source, seq, arrived_at, (cnt::BIGINT * 10)::VARCHAR AS text
    FROM event_counts
    UNION ALL
    SELECT 'app_events', seq, arrived_at, {full_upper("event_name")} FROM app_events
    UNION ALL
    SELECT 'text_lines', seq, arrived_at, line FROM text_lines
)
"""
