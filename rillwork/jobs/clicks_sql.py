"""DuckDB reference queries for the click-log jobs."""

from rillwork.jobs.shared_sql import (
    at,
    json_integer,
    json_object,
    json_text,
    starts,
    utc,
)

_RECORDS = "(SELECT DISTINCT * FROM click_log)"

_CLICKS = f"""(
    SELECT *, {json_integer("guid")} AS guid, {json_text("sessionId")} AS session_id,
        {json_text("eventId")} AS event_name, {json_integer("eventTs")} AS event_ts,
        {json_text("properties.pageId")} AS page_id
    FROM (SELECT *, {json_object("rec_value")} FROM {_RECORDS})
)"""

CLICK_LOG_INGEST = f"""
SELECT partition_no, offset_no,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN guid IS NULL OR session_id IS NULL OR event_name IS NULL OR event_ts IS NULL
            OR json_type(doc, '$.properties') IS DISTINCT FROM 'OBJECT' THEN 'incomplete'
        ELSE 'ok'
    END AS status,
    guid, session_id, event_name, event_ts, page_id
FROM {_CLICKS}
"""

CLICKSTREAM_DASHBOARD = f"""
WITH clicks AS {_CLICKS}
SELECT 'visitors' AS metric, NULL::VARCHAR AS page_id, NULL::TIMESTAMP AS window_start,
    count(DISTINCT guid) AS total
FROM clicks
UNION ALL
SELECT 'page_views', page_id, NULL, count(*)
FROM clicks
WHERE event_name = 'pageload'
GROUP BY page_id
UNION ALL
SELECT 'cart_adds', page_id, {at("start")}, count(*)
FROM (SELECT *, {starts("event_ts", 600_000, 300_000)} FROM clicks WHERE event_name = 'addcart')
GROUP BY page_id, start
"""

CLICK_LOG_BACKFILL = f"""
WITH records AS (
    SELECT partition_no, offset_no, {utc("rec_ts")} AS rec_ts, rec_key, rec_value FROM {_RECORDS}
)
SELECT *
FROM records
WINDOW so_far AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY max(rec_ts) OVER so_far >= TIMESTAMP '2025-05-12 12:00:00'
    AND max(rec_ts) OVER so_far < TIMESTAMP '2025-05-13 12:00:00'
"""

CLICK_RECORD_DECODE = f"""
SELECT partition_no, offset_no, {utc("rec_ts")} AS rec_ts,
    {json_integer("k1", "INT")} AS k1, {json_integer("k2", "INT")} AS k2, guid, event_name,
    decode(list_filter(headers, lambda h: h.name = 'h1')[-1].payload) AS h1,
    decode(list_filter(headers, lambda h: h.name = 'h2')[-1].payload) AS h2
FROM (SELECT * EXCLUDE (doc), {json_object("rec_key")} FROM {_CLICKS})
"""

SLOWEST_INPUT_WATERMARK = f"""
WITH newest AS (
    SELECT partition_no, date_trunc('minute', {utc("rec_ts")}) AS minute_start, max(event_ts) AS ms
    FROM {_CLICKS}
    GROUP BY ALL
),
marks AS (
    SELECT *, max(ms) OVER (PARTITION BY partition_no ORDER BY minute_start) - 1 AS mark
    FROM (SELECT DISTINCT partition_no FROM newest)
    CROSS JOIN (SELECT DISTINCT minute_start FROM newest)
    LEFT JOIN newest USING (partition_no, minute_start)
)
SELECT minute_start,
    if(count(mark) = count(*), min(mark), NULL) AS watermark_ms,
    if(count(mark) = count(*), min_by(partition_no, (mark, partition_no)), NULL)
        AS slowest_partition,
    if(count(mark) = count(*), max(mark) - min(mark), NULL) AS spread_ms
FROM marks
GROUP BY minute_start
"""
