"""DuckDB reference queries for the ad jobs."""

from rillwork.jobs.shared_sql import at, floor_to

_JOIN_INPUT_CTES = f"""
WITH timed AS (
    SELECT *, properties['adId'] AS ad_id, {at(floor_to("event_ts", 10_000))} AS window_start
    FROM app_events
    WHERE event_ts IS NOT NULL
),
s AS (SELECT * FROM timed WHERE event_name = 'adShow'),
c AS (SELECT * FROM timed WHERE event_name = 'adClick')
"""

AD_WINDOW_JOIN = f"""{_JOIN_INPUT_CTES}
SELECT s.seq AS show_seq, c.seq AS click_seq, guid, window_start,
    s.event_ts AS show_ts, c.event_ts AS click_ts, s.page_id
FROM s JOIN c USING (guid, window_start)
"""

AD_WINDOW_FULL_JOIN = f"""{_JOIN_INPUT_CTES}
SELECT s.seq AS show_seq, c.seq AS click_seq, guid, window_start,
    s.event_ts AS show_ts, c.event_ts AS click_ts
FROM s FULL JOIN c USING (guid, window_start)
"""

AD_CLICK_INTERVAL_JOIN = f"""{_JOIN_INPUT_CTES}
SELECT s.seq AS show_seq, c.seq AS click_seq, guid, s.event_ts AS show_ts,
    c.event_ts - s.event_ts AS delay_ms, s.page_id
FROM s JOIN c USING (guid)
WHERE delay_ms BETWEEN 0 AND 2000
"""

ADS_CLICKED_IN_WINDOW = f"""{_JOIN_INPUT_CTES}
SELECT seq, guid, page_id, event_ts, window_start
FROM s
WHERE guid IN (SELECT guid FROM c WHERE c.window_start = s.window_start)
"""

ADS_UNCLICKED_IN_WINDOW = f"""{_JOIN_INPUT_CTES}
SELECT seq, guid, page_id, event_ts, window_start
FROM s
WHERE guid NOT IN (SELECT guid FROM c WHERE c.window_start = s.window_start)
"""

AD_CLICK_THROUGH = f"""{_JOIN_INPUT_CTES},
tagged AS (
    SELECT ad_id, {at(floor_to("event_ts", 3_600_000))} AS hour_start, EXISTS (
        SELECT 1 FROM c
        WHERE c.guid = s.guid AND c.ad_id = s.ad_id AND c.event_ts - s.event_ts BETWEEN 0 AND 2000
    ) AS clicked
    FROM s
    WHERE ad_id IS NOT NULL
)
SELECT ad_id, hour_start, count(*) AS show_count, count(*) FILTER (clicked) AS clicked_count,
    clicked_count / show_count AS click_rate
FROM tagged
GROUP BY ad_id, hour_start
"""
