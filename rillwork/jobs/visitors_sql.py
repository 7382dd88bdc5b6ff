"""DuckDB reference queries for the visitor jobs."""

from rillwork.jobs.shared_sql import at

VISITORS_OVER_TIME = """
SELECT seq, count(DISTINCT guid) OVER (ORDER BY seq) AS visitors FROM app_events
"""

EXACT_PAGE_VISITORS = """
SELECT page_id, count(*) AS views, count(DISTINCT guid) AS visitors
FROM app_events
WHERE event_name = 'pageload'
GROUP BY page_id
"""

AUDIENCE_OVERLAP = """
WITH audiences AS (
    SELECT event_name, list(DISTINCT guid) AS users
    FROM app_events
    WHERE guid IS NOT NULL AND event_name IS NOT NULL
    GROUP BY event_name
)
SELECT a.event_name AS event_a, b.event_name AS event_b,
    len(a.users) AS size_a, len(b.users) AS size_b,
    len(list_intersect(a.users, b.users)) AS intersection_size,
    len(list_distinct(a.users || b.users)) AS union_size
FROM audiences a JOIN audiences b ON a.event_name < b.event_name
"""

AUDIENCE_MEMBERSHIP = """
SELECT guid,
    EXISTS (FROM app_events e WHERE e.guid = m.guid AND event_name = 'addcart') AS in_cart_audience,
    EXISTS (
        FROM app_events e WHERE e.guid = m.guid AND event_name = 'payOrder'
    ) AS in_payer_audience
FROM members m
"""

EVENT_HOUR_GRID = f"""
SELECT name AS event_name, h::INT AS hour_of_day, (
    SELECT count(*) FROM app_events WHERE event_name = name AND hour({at("event_ts")}) = h
) AS event_count
FROM unnest(['pageload', 'adClick', 'addcart', 'submitOrder', 'payOrder']) listed(name),
    range(24) hours(h)
"""
