"""DuckDB reference queries for the shopping jobs."""

from rillwork.jobs.shared_sql import utc

_EVENTS = f"""(
    SELECT seq, session_id, event_name, properties, {utc("arrived_at")} AS arrived_at,
        row_number() OVER (PARTITION BY session_id ORDER BY arrived_at, seq) AS place
    FROM app_events
    WHERE session_id IS NOT NULL
)"""

AD_CLICK_ATTRIBUTION = f"""
WITH RECURSIVE events AS {_EVENTS},
memory AS (
    SELECT DISTINCT session_id, 0::BIGINT AS place, NULL::BIGINT AS click_seq,
        NULL::TIMESTAMP AS used_at
    FROM events
    UNION ALL
    SELECT e.session_id, e.place,
        CASE WHEN e.event_name = 'adClick' THEN e.seq
            WHEN e.arrived_at < m.used_at + INTERVAL 4 SECOND THEN m.click_seq END,
        e.arrived_at
    FROM memory m JOIN events e ON e.session_id = m.session_id AND e.place = m.place + 1
)
SELECT e.seq, e.session_id, e.event_name, click_seq, c.arrived_at AS clicked_at,
    c.properties['adId'] AS ad_id
FROM events e JOIN memory USING (session_id, place) LEFT JOIN events c ON c.seq = click_seq
WHERE e.event_name IS DISTINCT FROM 'adClick'
"""

CART_REMINDERS = f"""
WITH events AS (
    SELECT *, arrived_at + INTERVAL 30 SECOND AS remind_at,
        count(*) FILTER (event_name = 'submitOrder') OVER (PARTITION BY session_id ORDER BY place)
            AS cart
    FROM {_EVENTS}
    WHERE event_name IN ('addcart', 'submitOrder')
)
SELECT a.seq, session_id, any_value(a.properties['itemId']) AS item_id, a.remind_at,
    count(*) FILTER (b.event_name = 'addcart' AND b.cart = a.cart) AS cart_size
FROM events a JOIN events b USING (session_id)
WHERE a.event_name = 'addcart' AND b.arrived_at < a.remind_at
GROUP BY a.seq, session_id, a.remind_at, a.cart
HAVING max(b.cart) = a.cart
"""
