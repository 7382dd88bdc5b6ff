"""DuckDB reference queries for the payment jobs."""

from rillwork.jobs.shared_sql import utc

UNPAID_ORDER_ALERTS = f"""
WITH taken AS (
    SELECT seq, guid, event_name, {utc("arrived_at")} AS ordered_at
    FROM app_events
    WHERE guid IS NOT NULL AND event_name IN ('submitOrder', 'payOrder')
)
SELECT seq, guid, ordered_at, ordered_at + INTERVAL 30 SECONDS AS alert_at
FROM taken
WINDOW w AS (PARTITION BY guid ORDER BY ordered_at, seq)
QUALIFY event_name = 'submitOrder'
    AND (lead(event_name) OVER w = 'payOrder' AND lead(ordered_at) OVER w < alert_at) IS NOT TRUE
"""

ORDER_PAYMENT_RETAINED_JOIN = f"""
SELECT o.seq AS order_seq, p.seq AS payment_seq, guid,
    {utc("o.arrived_at")} AS ordered_at, {utc("p.arrived_at")} AS paid_at
FROM app_events o JOIN app_events p USING (guid)
WHERE o.event_name = 'submitOrder' AND p.event_name = 'payOrder'
    AND abs(epoch_us(o.arrived_at) - epoch_us(p.arrived_at)) < 3600000000
"""
