"""DuckDB reference queries for the currency exchange jobs."""

from rillwork.jobs.shared_sql import at, floor_to

ORDERS_WITH_RATE_AS_OF = """
SELECT o.order_id, o.currency, o.price, o.order_time, if(r.op = 'd', NULL, r.rate) AS rate
FROM fx_orders o
ASOF LEFT JOIN (
    SELECT * FROM rate_changes
    WHERE update_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, update_time ORDER BY change_no DESC) = 1
) r ON o.currency = r.currency AND o.order_time >= r.update_time
"""

CONVERTED_REVENUE_BY_HOUR = f"""
SELECT {at(floor_to("order_time", 3_600_000))} AS hour_start, currency, count(*) AS order_count,
    count(*) - count(rate) AS unrated_count, sum(price * rate) AS converted_amount
FROM ({ORDERS_WITH_RATE_AS_OF})
WHERE order_time IS NOT NULL AND isfinite(price)
GROUP BY hour_start, currency
"""

RATE_VALIDITY_PERIODS = """
SELECT currency, update_time AS valid_from,
    lead(update_time) OVER (PARTITION BY currency ORDER BY update_time, change_no) AS valid_to, rate
FROM rate_changes
WHERE update_time IS NOT NULL
QUALIFY op != 'd' AND valid_from IS DISTINCT FROM valid_to
"""
