"""DuckDB reference queries for the bid jobs."""

from rillwork.jobs.shared_sql import at, bounds, floor_to, starts

_VALID_BIDS = r"""(
    SELECT * FROM (SELECT *, epoch_ms(try_cast(bidtime AS TIMESTAMP)) AS ms FROM bids)
    WHERE ms IS NOT NULL AND isfinite(price) AND NOT starts_with(bidtime, '0000')
        AND regexp_full_match(bidtime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{3})?')
)"""

BID_TURNOVER_TUMBLING = f"""
SELECT {bounds(120_000)}, sum(price) AS price_amt, count(*) AS bid_cnt
FROM (SELECT price, {starts("ms", 120_000)} FROM {_VALID_BIDS})
GROUP BY start
"""

BID_TURNOVER_SLIDING = f"""
SELECT {bounds(300_000)}, sum(price) AS price_amt, count(*) AS bid_cnt
FROM (SELECT price, {starts("ms", 300_000, 60_000)} FROM {_VALID_BIDS})
GROUP BY start
"""

BID_TURNOVER_DAY_TO_DATE = f"""
WITH valid AS (SELECT *, {floor_to("ms", 86_400_000)} AS midnight FROM {_VALID_BIDS}),
steps AS (
    SELECT DISTINCT midnight, unnest(generate_series(midnight, midnight + 86400000, 120000)) AS stop
    FROM (SELECT DISTINCT midnight FROM valid)
)
SELECT {at("midnight")} AS window_start, {at("stop")} AS window_end,
    sum(price) AS price_amt, count(*) AS bid_cnt
FROM steps JOIN valid USING (midnight)
WHERE ms < stop
GROUP BY midnight, stop
"""

TOP_SUPPLIERS_PER_WINDOW = f"""
WITH totals AS (
    SELECT start, supplier_id, round(sum(price), 4) AS price_amt, count(*) AS bid_cnt
    FROM (SELECT *, {starts("ms", 600_000)} FROM {_VALID_BIDS})
    GROUP BY ALL
)
SELECT {bounds(600_000)},
    row_number() OVER (PARTITION BY start ORDER BY price_amt DESC, supplier_id NULLS LAST) AS rn,
    supplier_id, price_amt, bid_cnt
FROM totals
QUALIFY rn <= 2
"""

TOP_BIDS_PER_WINDOW = f"""
SELECT {bounds(600_000)},
    row_number() OVER (
        PARTITION BY start ORDER BY price DESC, bidtime, item NULLS LAST, supplier_id NULLS LAST
    ) AS rn,
    bidtime, price, item, supplier_id
FROM (SELECT *, {starts("ms", 600_000)} FROM {_VALID_BIDS})
QUALIFY rn <= 2
"""
