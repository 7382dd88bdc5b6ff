"""Jobs that convert foreign-currency orders using the exchange rate as of the order time."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    isnull,
    lit,
    timestamp_millis,
    when,
)

from rillwork.frames import aggregate, union_by_name
from rillwork.functions.numbers import is_finite
from rillwork.functions.times import (
    HOUR,
    from_epoch_ms,
    has_valid_window_bounds,
    millis,
    to_clamped_timestamp,
    period_number,
)
from rillwork.jobs.events import UNWINDOWED
from rillwork.operators.as_of import as_of_join, with_validity_intervals
from rillwork.sinks.tables import AppendTable, KeyedTable
from rillwork.sources.tables import FX_ORDERS, RATE_CHANGES
from rillwork.streaming.job import Job, Run
from rillwork.streaming.two_streams import JoinSide, foreach_batch_pair, when_caught_up

# Maximum number of ranges pushed down to a scan. Above this, a single min/max range is used.
_MAX_FILTER_RANGES = 100


def with_rate(orders: DataFrame, rate_changes: DataFrame) -> DataFrame:
    """Add the ``rate`` as of the order time, or null if the currency was not listed at that time."""
    rate = when(col("op") != "d", col("rate")).alias("rate")
    time_cols = ("order_time", "update_time")
    return as_of_join(
        orders, rate_changes, ["currency"], time_cols, "change_no", [rate]
    )


def orders_with_rate_as_of(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    settle: timedelta | None = None
) -> DataFrame:
    """Enrich each order with the exchange rate as of its order time.

    By default, orders are written immediately and corrected when a backdated rate arrives, so
    arrival order doesn't matter. For append-only consumers, set ``settle`` to buffer each order
    until the rate stream advances that far past it or the input ends, then write it once.
    """
    job = Job(spark, source, run)
    orders = job.stream(FX_ORDERS)
    rates = job.stream(RATE_CHANGES)
    if settle is None:
        return job.result(_apply_rates_with_corrections(job, orders, rates)).drop(
            "hour_no", "delivery"
        )
    return job.result(_apply_settled_rates(job, orders, rates, settle))


def converted_revenue_by_hour(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Aggregate converted revenue by hour and currency, and count orders with no rate.

    Orders whose hourly window overflows the timestamp range are quarantined in ``unwindowed``.
    """
    job = Job(spark, source, run)
    priced_orders = job.read(FX_ORDERS).where(is_finite(col("price")))
    job.set_aside(
        UNWINDOWED, priced_orders.where(~has_valid_window_bounds("order_time", HOUR))
    )
    orders = priced_orders.where(has_valid_window_bounds("order_time", HOUR))
    hour_start = date_trunc("hour", timestamp_millis("order_time")).alias("hour_start")
    aggregations = {
        "order_count": count("*"),
        "unrated_count": count_if(isnull("rate")),
        "converted_amount": F.sum(col("price") * col("rate")),
    }
    rated_orders = with_rate(orders, job.read(RATE_CHANGES))
    return job.report(
        "revenue", aggregate(rated_orders, [hour_start, "currency"], aggregations)
    )


def rate_validity_periods(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Return each rate with its validity interval, for auditing order conversions.

    A correction supersedes the rate with the same update time. Delisting a currency leaves a gap.
    """
    job = Job(spark, source, run)
    changes = job.read(RATE_CHANGES)
    rate_history = with_validity_intervals(
        changes, ["currency"], "update_time", "change_no", until="valid_to"
    )
    periods = rate_history.where(col("op") != "d").withColumnRenamed(
        "update_time", "valid_from"
    )
    return job.report(
        "periods", periods.select("currency", "valid_from", "valid_to", "rate")
    )


def _apply_rates_with_corrections(
    job: Job, orders: DataFrame, rates: DataFrame
) -> KeyedTable:
    """Write orders with their rates, and correct them when backdated rates arrive.

    Orders have no primary key, so they are upserted in groups by hour, currency and arrival batch.
    """
    rated_table = job.keyed_table("rated_orders", ["hour_no", "currency", "delivery"])
    rate_history = job.state_log("rates", ["currency"])

    def get_orders_to_correct(
        all_rates: DataFrame, new_rates: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return all previously written orders in the key groups that contain a stale rate."""
        candidates = rated_table.before(batch_id).where(
            _build_validity_predicate(new_rates, all_rates)
        )
        recomputed = with_rate(
            candidates.withColumnRenamed("rate", "written_rate"), all_rates
        )
        stale_orders = recomputed.where(~col("rate").eqNullSafe(col("written_rate")))
        return rated_table.before(
            batch_id, among=stale_orders.select(rated_table.keys)
        ).drop("rate")

    def upsert_batch(
        new_orders: DataFrame, new_rates: DataFrame, batch_id: int
    ) -> None:
        currencies = union_by_name(
            new_orders.select("currency"), new_rates.select("currency")
        )
        all_rates = union_by_name(
            rate_history.before(batch_id, among=currencies), new_rates
        )
        orders_to_write = new_orders.withColumns(
            {
                "hour_no": _epoch_hour(col("order_time")),
                "delivery": lit(batch_id).cast("long"),
            }
        )
        if rated_table.batch_ids(batch_id):
            orders_to_write = union_by_name(
                orders_to_write, get_orders_to_correct(all_rates, new_rates, batch_id)
            )
        job.commit(
            batch_id,
            {rated_table: with_rate(orders_to_write, all_rates)},
            {rate_history: new_rates},
        )

    foreach_batch_pair(job, "rated_orders", orders, rates, upsert_batch)
    return rated_table


def _build_validity_predicate(new_rates: DataFrame, all_rates: DataFrame) -> Column:
    """Build a pushdown predicate covering the currencies and hours affected by ``new_rates``."""
    periods = with_validity_intervals(
        all_rates, ["currency"], "update_time", "change_no", "until"
    )
    hour_ranges = periods.join(new_rates, "change_no", "left_semi").select(
        "currency",
        _epoch_hour(col("update_time")).alias("first"),
        _epoch_hour(coalesce(col("until") - 1, lit(2**63 - 1))).alias("last"),
    )
    collected_ranges = hour_ranges.distinct().limit(_MAX_FILTER_RANGES + 1).collect()
    hour = col("hour_no")
    if len(collected_ranges) > _MAX_FILTER_RANGES:
        return hour.between(*hour_ranges.agg(F.min("first"), F.max("last")).first())
    predicates = [
        (col("currency") == currency) & hour.between(*bounds)
        for currency, *bounds in collected_ranges
    ]
    return reduce(or_, predicates, lit(False))


def _epoch_hour(epoch_ms: Column) -> Column:
    return period_number(epoch_ms, millis(HOUR))


def _apply_settled_rates(
    job: Job, orders: DataFrame, rates: DataFrame, settle: timedelta
) -> AppendTable:
    rated_table = job.append_table("rated_orders")

    def write_batch(
        ready_orders: DataFrame, rate_history: JoinSide, batch_id: int
    ) -> None:
        rated_table.write(
            with_rate(ready_orders.drop("ordered_at"), rate_history.whole), batch_id
        )

    orders = orders.withColumn("ordered_at", to_clamped_timestamp("order_time"))
    rates = rates.withColumn("updated_at", from_epoch_ms("update_time"))
    time_cols = ("ordered_at", "updated_at")
    when_caught_up(
        job,
        "rated_orders",
        orders,
        rates,
        ["currency"],
        time_cols,
        write_batch,
        settle=settle,
    )
    return rated_table
