"""Jobs that match orders to payments by arrival time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, unix_micros

from rillwork.frames import filter_not_null, union_by_name
from rillwork.jobs.events import filter_by_event_name
from rillwork.operators.expiry import find_timed_out_requests
from rillwork.operators.joins import interval_join
from rillwork.sources.tables import APP_EVENTS
from rillwork.streaming.job import Job, Run
from rillwork.streaming.ordered import process_with_ttl_state
from rillwork.streaming.progress import BatchProgress
from rillwork.streaming.two_streams import JoinSide, incremental_inner_join

ORDER, PAYMENT = "submitOrder", "payOrder"


def unpaid_order_alerts(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    timeout: timedelta = timedelta(seconds=30),
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Alert when a user submits an order and doesn't pay within ``timeout``.

    A payment applies only to the user's latest order. Any event from any user advances the clock,
    so an alert fires at its deadline even if that user is idle. Live runs can set ``max_delay``,
    the maximum ingestion delay, to get alerts even when the whole stream is idle.
    """
    job = Job(spark, source, run)
    events = job.stream(APP_EVENTS).select("seq", "arrived_at", "guid", "event_name")
    is_relevant = isnotnull("guid") & col("event_name").isin(ORDER, PAYMENT)

    def build_alerts(
        new_events: DataFrame, state: DataFrame | None, progress: BatchProgress
    ) -> DataFrame:
        is_payment = col("event_name") == PAYMENT
        combined = union_by_name(state, new_events)
        unpaid = find_timed_out_requests(
            combined, ["guid"], "arrived_at", "seq", is_payment, timeout
        )
        overdue = unpaid.where(progress.has_reached(unix_micros("deadline")))
        return overdue.selectExpr(
            "seq", "guid", "arrived_at AS ordered_at", "deadline AS alert_at"
        )

    alerts = process_with_ttl_state(
        job,
        "alerts",
        events,
        "arrived_at",
        timeout,
        build_alerts,
        is_relevant,
        max_delay,
    )
    return job.result(alerts)


def order_payment_retained_join(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    retention: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each user's orders and payments, keeping both sides in state for ``retention``."""
    job = Job(spark, source, run)
    events = filter_not_null(
        filter_by_event_name(job.stream(APP_EVENTS), ORDER, PAYMENT), "guid"
    )
    max_gap = retention - timedelta(microseconds=1)

    def join_orders_to_payments(left: DataFrame, right: DataFrame) -> DataFrame:
        orders = filter_by_event_name(left, ORDER).selectExpr(
            "guid", "seq order_seq", "arrived_at ordered_at"
        )
        payments = filter_by_event_name(right, PAYMENT).selectExpr(
            "guid", "seq payment_seq", "arrived_at paid_at"
        )
        time_columns = ("ordered_at", "paid_at")
        pairs = interval_join(
            orders, payments, ["guid"], time_columns, -max_gap, max_gap
        )
        return pairs.select("order_seq", "payment_seq", "guid", *time_columns)

    def join_batch(
        new_events: DataFrame, state: DataFrame | None, _: BatchProgress
    ) -> DataFrame:
        join_side = JoinSide(new_events, state)
        return incremental_inner_join(join_side, join_side, join_orders_to_payments)

    join_input = events.select("seq", "arrived_at", "guid", "event_name")
    return job.result(
        process_with_ttl_state(
            job, "order_payments", join_input, "arrived_at", retention, join_batch
        )
    )
