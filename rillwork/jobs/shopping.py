"""Ad click attribution and abandoned cart reminders per session, based on ingestion time."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from rillwork.frames import cached, filter_not_null, union_by_name
from rillwork.functions.times import micros
from rillwork.operators.expiry import forward_fill_with_ttl
from rillwork.operators.keyed_logic import KeyedProcessor, KeyContext
from rillwork.operators.running import with_running_aggregates, total
from rillwork.operators.upserts import DELETED, latest
from rillwork.sinks.tables import AppendTable
from rillwork.sources.tables import APP_EVENTS
from rillwork.streaming.job import Job, Run
from rillwork.streaming.keyed_logic import run_keyed_processor
from rillwork.streaming.ordered import with_heartbeat
from rillwork.streaming.progress import HighWaterMark

_SESSION_KEYS = ["session_id"]
_ARRIVAL_ORDER = ("arrived_at", "seq")


def ad_click_attribution(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    ttl: timedelta = timedelta(seconds=4),
    prolong: bool = True,
) -> DataFrame:
    """Attribute each event to its session's latest ad click, unless that click has expired.

    A click expires ``ttl`` after it arrives. With ``prolong``, each attribution refreshes the TTL.
    """
    job = Job(spark, source, run)
    attributions = job.append_table("credited_events")
    click_state = job.state_table("clicks")
    high_water_mark = HighWaterMark(job, "clicks", "arrived_at", ordered=True)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        progress = high_water_mark.advance(events, batch_id)
        combined = union_by_name(click_state.before(batch_id), events)
        filled = forward_fill_with_ttl(
            combined, _SESSION_KEYS, _ARRIVAL_ORDER, "click", ttl, prolong
        )
        with job.shared_with_state(filled, batch_id):
            # The last row to refresh a click's TTL represents that click in the next batch.
            ttl_refreshes = filter_not_null(filled, "click").where(
                col("is_click") | lit(prolong)
            )
            is_expired = progress.has_reached(unix_micros("arrived_at"), micros(ttl))
            active_clicks = latest(
                ttl_refreshes.where(~is_expired), _SESSION_KEYS, _ARRIVAL_ORDER
            )
            non_click_events = filled.where("NOT is_click")
            job.commit(
                batch_id,
                {
                    attributions: non_click_events.select(
                        "seq", "session_id", "event_name", "click.*"
                    )
                },
                {click_state: active_clicks.withColumn("is_click", lit(True))},
            )

    is_click = col("event_name").eqNullSafe("adClick")
    click = expr(
        "struct(seq AS click_seq, arrived_at AS clicked_at, properties.adId AS ad_id)"
    )
    events = filter_not_null(job.stream(APP_EVENTS), *_SESSION_KEYS).withColumns(
        {"is_click": is_click, "click": when(is_click, click)}
    )
    input_df = events.select(
        *_SESSION_KEYS, *_ARRIVAL_ORDER, "event_name", "is_click", "click"
    )
    job.each_batch("credited_events", input_df, process_batch)
    return job.result(attributions)


@dataclass(frozen=True)
class CartReminder(KeyedProcessor):
    """Emits a reminder for each cart item that is not followed by an order within ``wait``.

    This is the row-at-a-time equivalent of ``cart_reminders``, for callers to extend.
    """

    wait: timedelta

    state_schema = (
        "cart_size bigint, items array<struct<due bigint, seq bigint, item_id string>>"
    )
    output_schema = "seq bigint, session_id string, item_id string, remind_at timestamp, cart_size bigint"

    def on_row(self, row: Row, ctx: KeyContext) -> tuple:
        if row.event_name == "submitOrder":
            ctx.state = None
            ctx.timers.cancel_all()
        elif row.event_name == "addcart":
            cart_size, items = ctx.state or (0, [])
            due = ctx.now + micros(self.wait)
            item_id = dict(row.properties or {}).get("itemId")
            items.append({"due": due, "seq": row.seq, "item_id": item_id})
            ctx.state = cart_size + 1, items
            ctx.timers.set(due)
        return ()

    def on_timer(self, ctx: KeyContext) -> Iterator[tuple]:
        cart_size, items = ctx.state
        while items and items[0]["due"] <= ctx.now:
            item = items.pop(0)
            yield item["seq"], *ctx.key, item["item_id"], item["due"], cart_size


def cart_reminders(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    wait: timedelta = timedelta(seconds=30),
    logic: KeyedProcessor | None = None,
    event_names: tuple[str, ...] = ("addcart", "submitOrder"),
    max_delay: timedelta | None = None,
) -> DataFrame:
    """Emit a reminder for each item added to a session's cart and not ordered within ``wait``.

    ``logic`` overrides this rule and receives each session's events matching ``event_names`` in a
    single task. Any event from any session advances time. Live runs can set ``max_delay``, the
    maximum event delivery delay, so that timers fire even when the source is idle.
    """
    job = Job(spark, source, run)
    event_filter = isnotnull("session_id") & col("event_name").isin(*event_names)
    events = job.stream(APP_EVENTS)
    if logic is None:
        return job.result(
            _maintain_reminders(job, events, event_filter, wait, max_delay)
        )
    return job.result(
        run_keyed_processor(
            job,
            "reminders",
            events,
            _SESSION_KEYS,
            _ARRIVAL_ORDER,
            logic,
            event_filter,
            max_delay,
        )
    )


def _maintain_reminders(
    job: Job,
    events: DataFrame,
    event_filter: Column,
    wait: timedelta,
    max_delay: timedelta | None,
) -> AppendTable:
    """Implement ``CartReminder`` with running totals, so a skewed session is split across tasks."""
    reminders = job.append_table("reminders")
    cart_state = job.state_table("reminders", _SESSION_KEYS)
    timer_state = job.state_table("waiting_items")
    high_water_mark = HighWaterMark(
        job, "reminders", "arrived_at", ordered=max_delay is None
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_due = high_water_mark.advance(batch, batch_id).has_reached(col("due"))
        with cached(filter_not_null(batch, "is_order")) as cart_events:
            pending_timers, cart_sizes = timer_state.before(
                batch_id
            ), cart_state.before(batch_id)
            if cart_sizes is not None:
                due_timers = (
                    None if pending_timers is None else pending_timers.where(is_due)
                )
                cart_sizes = cart_state.before(
                    batch_id,
                    union_by_name(cart_events, due_timers).select(*_SESSION_KEYS),
                )
            timeline = _build_cart_timeline(
                cart_events, pending_timers, cart_sizes, wait
            )
            with job.shared_with_state(timeline, batch_id):
                timers = timeline.where("is_timer = 1 AND orders = 0")
                remind_at = timestamp_micros("due").alias("remind_at")
                item_cols = "seq", *_SESSION_KEYS, "item_id"
                latest_events = latest(
                    timeline.where("is_timer = 0"), _SESSION_KEYS, ("time", "seq")
                )
                is_deleted = col("is_order").alias(DELETED)
                job.commit(
                    batch_id,
                    {
                        reminders: timers.where(is_due).select(
                            *item_cols, remind_at, "cart_size"
                        )
                    },
                    {
                        timer_state: timers.where(~is_due).select(*item_cols, "due"),
                        cart_state: latest_events.select(
                            *_SESSION_KEYS, "cart_size", is_deleted
                        ),
                    },
                )

    event_name = col("event_name")
    is_order = when(
        event_filter & event_name.isin("addcart", "submitOrder"),
        event_name == "submitOrder",
    )
    item_id = col("properties")["itemId"].alias("item_id")
    input_df = events.select(
        *_SESSION_KEYS, *_ARRIVAL_ORDER, item_id, is_order.alias("is_order")
    )
    job.each_batch(
        "reminders",
        with_heartbeat(job, input_df, "arrived_at", max_delay),
        process_batch,
    )
    return reminders


def _build_cart_timeline(
    events: DataFrame,
    pending_timers: DataFrame | None,
    cart_sizes: DataFrame | None,
    wait: timedelta,
) -> DataFrame:
    """Merge events and item timers into a timeline with running item and order counts per cart.

    An order closes the current cart and opens the next. Cart 0 is the open cart carried over from
    previous batches, restored from ``cart_sizes`` and ``pending_timers``.
    """
    is_order = col("is_order")
    time = col("time")
    due = col("due")
    numbered = with_running_aggregates(
        events, _SESSION_KEYS, _ARRIVAL_ORDER, {"cart": total(is_order.cast("long"))}
    )
    cart_index = col("cart") - is_order.cast("long")
    timeline = numbered.withColumns(
        {"cart": cart_index, "time": unix_micros("arrived_at")}
    )
    timer_flags = when(is_order, lit([0])).otherwise(lit([0, 1]))
    timeline = timeline.select(
        "*", (time + micros(wait)).alias("due"), explode(timer_flags).alias("is_timer")
    )
    # A timer sorts before events with the same timestamp, but never before the event that set it.
    is_future_timer = (col("is_timer") == 1) & (due > time)
    timeline = timeline.withColumns(
        {
            "turn": (~is_future_timer).cast("int"),
            "time": when(is_future_timer, due).otherwise(time),
        }
    )
    open_cart = lit(0).cast("long").alias("cart")
    if pending_timers is not None:
        sort_values = {"time": due, "turn": lit(0), "is_timer": lit(1)}
        pending_timers = pending_timers.select("*", open_cart).withColumns(sort_values)
    initial_state = (
        None
        if cart_sizes is None
        else cart_sizes.select(*_SESSION_KEYS, open_cart, "cart_size")
    )
    is_event = col("is_timer") == 0
    aggs = {
        "cart_size": total((is_event & ~is_order).cast("long")),
        "orders": total((is_event & is_order).cast("long")),
    }
    sort_keys = "time", "turn", "seq", "is_timer"
    return with_running_aggregates(
        union_by_name(timeline, pending_timers),
        [*_SESSION_KEYS, "cart"],
        sort_keys,
        aggs,
        seeds=initial_state,
    )
