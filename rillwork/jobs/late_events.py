"""Jobs that detect late events and report what event-time windows emit and drop.

Lateness is evaluated per row in arrival order, so results don't depend on micro-batch boundaries.
Events whose window bounds overflow the timestamp range go to the ``unwindowed`` output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_subtract, unix_millis, when

from rillwork.frames import cached, filter_not_null, union_by_name, sum_by
from rillwork.functions.times import millis
from rillwork.jobs.events import (
    MARKER_EVENT,
    quarantine_window_overflows,
    filter_timestamped_events,
)
from rillwork.operators import running as fold
from rillwork.operators.lateness import (
    MAX_EVENT_TIME,
    count_firings_due,
    expand_late_firings,
    watermark_ms,
    is_window_closed,
)
from rillwork.operators.running import final, with_running_aggregates
from rillwork.operators.windows import WINDOW_BOUND_COLUMNS, assign_windows
from rillwork.plans.salting import lookup_join
from rillwork.sources.tables import APP_EVENTS
from rillwork.streaming.groups import merge_into
from rillwork.streaming.job import Job, Run
from rillwork.streaming.ordered import foreach_batch_with_max_event_time
from rillwork.streaming.progress import BatchProgress

WINDOW = timedelta(seconds=10)
ALLOWED_LATENESS = timedelta(seconds=2)

_USER_WINDOW_KEYS = ("guid", *WINDOW_BOUND_COLUMNS)


def watermark_audit(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    allowance: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Tag each event with the watermark at its arrival, with and without the ``allowance`` delay.

    Use this to evaluate a watermark delay before a job relies on it to drop late rows.
    """
    job = Job(spark, source, run)
    audit_table = job.append_table("audit")
    delayed_watermark = watermark_ms(millis(allowance))
    strict_watermark = watermark_ms(0)
    audit_columns = {
        "watermark_ms": delayed_watermark,
        "strict_watermark_ms": strict_watermark,
        "is_late": (col("event_ts") <= delayed_watermark).eqNullSafe(True),
        "is_out_of_order": (col("event_ts") <= strict_watermark).eqNullSafe(True),
    }

    def write_audit_batch(events: DataFrame, _: BatchProgress, batch_id: int) -> None:
        audit_table.write(
            events.withColumns(audit_columns).drop(MAX_EVENT_TIME), batch_id
        )

    events = job.stream(APP_EVENTS).select("seq", "event_ts")
    foreach_batch_with_max_event_time(
        job, "audit", events, "seq", "event_ts", write_audit_batch
    )
    return job.result(audit_table)


def cart_windows_on_time(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    allowance: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count on-time and late add-to-cart events per page and sliding window."""
    job = Job(spark, source, run)
    counts_table = job.keyed_table("cart_windows", ["page_id", *WINDOW_BOUND_COLUMNS])
    sum_counts = sum_by(counts_table.keys, "on_time_count", "missed_count")

    def update_counts(events: DataFrame, _: BatchProgress, batch_id: int) -> None:
        cart_events = assign_windows(
            filter_timestamped_events(events.where("is_add")), "event_at", size, slide
        )
        is_late = is_window_closed(millis(allowance)).cast("int")
        increments = cart_events.withColumns(
            {"on_time_count": 1 - is_late, "missed_count": is_late}
        )
        merge_into(counts_table, increments, sum_counts, batch_id)

    is_add = col("event_name") == "addcart"
    events = job.stream(APP_EVENTS).select(
        "seq",
        "event_ts",
        is_add.alias("is_add"),
        when(is_add, col("page_id")).alias("page_id"),
    )
    quarantine_window_overflows(job, events.where("is_add"), size, slide)
    foreach_batch_with_max_event_time(
        job, "cart_windows", events, "seq", "event_ts", update_counts
    )
    return job.result(counts_table)


def late_event_diversion(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Route events that are too late for their window to a side output instead of dropping them.

    Returns ``late_events``. All other events with a user and a timestamp go to ``accepted_events``.
    """
    job = Job(spark, source, run)
    late_table = job.append_table("late_events")
    accepted_table = job.append_table("accepted_events")

    def route_events(events: DataFrame, _: BatchProgress, batch_id: int) -> None:
        is_too_late = is_window_closed(millis(lateness))
        with cached(events):
            windowed = assign_windows(
                filter_timestamped_events(events, "guid"), "event_at", size
            )
            outputs = {
                late_table: windowed.where(is_too_late),
                accepted_table: windowed.where(~is_too_late),
            }
            job.commit(
                batch_id, {table: _with_lateness(df) for table, df in outputs.items()}
            )

    events = job.stream(APP_EVENTS).select("seq", "guid", "event_name", "event_ts")
    quarantine_window_overflows(job, filter_not_null(events, "guid"), size)
    foreach_batch_with_max_event_time(
        job, "diversion", events, "seq", "event_ts", route_events
    )
    return job.result(late_table)


def late_window_firings(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit each user's window count when the window ends, and again for each accepted late row.

    Rows later than ``lateness`` go to ``late_events``. A window's state is evicted once its allowed
    lateness has elapsed.
    """
    job = Job(spark, source, run)
    firings_table = job.append_table("firings")
    late_table = job.append_table("late_events")
    open_windows = job.state_table("open_windows")
    sum_counts = sum_by(_USER_WINDOW_KEYS, "on_time", "tolerated", "fired")

    def emit_firings(events: DataFrame, progress: BatchProgress, batch_id: int) -> None:
        windowed = assign_windows(
            filter_timestamped_events(events, "guid"), "event_at", size
        )
        is_too_late = is_window_closed(millis(lateness))
        is_late = is_window_closed().cast("int")
        increments = windowed.where(~is_too_late).withColumns(
            {"on_time": 1 - is_late, "tolerated": is_late, "fired": lit(0)}
        )
        end_ms = unix_millis("window_end")
        windows = sum_counts(union_by_name(open_windows.before(batch_id), increments))
        windows = windows.withColumn(
            "due", count_firings_due(progress.has_reached(end_ms))
        )
        with cached(events), cached(windows):
            unexpired_windows = windows.where(
                ~progress.has_reached(end_ms + millis(lateness))
            )
            outputs = {
                firings_table: expand_late_firings(windows, _USER_WINDOW_KEYS),
                late_table: _with_lateness(windowed.where(is_too_late)),
            }
            state = unexpired_windows.drop("fired").withColumnRenamed("due", "fired")
            job.commit(batch_id, outputs, {open_windows: state})

    events = job.stream(APP_EVENTS).select("seq", "guid", "event_name", "event_ts")
    quarantine_window_overflows(job, filter_not_null(events, "guid"), size)
    foreach_batch_with_max_event_time(
        job, "firings", events, "seq", "event_ts", emit_firings
    )
    return job.result(firings_table)


def marker_window_firings(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    marker: str = MARKER_EVENT,
) -> DataFrame:
    """Fire a user's window early on each marker event, and again when the window ends.

    Markers are excluded from counts, firing doesn't purge state, and rows for a closed window are
    dropped.
    """
    job = Job(spark, source, run)
    firings_table = job.append_table("firings")
    open_windows = job.state_table("open_windows")

    def emit_firings(events: DataFrame, progress: BatchProgress, batch_id: int) -> None:
        windowed = assign_windows(
            filter_timestamped_events(events, "guid"), "event_at", size
        ).where(~is_window_closed())
        aggregations = {"event_count": fold.total((~col("is_marker")).cast("int"))}
        prior_state = open_windows.before(batch_id)
        has_ended = progress.has_reached(unix_millis("window_end"))
        with cached(windowed.select(*_USER_WINDOW_KEYS, "seq", "is_marker")) as on_time:
            # Only windows that contain a marker need to be sorted.
            marker_keys = (
                on_time.where("is_marker").select(*_USER_WINDOW_KEYS).distinct()
            )
            marker_window_events = lookup_join(
                on_time, marker_keys, _USER_WINDOW_KEYS, "left_semi"
            )
            running_counts = with_running_aggregates(
                marker_window_events,
                _USER_WINDOW_KEYS,
                ["seq"],
                aggregations,
                seeds=prior_state,
            )
            totals = final(
                on_time, _USER_WINDOW_KEYS, ["seq"], aggregations, seeds=prior_state
            )
            firings = union_by_name(
                running_counts.where("is_marker").withColumn("kind", lit("early")),
                totals.where(has_ended)
                .where("event_count > 0")
                .withColumn("kind", lit("final")),
            ).withColumnRenamed("seq", "marker_seq")
            job.commit(
                batch_id,
                {
                    firings_table: firings.select(
                        "guid", "window_start", "marker_seq", "kind", *aggregations
                    )
                },
                {open_windows: totals.where(~has_ended)},
            )

    is_marker = col("event_name").eqNullSafe(marker).alias("is_marker")
    events = job.stream(APP_EVENTS).select("seq", "guid", "event_ts", is_marker)
    quarantine_window_overflows(job, filter_not_null(events, "guid"), size)
    foreach_batch_with_max_event_time(
        job, "firings", events, "seq", "event_ts", emit_firings
    )
    return job.result(firings_table)


def _with_lateness(df: DataFrame) -> DataFrame:
    overdue_ms = try_subtract(MAX_EVENT_TIME, unix_millis("window_end")).alias(
        "overdue_ms"
    )
    return df.select("seq", "guid", "event_name", "event_ts", "window_end", overdue_ms)
