"""Arrival-time, processing-time and count windows, none of which depend on event time."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from rillwork.frames import Transform, filter_not_null, union_by_name, sum_by, unchanged
from rillwork.jobs.activity import SESSION_GAP, SLIDE, WINDOW
from rillwork.operators.count_windows import ROW_NO
from rillwork.operators.sessions import merge_sessions, session_pieces
from rillwork.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    assign_windows_by_panes,
    period_start,
)
from rillwork.session import run_concurrently
from rillwork.sources.tables import APP_EVENTS
from rillwork.streaming.groups import merge_into
from rillwork.streaming.job import Job, Run
from rillwork.streaming.ordered import maintain_count_windows
from rillwork.streaming.windows import extend_sessions

_SCOPE_KEYS = ["scope", "guid"]


def arrival_time_windows(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Count events in tumbling, sliding and session windows by recorded arrival time.

    Each window type is computed per user (scope ``user``) and globally (scope ``all``).
    """
    return _count_by_time_window(
        Job(spark, source, run), col("arrived_at"), size, slide, gap
    )


def wall_clock_windows(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Count events in tumbling, sliding and session windows by processing time.

    This measures the job's load. A row's timestamp is the start of its micro-batch, which Spark
    checkpoints, so a replayed batch is assigned to the same windows.
    """
    return _count_by_time_window(
        Job(spark, source, run), current_timestamp(), size, slide, gap
    )


def user_count_windows(
    spark: SparkSession, source: str, run: Run | None = None, *, size: int = 10
) -> DataFrame:
    """Aggregate each user's events in tumbling windows of ``size`` rows, emitting only complete windows."""

    def add_window_number(windows: DataFrame) -> DataFrame:
        window_no = expr(f"{ROW_NO} div {size:d}").alias("window_no")
        return windows.select("guid", window_no, "first_seq", "last_seq", "total_ms")

    return _aggregate_count_windows(
        Job(spark, source, run), ["guid"], size, size, add_window_number
    )


def user_count_windows_sliding(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: int = 10,
    slide: int = 2,
) -> DataFrame:
    """Aggregate each user's last ``size`` events after every ``slide`` events from that user."""
    return _aggregate_count_windows(
        Job(spark, source, run), ["guid"], size, slide, unchanged
    )


def global_count_windows(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: int = 10,
    slide: int = 2,
) -> DataFrame:
    """Aggregate the whole stream in sliding count windows, flagging those that are also tumbling windows."""

    def add_tumbling_flag(windows: DataFrame) -> DataFrame:
        return windows.withColumn("is_tumbling", col(ROW_NO) % size == 0)

    return _aggregate_count_windows(
        Job(spark, source, run), [], size, slide, add_tumbling_flag
    )


def _aggregate_count_windows(
    job: Job, keys: Sequence[str], size: int, slide: int, output_transform: Transform
) -> DataFrame:
    events = filter_not_null(job.stream(APP_EVENTS), *keys).select(
        *keys, "seq", "duration_ms"
    )
    aggregations = {
        "event_count": count("*"),
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "total_ms": F.sum("duration_ms"),
    }
    windows = maintain_count_windows(
        job, "windows", events, keys, "seq", size, slide, aggregations, output_transform
    )
    return job.result(windows)


def _count_by_time_window(
    job: Job, time_column: Column, size: timedelta, slide: timedelta, gap: timedelta
) -> DataFrame:
    if size % slide:
        raise ValueError("The window size must be a whole number of slides.")
    fixed_windows = job.keyed_table(
        "fixed_windows", [*_SCOPE_KEYS, *WINDOW_BOUND_COLUMNS]
    )
    sessions = job.keyed_table("sessions", [*_SCOPE_KEYS, "window_start"])
    sum_counts = sum_by(fixed_windows.keys, "event_count")
    merge_session_counts = partial(
        merge_sessions, keys=_SCOPE_KEYS, sums=["event_count"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events = _explode_scopes(batch).withColumn("event_count", lit(1))
        partial_sessions = session_pieces(
            events, _SCOPE_KEYS, "clock", gap, {"event_count": col("event_count")}
        )
        panes = assign_windows_by_panes(events, "clock", size, slide, sum_counts)
        updates = [
            partial(merge_into, fixed_windows, panes, sum_counts, batch_id),
            partial(
                extend_sessions,
                sessions,
                partial_sessions,
                merge_session_counts,
                batch_id,
            ),
        ]
        run_concurrently(job.spark, updates)

    job.each_batch(
        "windows",
        job.stream(APP_EVENTS).select("guid", time_column.alias("clock")),
        process_batch,
    )
    job.finish()
    # A tumbling window is a sliding window that starts at a multiple of its size.
    is_aligned = col("window_start") == period_start("window_start", size)
    window_types = when(is_aligned, lit(["sliding", "tumbling"])).otherwise(
        lit(["sliding"])
    )
    return union_by_name(
        fixed_windows.read().withColumn("shape", explode(window_types)),
        sessions.read().withColumn("shape", lit("session")),
    ).select("shape", *_SCOPE_KEYS, *WINDOW_BOUND_COLUMNS, "event_count")


def _explode_scopes(events: DataFrame) -> DataFrame:
    scoped_events = events.withColumn("scope", explode(lit(["user", "all"])))
    is_user_scope = col("scope") == "user"
    valid_events = scoped_events.where(~is_user_scope | isnotnull("guid"))
    return valid_events.withColumn("guid", when(is_user_scope, col("guid")))
