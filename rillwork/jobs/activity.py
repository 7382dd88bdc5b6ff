"""User activity aggregated over event-time windows.

By default, late events update their windows. Streaming runs can pass ``close_after``: once the
maximum event time is that far past a window's end, the window is finalized and its state evicted.
Events whose window bounds overflow the timestamp range are written to the ``unwindowed`` output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from rillwork.frames import Transform, aggregate, filter_not_null, sum_by
from rillwork.jobs.events import (
    MARKER_EVENT,
    prepare_session_events,
    prepare_window_events,
)
from rillwork.operators.custom import GroupProcessor, apply_to_groups
from rillwork.operators.ranking import RANK, top_n
from rillwork.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    SPAN,
    assign_windows_by_panes,
    aggregate_with_eviction,
    concat_ordered,
    should_group_by_span,
    assign_windows,
)
from rillwork.plans.hot_keys import find_hot_key_hashes
from rillwork.sources.tables import APP_EVENTS
from rillwork.streaming.job import Job, Run
from rillwork.streaming.windows import (
    maintain_session_windows,
    merge_windows,
    recompute_windows,
)

WINDOW = timedelta(seconds=30)
SLIDE = timedelta(seconds=10)
SESSION_GAP = timedelta(seconds=30)

_USER_WINDOW_KEYS = ("guid", *WINDOW_BOUND_COLUMNS)


def user_activity_sliding(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Compute each user's action count, duration stats and longest action per sliding window."""
    job = Job(spark, source, run)
    events = prepare_window_events(job, _read_events(job, "guid"), size, slide)
    has_duration = isnotnull("duration_ms")
    actions = events.select(
        "guid",
        "event_at",
        lit(1).alias("event_count"),
        has_duration.cast("int").alias("timed_count"),
        col("duration_ms").alias("total_ms"),
        col("duration_ms").alias("max_ms"),
        when(has_duration, col("seq")).alias("longest_seq"),
        when(has_duration, col("event_name")).alias("longest_event"),
    )
    activity = merge_windows(
        job,
        "user_activity",
        actions,
        _USER_WINDOW_KEYS,
        summarize=lambda batch: assign_windows_by_panes(
            batch, "event_at", size, slide, _merge_activity
        ),
        merge=_merge_activity,
        time="event_at",
        close_after=close_after,
    )
    return job.result(activity).drop("timed_count")


def _merge_activity(parts: DataFrame) -> DataFrame:
    min_seq_tiebreaker = bitwise_not("longest_seq")
    longest_action = F.max(
        struct("max_ms", min_seq_tiebreaker, "longest_seq", "longest_event")
    )
    aggregations = {
        "event_count": F.sum("event_count"),
        "timed_count": F.sum("timed_count"),
        "total_ms": F.sum("total_ms"),
        "avg_ms": try_divide(F.sum("total_ms"), F.sum("timed_count")),
        **{
            name: longest_action[name]
            for name in ("max_ms", "longest_seq", "longest_event")
        },
    }
    return aggregate(parts, _USER_WINDOW_KEYS, aggregations)


def longest_actions_sliding(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    n: int = 2,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Return each user's longest actions per sliding window, breaking ties by lowest ``seq``."""
    job = Job(spark, source, run)
    action_columns = ["seq", "event_name", "page_id", "duration_ms"]
    events = prepare_window_events(
        job, _read_events(job, "guid", "duration_ms"), size, slide
    )

    def rank_by_duration(rows: DataFrame) -> DataFrame:
        ranked = top_n(rows, _USER_WINDOW_KEYS, [desc("duration_ms"), "seq"], n)
        return ranked.select(*_USER_WINDOW_KEYS, RANK, *action_columns)

    longest_actions = merge_windows(
        job,
        "longest_actions",
        events.select("guid", "event_at", *action_columns),
        _USER_WINDOW_KEYS,
        summarize=lambda batch: assign_windows_by_panes(
            batch, "event_at", size, slide, rank_by_duration
        ),
        merge=rank_by_duration,
        time="event_at",
        close_after=close_after,
    )
    return job.result(longest_actions)


def page_top_events_sliding(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    slide: timedelta = SLIDE,
    n: int = 2,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Return each page's top event types by average duration per sliding window."""
    job = Job(spark, source, run)
    page_window_keys = ["page_id", *WINDOW_BOUND_COLUMNS]
    events = prepare_window_events(
        job, _read_events(job, "page_id", "event_name", "duration_ms"), size, slide
    )
    # Pre-partition only in single-batch runs; merging with earlier batches reshuffles anyway.
    partition_keys = (
        ["page_id"]
        if job.is_single_batch and should_group_by_span(size, slide)
        else None
    )
    group_keys = [*page_window_keys, SPAN] if partition_keys else page_window_keys

    def sum_by_event(keys: list[str]) -> Transform:
        return sum_by([*keys, "event_name"], "duration_ms", "actions")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return assign_windows_by_panes(
            batch,
            "event_at",
            size,
            slide,
            sum_by_event(page_window_keys),
            partition_keys,
        )

    def rank_by_avg_duration(totals: DataFrame) -> DataFrame:
        averages = totals.withColumn("avg_ms", col("duration_ms") / col("actions"))
        ranked = top_n(averages, group_keys, [desc("avg_ms"), "event_name"], n)
        return ranked.select(*page_window_keys, RANK, "event_name", "avg_ms")

    top_events = merge_windows(
        job,
        "top_events",
        events.selectExpr(
            "page_id", "event_name", "event_at", "duration_ms", "1 AS actions"
        ),
        page_window_keys,
        summarize=aggregate_batch,
        merge=sum_by_event(group_keys),
        report=rank_by_avg_duration,
        time="event_at",
        close_after=close_after,
    )
    return job.result(top_events)


def user_window_trails(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    logic: GroupProcessor | None = None,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Concatenate each user's actions per window in event-time order, as ``first>second>third``.

    ``logic`` overrides this aggregation. It receives the group key (user and window bounds) and a
    table of the group's rows.
    """
    job = Job(spark, source, run)
    events = prepare_window_events(job, _read_events(job, "guid", "event_name"), size)
    if logic is None:
        events = events.select("seq", "guid", "event_name", "event_at")

    def aggregate_windows(rows: DataFrame) -> DataFrame:
        if logic is not None:
            return apply_to_groups(logic, _USER_WINDOW_KEYS, rows)
        trail = concat_ordered("event_name", ["event_at", "seq"], ">")
        return aggregate(
            rows, _USER_WINDOW_KEYS, {"event_count": count("*"), "trail": trail}
        )

    windowed = assign_windows(events, "event_at", size)
    trails = recompute_windows(
        job,
        "trails",
        windowed,
        _USER_WINDOW_KEYS,
        aggregate_windows,
        "event_at",
        close_after,
    )
    return job.result(trails)


def evicted_window_counts(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    keep: timedelta = timedelta(seconds=10),
    close_after: timedelta | None = None,
) -> DataFrame:
    """Aggregate non-marker events within ``keep`` of the latest event in each user's window."""
    job = Job(spark, source, run)
    is_marker = (col("event_name") == MARKER_EVENT).alias("is_marker")
    events = prepare_window_events(job, _read_events(job, "guid"), size)
    windowed = assign_windows(
        events.select("guid", "event_at", "duration_ms", is_marker), "event_at", size
    )

    def aggregate_windows(rows: DataFrame) -> DataFrame:
        sums = {"kept_ms": col("duration_ms")}
        # In multi-batch runs, hot key detection would rerun the join that fetches earlier rows.
        hot_key_hashes = (
            find_hot_key_hashes(rows, _USER_WINDOW_KEYS)
            if job.is_single_batch
            else None
        )
        return aggregate_with_eviction(
            rows, ["guid"], "event_at", keep, col("is_marker"), sums, hot_key_hashes
        )

    counts = recompute_windows(
        job,
        "kept",
        windowed,
        _USER_WINDOW_KEYS,
        aggregate_windows,
        "event_at",
        close_after,
    )
    return job.result(counts)


def user_sessions(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    gap: timedelta = SESSION_GAP,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Sessionize each user's events using an inactivity gap."""
    job = Job(spark, source, run)
    sessions = maintain_session_windows(
        job,
        "sessions",
        prepare_session_events(job, _read_events(job, "guid"), gap).select(
            "guid", "event_at", "duration_ms"
        ),
        ["guid"],
        time="event_at",
        gap=gap,
        sums={"event_count": lit(1), "total_ms": col("duration_ms")},
        close_after=close_after,
    )
    return job.result(sessions)


def site_busy_periods(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    gap: timedelta = SESSION_GAP,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Find periods of continuous activity across all users. Gaps between them indicate outages."""
    job = Job(spark, source, run)
    periods = maintain_session_windows(
        job,
        "busy_periods",
        prepare_session_events(job, _read_events(job), gap).select("event_at"),
        [],
        time="event_at",
        gap=gap,
        sums={"event_count": lit(1)},
        close_after=close_after,
    )
    return job.result(periods)


def _read_events(job: Job, *required_columns: str) -> DataFrame:
    return filter_not_null(job.stream(APP_EVENTS), *required_columns)
