"""Epoch-aligned time windows with an inclusive start and an exclusive end."""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    try_add,
    try_subtract,
    unix_micros,
    when,
    window,
)

from rillwork.frames import Transform, aggregate, union_by_name, sum_by
from rillwork.functions.times import format_duration, micros, period_number
from rillwork.plans.hot_keys import is_key_in_hashes
from rillwork.session import task_count

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
SPAN = "_span"

# Exploding a row into this many windows is cheaper than the shuffle needed to aggregate panes.
_LOW_OVERLAP_THRESHOLD = 4

# Span length, in window sizes. Only panes in the first window are replicated to the previous span.
_SPAN_LENGTH = 32

# A span's task buffers its windows three times: in the partial and final aggregates, and in a sort.
_SPAN_TASK_FACTOR = 3

# Raw rows outnumber pre-aggregated rows whenever timestamps repeat, so they get more tasks.
_UNAGGREGATED_TASK_FACTOR = 2


def time_window(
    time: Column | str, size: timedelta, slide: timedelta | None = None
) -> Column:
    """Return a tumbling window column, or a sliding window column if ``slide`` is given."""
    return window(time, format_duration(size), format_duration(slide or size))


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``."""
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return df.withColumns(bounds).drop("window")


def assign_windows(
    df: DataFrame, time: Column | str, size: timedelta, slide: timedelta | None = None
) -> DataFrame:
    """Emit each row once per window that contains it, with the window's bounds.

    Windows whose bounds overflow the timestamp range are dropped.
    """
    size_us = micros(size)
    slide_us = micros(slide or size)
    if not 0 < slide_us <= size_us:
        raise ValueError("A window's slide must be positive and at most its size.")
    time_us = unix_micros(time)
    offsets = [
        pmod(time_us, lit(slide_us)) + shift for shift in range(0, size_us, slide_us)
    ]
    offset_df = df.withColumn(
        "_age", explode(array(*offsets)) if len(offsets) > 1 else offsets[0]
    )
    start = try_subtract(time_us, "_age")
    end = try_add(start, lit(size_us))
    valid_df = offset_df.where((col("_age") < size_us) & end.isNotNull())
    return valid_df.withColumns(
        dict(zip(WINDOW_BOUND_COLUMNS, map(timestamp_micros, (start, end))))
    ).drop("_age")


def window_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    figures: Mapping[str, Column],
    size: timedelta,
    slide: timedelta | None = None,
    watermark_delay: timedelta | None = None,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by key and window.

    On a stream, a window closes once the maximum event time is ``watermark_delay`` past its end,
    which evicts its state and drops late rows. Without a watermark, windows stay open.
    """
    if watermark_delay is not None:
        df = df.withWatermark(time, format_duration(watermark_delay))
    return with_window_bounds(
        aggregate(df, [*keys, time_window(time, size, slide)], figures)
    )


def period_start(time: str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its tumbling period."""
    if period <= timedelta(0):
        raise ValueError(f"A length of time must be positive, not {period}.")
    time_us = unix_micros(time)
    return timestamp_micros(time_us - pmod(time_us, lit(micros(period))))


def assign_windows_by_panes(
    df: DataFrame,
    time: str,
    size: timedelta,
    slide: timedelta,
    pre_aggregate: Transform,
    gather_by: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``assign_windows``, for rows that ``pre_aggregate`` can combine by window bounds.

    When many windows overlap, rows are aggregated once per pane (a non-overlapping sub-window),
    and only those partial aggregates are exploded into windows.

    With ``gather_by``, the explode is deferred until after the last shuffle. The result is
    partitioned by those columns and ``SPAN``, the time range in which a window starts, so
    aggregations and rankings whose keys include all of these need no further shuffle.
    """
    if gather_by is None and size <= slide * _LOW_OVERLAP_THRESHOLD:
        return assign_windows(df, time, size, slide)
    pane_size = timedelta(microseconds=math.gcd(micros(size), micros(slide)))
    panes_df = pre_aggregate(assign_windows(df, time, pane_size)).withColumnRenamed(
        "window_start", "_pane"
    )
    if gather_by is None:
        return assign_windows(panes_df, "_pane", size, slide).drop("_pane")
    return _assign_windows_by_span(panes_df, gather_by, "_pane", size, slide).drop(
        "_pane"
    )


def should_group_by_span(size: timedelta, slide: timedelta) -> bool:
    """Check that windows overlap and ``size`` is a multiple of ``slide`` that keeps spans small."""
    return any(size == slide * multiple for multiple in range(2, _SPAN_LENGTH + 1))


def _assign_windows_by_span(
    df: DataFrame, keys: Sequence[str], time: str, size: timedelta, slide: timedelta
) -> DataFrame:
    """Shuffle each row to the one or two spans its windows start in, then assign the windows."""
    span_us = micros(size) * _SPAN_LENGTH
    time_us = unix_micros(time)
    row_span = period_number(time_us, span_us)
    needs_prev_span = pmod(time_us, lit(span_us)) < micros(size)
    spans = when(needs_prev_span, array(row_span - 1, row_span)).otherwise(
        array(row_span)
    )
    num_partitions = task_count(df.sparkSession) * _SPAN_TASK_FACTOR
    partitioned_df = df.withColumn(SPAN, explode(spans)).repartition(
        num_partitions, *keys, SPAN
    )
    window_span = period_number(unix_micros("window_start"), span_us)
    return assign_windows(partitioned_df, time, size, slide).where(
        window_span == col(SPAN)
    )


def cumulate(
    steps_df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    step: timedelta,
    period: timedelta,
) -> DataFrame:
    """Convert per-step sums into cumulative sums from the period's start to each step's end.

    Empty steps are forward-filled up to the end of the period. The input has at most
    ``period / step`` rows per key and period, regardless of event volume.
    """
    if period % step:
        raise ValueError("The period must be a whole number of steps.")
    period_window = Window.partitionBy(*keys, "window_start").orderBy("window_end")
    period_end = col("window_start") + lit(period)
    fill_until = coalesce(
        lead("window_end").over(period_window) - lit(step), period_end
    )
    cumulative_df = steps_df.withColumn(
        "window_start", period_start("window_start", period)
    ).withColumns(
        {
            "_until": fill_until,
            **{name: F.sum(name).over(period_window) for name in sums},
        }
    )
    window_ends = explode(sequence("window_end", "_until", lit(step)))
    return cumulative_df.select(
        *keys, "window_start", window_ends.alias("window_end"), *sums
    )


def aggregate_with_eviction(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    retention: timedelta,
    evict_condition: Column,
    sums: Mapping[str, Column],
    hot_hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Aggregate windowed rows after evicting those that have expired or match ``evict_condition``.

    A row expires if it is at least ``retention`` older than the latest row of its key and window,
    including rows that match ``evict_condition``. Rows are pre-aggregated by timestamp, so group
    size is bounded by the window's length rather than its event volume.

    Pre-aggregation adds a shuffle and barely shrinks low-volume windows. Pass ``hot_hashes``, from
    ``find_hot_key_hashes`` on the keys and bounds, to pre-aggregate only the hot windows. The
    result is the same.

    Returns:
        The keys and bounds, ``kept_count``, ``evicted_count`` and the ``sums`` over retained rows.
    """
    group_cols = [*keys, *WINDOW_BOUND_COLUMNS]
    row_exprs = {"_unwanted": evict_condition.eqNullSafe(True), "_rows": lit(1), **sums}
    partials_df = df.select(
        *group_cols, time, *(value.alias(name) for name, value in row_exprs.items())
    )
    pre_aggregate = sum_by([*group_cols, time, "_unwanted"], "_rows", *sums)
    if hot_hashes is None:
        partials_df = pre_aggregate(partials_df)
    else:
        if hot_hashes:
            is_hot = is_key_in_hashes(group_cols, hot_hashes)
            partials_df = union_by_name(
                partials_df.where(~is_hot), pre_aggregate(partials_df.where(is_hot))
            )
        num_partitions = task_count(df.sparkSession) * _UNAGGREGATED_TASK_FACTOR
        partials_df = partials_df.repartition(num_partitions, *group_cols)
    age = unix_micros(F.max(time).over(Window.partitionBy(*group_cols))) - unix_micros(
        time
    )
    flagged_df = partials_df.withColumn(
        "_kept", (age < micros(retention)) & ~col("_unwanted")
    )
    is_retained = col("_kept")
    agg_exprs = {
        "kept_count": F.sum(when(is_retained, col("_rows")).otherwise(0)),
        "evicted_count": F.sum(when(~is_retained, col("_rows")).otherwise(0)),
        **{name: F.sum(when(is_retained, col(name))) for name in sums},
    }
    return aggregate(flagged_df, group_cols, agg_exprs)


def concat_ordered(text_col: str, order_by: Sequence[str], separator: str) -> Column:
    """Return an aggregate that concatenates a group's strings, sorted by ``order_by``."""
    return array_join(
        sort_array(collect_list(struct(*order_by, text_col)))[text_col], separator
    )
