"""Per-row watermarks and the window firings they trigger.

Spark advances its watermark once per micro-batch and drops late rows silently, so which rows are
late depends on the batching. Here each row is checked against the maximum event time of the rows
that arrived before it (``front``). This makes lateness deterministic and lets late rows be kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    try_subtract,
    unix_millis,
    when,
)

from rillwork.frames import aggregate
from rillwork.operators import running as fold
from rillwork.operators.rows import explode_range
from rillwork.operators.running import with_running_aggregates
from rillwork.session import materialize

MAX_EVENT_TIME = "front"


def with_max_event_time(
    df: DataFrame, order_col: str, time_ms_col: str, initial_ms: int | None = None
) -> DataFrame:
    """Add ``front``, the maximum of earlier event times and ``initial_ms`` (null if none exist)."""
    folds = {MAX_EVENT_TIME: fold.max_fold(col(time_ms_col))}
    with_max = with_running_aggregates(
        df, [], [order_col], folds, include_current=False
    )
    return with_max.withColumn(
        MAX_EVENT_TIME, greatest(MAX_EVENT_TIME, lit(initial_ms).cast("long"))
    )


def watermark_ms(delay_ms: int) -> Column:
    """Return the event time up to which the input is considered complete when a row arrives."""
    if delay_ms < 0:
        raise ValueError("The allowance for disorder can't be negative.")
    return try_subtract(MAX_EVENT_TIME, lit(delay_ms + 1))


def is_window_closed(lateness_ms: int = 0) -> Column:
    """Check whether the maximum event time is at least ``lateness_ms`` past the window's end."""
    return (col(MAX_EVENT_TIME) >= unix_millis("window_end") + lateness_ms).eqNullSafe(
        True
    )


def count_firings_due(has_ended: Column) -> Column:
    """Count the firings due for a window, given its ``on_time`` and ``tolerated`` row counts."""
    return (has_ended & (col("on_time") > 0)).cast("long") + col("tolerated")


def expand_late_firings(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per window firing, numbered from ``fired + 1`` through ``due``.

    The maximum event time never decreases, so a window's on-time rows all arrive before its
    allowed late rows. The two counts therefore determine every firing, and no sort is needed.
    """
    firings = explode_range(counts, "firing_no", col("fired") + 1, col("due"))
    late_count = col("firing_no") - (col("on_time") > 0).cast("long")
    return firings.select(
        *group_cols,
        col("firing_no").cast("int"),
        when(late_count == 0, "on_time").otherwise("late").alias("kind"),
        (col("on_time") + late_count).alias("event_count"),
    )


def compute_combined_watermark(
    df: DataFrame, source_col: str, tick_col: str, time_ms_col: str
) -> DataFrame:
    """Compute the minimum watermark across all sources for each value of ``tick_col``.

    A source's watermark is its maximum event time up to that tick, minus 1 ms. Rows are aggregated
    to one per source and tick before any sorting.

    Returns:
        The tick column, ``watermark_ms``, ``slowest`` (the lowest source on ties) and ``spread_ms``
        to the fastest source. The last three are null until every source has a watermark.
    """
    watermarks = materialize(
        aggregate(df, [source_col, tick_col], {"mark": F.max(time_ms_col) - 1})
    )
    ticks = with_running_aggregates(
        watermarks.select(tick_col).distinct(),
        [],
        [tick_col],
        {"tick_no": fold.count()},
    )
    tick_count = watermarks.select(count_distinct(tick_col)).scalar()
    source_count = watermarks.select(count_distinct(source_col)).scalar()

    source_window = Window.partitionBy(source_col).orderBy("tick_no")
    intervals = watermarks.join(ticks, tick_col).select(
        source_col,
        "tick_no",
        F.max("mark").over(source_window).alias("mark"),
        coalesce(lead("tick_no").over(source_window) - 1, tick_count).alias(
            "idle_until"
        ),
    )
    forward_filled = intervals.withColumn(
        "tick_no", explode(sequence("tick_no", "idle_until"))
    )
    aggregates = {
        "watermark_ms": F.min("mark"),
        "slowest": F.min(struct("mark", source_col))[source_col],
        "spread_ms": try_subtract(F.max("mark"), F.min("mark")),
    }
    combined = aggregate(
        forward_filled, ["tick_no"], {"inputs": count("mark"), **aggregates}
    )
    complete = combined.where(col("inputs") == source_count)
    return ticks.join(complete, "tick_no", "left").select(tick_col, *aggregates)
