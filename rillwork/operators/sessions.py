"""Session windows: group rows into sessions separated by an inactivity gap.

``session_window`` sorts all rows of a key in one task. Here rows are pre-aggregated into time
buckets as long as the gap, so a bucket never spans two sessions. The per-key sort then scales
with the time range, not the event volume: at most 2,880 rows a day for a 30-second gap.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from rillwork.frames import aggregate
from rillwork.functions.times import micros, period_number


def session_pieces(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate rows into partial sessions for ``merge_sessions`` to combine."""
    if gap <= timedelta(0):
        raise ValueError(f"The gap must be positive, not {gap}.")
    agg_exprs = {
        "window_start": F.min(time),
        "window_end": F.max(time) + lit(gap),
        **{name: F.sum(value) for name, value in sums.items()},
    }
    time_bucket = period_number(unix_micros(time), micros(gap)).alias("_slot")
    return aggregate(rows, [*keys, time_bucket], agg_exprs).drop("_slot")


def merge_sessions(
    pieces: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Merge adjacent or overlapping sessions per key. The result can be merged incrementally."""
    window = Window.partitionBy(*keys).orderBy("window_start")
    prev_max_end = F.max("window_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = pieces.withColumn("_breaks", col("window_start") > prev_max_end)
    sessionized_df = flagged_df.withColumn("_session", count_if("_breaks").over(window))
    agg_exprs = {
        "window_start": F.min("window_start"),
        "window_end": F.max("window_end"),
        **{name: F.sum(name) for name in sums},
    }
    return aggregate(sessionized_df, [*keys, "_session"], agg_exprs).drop("_session")


def sessions(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: timedelta,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session, spanning from its first event to ``gap`` after its last.

    Events exactly ``gap`` apart belong to the same session.
    """
    return merge_sessions(session_pieces(rows, keys, time, gap, sums), keys, list(sums))
