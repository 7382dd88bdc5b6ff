"""Window and interval joins. Null join keys never match.

The equi-join key always includes a time window or bucket. This spreads a hot key across tasks
and limits comparisons to rows that are close in time. Bursts on a single key are also salted,
based on measured skew for batch inputs and on the supplied ``grid`` for streams.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    try_subtract,
    unix_micros,
    when,
)

from rillwork.frames import aggregate, filter_not_null
from rillwork.functions.times import micros, millis, period_number
from rillwork.operators.windows import period_start, time_window, with_window_bounds
from rillwork.plans.salting import SaltGrid, lookup_join, pair_join, stream_join
from rillwork.plans.slices import position

# A minimum width keeps bucket numbers small enough to add offsets without overflow.
_MIN_BUCKET_WIDTH = 4


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    size: timedelta,
    how: str = "inner",
    grid: SaltGrid = SaltGrid(),
) -> DataFrame:
    """Join rows with equal keys in the same tumbling window, and add the window's bounds.

    ``how`` is ``inner``, ``left``, ``right``, ``full``, ``left_semi`` or ``left_anti``.
    Stream-stream joins other than ``inner`` require watermarks. The time columns are dropped.
    """
    left, right = (
        side.withColumn("window", time_window(time_col, size)).drop(time_col)
        for side, time_col in zip((left, right), times, strict=True)
    )
    return with_window_bounds(_equi_join(left, right, [*keys, "window"], how, grid))


def not_in_window(
    left: DataFrame, right: DataFrame, key: str, times: tuple[str, str], size: timedelta
) -> DataFrame:
    """Return the left rows whose key is ``NOT IN`` the right keys of the same window.

    As in SQL, a null key is treated as unknown. Spark evaluates this by comparing all pairs, so
    this function uses an anti join and a join to one summary row per window instead.
    """
    left_window, right_window = (
        period_start(time_col, size).alias("_window") for time_col in times
    )
    right_summary = aggregate(
        right, [right_window], {"_has_unknown": bool_or(isnull(key))}
    )
    joined = lookup_join(
        left.select("*", left_window), right_summary, ["_window"], "left"
    )
    is_candidate = isnull("_has_unknown") | (isnotnull(key) & ~col("_has_unknown"))
    candidates = joined.where(is_candidate).select(left.columns)
    return window_join(candidates, right, [key], times, size, "left_anti")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    lower: timedelta,
    upper: timedelta,
    grid: SaltGrid = SaltGrid(),
) -> DataFrame:
    """Join rows with equal keys where ``lower <= right time - left time <= upper``.

    The time columns are timestamps, or epoch milliseconds of any magnitude. Supports batch and
    streaming inputs. With watermarked timestamps, Spark evicts rows that can no longer match.
    """
    if upper < lower:
        raise ValueError("The interval's upper end lies before its lower end.")
    has_timestamps = dict(left.dtypes)[times[0]] == "timestamp"
    min_offset, max_offset = map(micros if has_timestamps else millis, (lower, upper))
    left_time = position(left, times[0])
    right_time = position(right, times[1])
    in_range = try_subtract(right_time, left_time).between(min_offset, max_offset)
    if has_timestamps and left.isStreaming:
        # Spark needs the range condition in this form to determine when to evict state.
        in_range &= col(times[1]).between(
            *(col(times[0]) + lit(x) for x in (lower, upper))
        )

    # A left row's interval overlaps at most two buckets, and a right row belongs to exactly one.
    width = max(max_offset - min_offset, _MIN_BUCKET_WIDTH)
    start_offset = pmod(left_time, lit(width)) + min_offset
    first_bucket = period_number(left_time, width) + period_number(start_offset, width)
    left = left.withColumn("_bucket", explode(array(first_bucket, first_bucket + 1)))
    right = right.withColumn("_bucket", period_number(right_time, width))
    return (
        stream_join(left, right, [*keys, "_bucket"], grid)
        .where(in_range)
        .drop("_bucket")
    )


def flag_followed_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    max_gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Flag each left row that is followed within ``max_gap`` by a right row with equal keys.

    Avoids a many-to-many join. With buckets ``max_gap`` wide, it is enough to check the last right
    row in the left row's bucket and the first right row in the next bucket.
    """
    left_time, right_time = map(unix_micros, times)
    width = max(micros(max_gap), 1)
    bucket = period_number(right_time, width)
    right_bucketed = filter_not_null(right, *keys).withColumn(
        "_bucket", explode(array(bucket, bucket - 1))
    )
    in_bucket = col("_bucket") == bucket
    boundary_times = aggregate(
        right_bucketed,
        [*keys, "_bucket"],
        {
            "_last": F.max(when(in_bucket, right_time)),
            "_next": F.min(when(~in_bucket, right_time)),
        },
    )
    is_followed = (col("_last") >= left_time) | (
        col("_next") - left_time <= micros(max_gap)
    )
    left_bucketed = left.withColumn("_bucket", period_number(left_time, width))
    joined = lookup_join(left_bucketed, boundary_times, [*keys, "_bucket"], "left")
    return joined.select(*left.columns, is_followed.eqNullSafe(True).alias(output_col))


def _equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, grid: SaltGrid
) -> DataFrame:
    if how == "inner":
        return stream_join(left, right, keys, grid)
    if left.isStreaming or right.isStreaming:
        return left.join(right, keys, how)
    if how in ("left_semi", "left_anti"):
        return lookup_join(left, right.select(keys).distinct(), keys, how)
    return pair_join(left, right, keys, how)
