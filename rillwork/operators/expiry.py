"""Operators that expire rows after a time to live (TTL) or timeout."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from rillwork.functions.times import micros
from rillwork.operators import running as fold
from rillwork.operators.running import with_running_aggregates, with_lead, with_lag
from rillwork.operators.windows import period_start

_TTLS_PER_BUCKET = 16


def with_unexpired_values(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak_col: str,
    value_col: str,
    ttl: timedelta,
    output_col: str,
) -> DataFrame:
    """Add an array of the key's values less than ``ttl`` old, up to and including the current row.

    Each key is split into time buckets that are processed independently. Rows that have not
    expired by the end of their bucket are replicated to the next one.
    """
    bucket_width = ttl * _TTLS_PER_BUCKET
    row_bucket = period_start(time, bucket_width)
    buckets = array_distinct(array(row_bucket, period_start("_expiry", bucket_width)))
    bucketed = df.withColumn("_expiry", col(time) + lit(ttl))
    bucketed = bucketed.withColumn("_bucket", explode(buckets))

    sort_key = struct(time, tiebreak_col)
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(unix_micros(time))
    ttl_window = bucket_window.rangeBetween(1 - micros(ttl), Window.currentRow)
    entries = collect_list(struct(sort_key.alias("_place"), value_col)).over(ttl_window)
    # A range frame also includes later rows with the same timestamp, so filter those out.
    entries_so_far = F.filter(
        sort_array("_entries"), lambda entry: entry["_place"] <= sort_key
    )
    return (
        bucketed.withColumn("_entries", entries)
        .where(col("_bucket") == row_bucket)
        .select(*df.columns, entries_so_far[value_col].alias(output_col))
    )


def forward_fill_with_ttl(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: tuple[str, str],
    value_col: str,
    ttl: timedelta,
    refresh_on_read: bool = False,
) -> DataFrame:
    """Forward-fill nulls in ``value_col`` with the key's last non-null value, unless it expired.

    A value expires ``ttl`` after it was written or, with ``refresh_on_read``, last read. Expired
    values are never refreshed. ``order_cols`` names the timestamp and tiebreaker columns.
    """
    time = unix_micros(order_cols[0])
    folds = {
        "_stored": fold.last(
            when(isnotnull(value_col), struct(time.alias("at"), value_col))
        )
    }
    prepared = df
    is_unexpired = time - col("_stored.at") < micros(ttl)
    if refresh_on_read:
        # Every row refreshes an unexpired value, so it can only expire in a gap between two rows.
        prepared = with_lag(df, keys, order_cols, time, "_previous")
        follows_gap = time - col("_previous") >= micros(ttl)
        folds["_gap_end"] = fold.max_fold(when(follows_gap, time))
        is_unexpired = isnull("_gap_end") | (col("_gap_end") <= col("_stored.at"))
    with_state = with_running_aggregates(prepared, keys, order_cols, folds)
    filled_value = when(is_unexpired, col("_stored")[value_col])
    return with_state.withColumn(value_col, filled_value).select(df.columns)


def find_timed_out_requests(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak_col: str,
    is_response: Column,
    timeout: timedelta,
) -> DataFrame:
    """Return requests for which the key's next row is not a response before the ``deadline``.

    Every row is either a request or a response, so a response matches only the latest request.
    """
    with_next = with_lead(
        df, keys, [time, tiebreak_col], when(is_response, col(time)), "_answer_at"
    )
    requests = with_next.where(~is_response).withColumn(
        "deadline", col(time) + lit(timeout)
    )
    met_deadline = (col("_answer_at") < col("deadline")).eqNullSafe(True)
    return requests.where(~met_deadline).select(*df.columns, "deadline")
