"""Turnover aggregations and rankings over the bid stream.

By default, a late bid is still processed and updates its window. Streaming runs can pass a
watermark delay as ``close_after``, typically one second: once the maximum bid time is that far
past a window's end, the window is finalized, its state is evicted and its late bids are dropped.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, isnull, when

from rillwork.frames import with_pushdown_barrier, filter_not_null
from rillwork.functions.numbers import is_finite
from rillwork.functions.times import parse_timestamp
from rillwork.operators.ranking import RANK, top_n
from rillwork.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    cumulate,
    period_start,
    window_aggregate,
    assign_windows,
)
from rillwork.sources.tables import BIDS
from rillwork.streaming.groups import derive_groups, maintain_aggregate
from rillwork.streaming.job import Job, Run
from rillwork.streaming.windows import merge_windows


def with_bid_time(bids: DataFrame) -> DataFrame:
    """Add ``bid_at``, which is null for bids that lack a valid timestamp or a finite price."""
    bid_at = when(is_finite(col("price")), parse_timestamp(col("bidtime")))
    return bids.withColumn("bid_at", with_pushdown_barrier(bid_at))


def turnover(
    bids: DataFrame,
    size: timedelta,
    slide: timedelta | None = None,
    close_after: timedelta | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the total price and count of valid bids per window, for batch or streaming input."""
    valid_bids = filter_not_null(with_bid_time(bids), "bid_at")
    aggregations = {"price_amt": F.sum("price"), "bid_cnt": count("*")}
    totals = window_aggregate(
        valid_bids, keys, "bid_at", aggregations, size, slide, close_after
    )
    return totals.select(*WINDOW_BOUND_COLUMNS, *keys, *aggregations)


def bid_turnover_tumbling(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = timedelta(minutes=2),
    close_after: timedelta | None = None,
) -> DataFrame:
    """Aggregate turnover in tumbling windows. Invalid bids are written to ``rejected_bids``."""
    job = Job(spark, source, run)
    bids = job.stream(BIDS)
    job.archive(
        "rejected_bids", with_bid_time(bids).where(isnull("bid_at")).drop("bid_at")
    )
    totals = turnover(bids, size, close_after=close_after)
    return job.result(maintain_aggregate(job, "turnover", totals, WINDOW_BOUND_COLUMNS))


def bid_turnover_sliding(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = timedelta(minutes=5),
    slide: timedelta = timedelta(minutes=1),
    close_after: timedelta | None = None,
) -> DataFrame:
    """Aggregate turnover in sliding windows of length ``size``, starting every ``slide``."""
    job = Job(spark, source, run)
    totals = turnover(job.stream(BIDS), size, slide, close_after)
    return job.result(maintain_aggregate(job, "turnover", totals, WINDOW_BOUND_COLUMNS))


def bid_turnover_day_to_date(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    step: timedelta = timedelta(minutes=2),
    period: timedelta = timedelta(days=1),
    close_after: timedelta | None = None,
) -> DataFrame:
    """Compute cumulative turnover since midnight at every step, from the first bid to the end of the day.

    Bids are pre-aggregated per step before the running total is computed, so the work per bid
    doesn't grow with the number of windows it belongs to.
    """
    job = Job(spark, source, run)
    totals = turnover(job.stream(BIDS), step, close_after=close_after)
    by_period = totals.withColumn("window_start", period_start("window_start", period))
    step_totals = maintain_aggregate(job, "steps", by_period, WINDOW_BOUND_COLUMNS)

    def accumulate(df: DataFrame) -> DataFrame:
        return cumulate(df, [], ["price_amt", "bid_cnt"], step, period)

    return job.result(
        derive_groups(
            job,
            "turnover",
            step_totals,
            ["window_start"],
            accumulate,
            WINDOW_BOUND_COLUMNS,
        )
    )


def top_suppliers_per_window(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = timedelta(minutes=10),
    n: int = 2,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Return the top ``n`` suppliers by turnover in each window, with their bid counts."""
    job = Job(spark, source, run)
    totals = turnover(
        job.stream(BIDS), size, close_after=close_after, keys=["supplier_id"]
    )
    by_supplier = maintain_aggregate(
        job, "supplier_turnover", totals, [*WINDOW_BOUND_COLUMNS, "supplier_id"]
    )

    def rank(df: DataFrame) -> DataFrame:
        # Round so that floating-point summation order doesn't affect tie-breaking.
        rounded = df.withColumn("price_amt", F.round("price_amt", 4))
        ranked = top_n(
            rounded,
            WINDOW_BOUND_COLUMNS,
            [desc("price_amt"), asc_nulls_last("supplier_id")],
            n,
        )
        return ranked.select(
            *WINDOW_BOUND_COLUMNS, RANK, "supplier_id", "price_amt", "bid_cnt"
        )

    top_suppliers = derive_groups(
        job,
        "top_suppliers",
        by_supplier,
        WINDOW_BOUND_COLUMNS,
        rank,
        [*WINDOW_BOUND_COLUMNS, RANK],
    )
    return job.result(top_suppliers)


def top_bids_per_window(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = timedelta(minutes=10),
    n: int = 2,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Return the top ``n`` bids by price in each window. Only those are kept in state between batches."""
    job = Job(spark, source, run)
    bids = job.stream(BIDS)
    order_by = [desc("price"), *map(asc_nulls_last, ["bidtime", "item", "supplier_id"])]
    top_bids = merge_windows(
        job,
        "top_bids",
        filter_not_null(with_bid_time(bids), "bid_at"),
        WINDOW_BOUND_COLUMNS,
        merge=lambda df: top_n(df, WINDOW_BOUND_COLUMNS, order_by, n).select(
            *WINDOW_BOUND_COLUMNS, RANK, *bids.columns
        ),
        summarize=lambda batch: assign_windows(batch, "bid_at", size),
        time="bid_at",
        close_after=close_after,
    )
    return job.result(top_bids)
