"""Streaming versions of the operators that depend on arrival order.

Spark's per-key state processes all rows of a key sequentially in one task. These functions instead
run the batch operator on each micro-batch, resuming from a state table, so a hot key is spread
across tasks as it is in a batch job. Rows may be in any order within a batch, but batches must
follow arrival order.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros

from rillwork.frames import Transform, cached, union_by_name, unchanged
from rillwork.operators.count_windows import (
    aggregate_count_windows,
    get_trailing_rows,
    number_rows,
)
from rillwork.operators.lateness import with_max_event_time
from rillwork.operators.running import Fold, final, with_running_aggregates
from rillwork.sinks.tables import AppendTable, BatchHandler
from rillwork.streaming.job import Job
from rillwork.streaming.progress import HighWaterMark, BatchProgress


def foreach_ordered_batch(
    job: Job, name: str, df: DataFrame, order_col: str, handler: BatchHandler
) -> None:
    """Apply ``Job.each_batch``, validating that batches arrive in order.

    Each batch is cached because it is used for validation, slice boundaries and processing.
    """
    high_water_mark = HighWaterMark(job, name, order_col, ordered=True)

    def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            high_water_mark.advance(batch_df, batch_id)
            handler(batch_df, batch_id)

    job.each_batch(name, df, validate_and_process)


def foreach_batch_with_max_event_time(
    job: Job,
    name: str,
    df: DataFrame,
    order_col: str,
    time_ms_col: str,
    handler: Callable[[DataFrame, BatchProgress, int], None],
) -> None:
    """Call ``handler`` with each batch and its event-time progress.

    Each row gets a ``front`` column holding the maximum event time seen when it arrived.
    """
    high_water_mark = HighWaterMark(job, name, time_ms_col)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = high_water_mark.advance(batch_df, batch_id)
        handler(
            with_max_event_time(batch_df, order_col, time_ms_col, progress.previous),
            progress,
            batch_id,
        )

    foreach_ordered_batch(job, name, df, order_col, process_batch)


def maintain_running_aggregates(
    job: Job,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    folds: Mapping[str, Fold],
    report: Transform = unchanged,
) -> AppendTable:
    """Append every row with its running aggregates, transformed by ``report``.

    The state holds one row per key.
    """
    table = job.append_table(name)
    state_table = job.state_table(name, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state_table.before(batch_id, among=batch_df.select(*keys))
        job.commit(
            batch_id,
            {
                table: report(
                    with_running_aggregates(
                        batch_df, keys, order_cols, folds, seeds=state_df
                    )
                )
            },
            {state_table: final(batch_df, keys, order_cols, folds, seeds=state_df)},
        )

    foreach_ordered_batch(job, name, df, order_cols[0], process_batch)
    return table


def maintain_count_windows(
    job: Job,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    size: int,
    slide: int,
    figures: Mapping[str, Column],
    report: Transform = unchanged,
) -> AppendTable:
    """Append each count window when its last row arrives. State holds each key's trailing rows."""
    table = job.append_table(name)
    state_table = job.state_table(name, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trailing_df = state_table.before(batch_id, among=batch_df.select(*keys))
        with job.shared_with_state(
            number_rows(batch_df, keys, [order_col], trailing_df), batch_id
        ) as numbered_df:
            job.commit(
                batch_id,
                {
                    table: report(
                        aggregate_count_windows(
                            numbered_df, keys, size, slide, figures, trailing_df
                        )
                    )
                },
                {
                    state_table: get_trailing_rows(
                        union_by_name(trailing_df, numbered_df), keys, size
                    )
                },
            )

    foreach_ordered_batch(job, name, df, order_col, process_batch)
    return table


def with_heartbeat(
    job: Job, df: DataFrame, time: str, max_delay: timedelta | None
) -> DataFrame:
    """Add heartbeat rows with only ``time`` set, so that time advances while the stream is idle.

    Heartbeats lag the wall clock by ``max_delay``. Input rows must reach the job within that delay.
    """
    if max_delay is None:
        return df
    return union_by_name(
        df, job.ticks().select((current_timestamp() - lit(max_delay)).alias(time))
    )


def process_with_ttl_state(
    job: Job,
    name: str,
    df: DataFrame,
    time: str,
    ttl: timedelta,
    compute: Callable[[DataFrame, DataFrame | None, BatchProgress], DataFrame],
    predicate: Column | None = None,
    max_delay: timedelta | None = None,
) -> AppendTable:
    """Append ``compute(new_df, state_df, progress)``, evicting rows from state after ``ttl``.

    ``time`` is the arrival time column. All rows advance the clock, but only those matching
    ``predicate`` are processed. See ``with_heartbeat`` for ``max_delay``.
    """
    df = with_heartbeat(job, df, time, max_delay)
    table = job.append_table(name)
    state_table = job.state_table(name)
    high_water_mark = HighWaterMark(job, name, time, ordered=max_delay is None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = high_water_mark.advance(batch_df, batch_id)
        new_df = batch_df if predicate is None else batch_df.where(predicate)
        state_df = state_table.before(batch_id)
        is_expired = progress.has_reached(unix_micros(col(time) + lit(ttl)))
        job.commit(
            batch_id,
            {table: compute(new_df, state_df, progress)},
            {state_table: union_by_name(state_df, new_df).where(~is_expired)},
        )

    job.each_batch(name, df, process_batch)
    return table
