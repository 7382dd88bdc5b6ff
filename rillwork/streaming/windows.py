"""Streaming versions of the window operators that Spark's built-in aggregates can't express.

Each takes ``close_after``. Without it, windows stay open: late rows update the result, and state
grows without bound. With it, a window is emitted once, when the maximum observed ``time`` is that
far past its ``window_end``. Rows that arrive for it in later batches are dropped, and only open
windows are kept in state.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from rillwork.frames import Transform, cached, union_by_name, unchanged
from rillwork.functions.times import micros
from rillwork.operators.sessions import merge_sessions, session_pieces
from rillwork.operators.upserts import diff_tables
from rillwork.sinks.tables import AppendTable, KeyedTable
from rillwork.streaming.groups import merge_groups, recompute_groups
from rillwork.streaming.job import Job
from rillwork.streaming.progress import HighWaterMark


def merge_windows(
    job: Job,
    name: str,
    source: DataFrame | AppendTable,
    keys: Sequence[str],
    *,
    summarize: Transform,
    merge: Transform,
    report: Transform = unchanged,
    time: Column | str,
    close_after: timedelta | None,
) -> AppendTable:
    """Merge each batch's partial aggregates into per-window state and output its ``report``."""
    if close_after is None:
        return merge_groups(job, name, source, keys, merge, summarize, report)
    return _emit_when_closed(
        job, name, source, time, close_after, summarize, merge, report
    )


def recompute_windows(
    job: Job,
    name: str,
    source: DataFrame,
    keys: Sequence[str],
    compute: Transform,
    time: Column | str,
    close_after: timedelta | None,
) -> AppendTable:
    """Apply ``compute`` to all rows of each window. Rows must include their window bounds."""
    if close_after is None:
        return recompute_groups(job, name, source, keys, compute)
    return _emit_when_closed(job, name, source, time, close_after, report=compute)


def maintain_session_windows(
    job: Job,
    name: str,
    source: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    gap: timedelta,
    sums: Mapping[str, Column],
    close_after: timedelta | None,
) -> AppendTable:
    """Maintain session windows per key. A late row may extend an open session or merge two."""
    summarize = partial(session_pieces, keys=keys, time=time, gap=gap, sums=sums)
    merge = partial(merge_sessions, keys=keys, sums=list(sums))
    if close_after is not None:
        return _emit_when_closed(job, name, source, time, close_after, summarize, merge)
    table = job.keyed_table(name, [*keys, "window_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        extend_sessions(table, summarize(batch_df), merge, batch_id)

    job.each_batch(name, source, process_batch)
    return table


def extend_sessions(
    table: KeyedTable, pieces: DataFrame, merge: Transform, batch_id: int
) -> None:
    """Merge partial sessions into a session table whose last key column is ``window_start``."""
    if not table.batch_ids(before=batch_id):
        table.write(merge(pieces), batch_id)
        return
    with cached(merge(pieces)) as incoming_df:
        earliest_start = incoming_df.agg(F.min("window_start")).scalar()
        existing_df = table.before(batch_id, among=incoming_df.select(table.keys[:-1]))
        candidates_df = existing_df.where(col("window_end") >= earliest_start)
        table.write(
            diff_tables(
                candidates_df,
                merge(union_by_name(candidates_df, incoming_df)),
                table.keys,
            ),
            batch_id,
        )


def _emit_when_closed(
    job: Job,
    name: str,
    source: DataFrame | AppendTable,
    time: Column | str,
    close_after: timedelta,
    summarize: Transform = unchanged,
    merge: Transform = unchanged,
    report: Transform = unchanged,
) -> AppendTable:
    output_table = job.append_table(name)
    state_table = job.state_table(name)
    high_water_mark = HighWaterMark(job, name, "time")
    close_threshold = unix_micros("window_end"), micros(close_after)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = high_water_mark.advance(batch_df.select(time).toDF("time"), batch_id)
        accepted_df = summarize(batch_df).where(~progress.had_reached(*close_threshold))
        windows_df = merge(union_by_name(state_table.before(batch_id), accepted_df))
        is_closed = progress.has_reached(*close_threshold)
        with job.shared_with_state(windows_df, batch_id):
            results_df = report(windows_df.where(is_closed))
            job.commit(
                batch_id,
                {output_table: results_df},
                {state_table: windows_df.where(~is_closed)},
            )

    job.each_batch(name, source, process_batch)
    return output_table
