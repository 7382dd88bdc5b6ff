"""Run a user-defined ``KeyedProcessor`` on a stream, using recorded time or processing time."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from rillwork.frames import union_by_name
from rillwork.functions.times import millis
from rillwork.operators.keyed_logic import (
    KeyedProcessor,
    KeyContext,
    Timers,
    advance_keys,
    extract_state_changes,
    extract_outputs,
)
from rillwork.sinks.tables import AppendTable
from rillwork.streaming.job import Job
from rillwork.streaming.ordered import with_heartbeat
from rillwork.streaming.progress import HighWaterMark


def run_keyed_processor(
    job: Job,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    order_cols: tuple[str, str],
    processor: KeyedProcessor,
    predicate: Column | None = None,
    max_delay: timedelta | None = None,
) -> AppendTable:
    """Append the same output as ``run_by_key`` on the full input, regardless of batch boundaries.

    ``order_cols`` names the arrival time and tiebreaker columns. All rows advance the clock, but
    only those matching ``predicate`` reach the processor. Each batch loads state for the keys with
    new rows or an expired timer. See ``with_heartbeat`` for ``max_delay``.
    """
    table = job.append_table(name)
    state_table = job.state_table(name, keys)
    high_water_mark = HighWaterMark(job, name, order_cols[0], ordered=max_delay is None)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = high_water_mark.advance(batch_df, batch_id)
        new_df = batch_df if predicate is None else batch_df.where(predicate)
        state_df = state_table.before(batch_id)
        if state_df is not None:
            due_df = state_df.where(progress.has_reached(col("_due")))
            state_df = state_table.before(
                batch_id, union_by_name(new_df.select(*keys), due_df.select(*keys))
            )
        now = float("-inf") if progress.current is None else progress.current
        result_df = advance_keys(new_df, state_df, keys, *order_cols, processor, now)
        with job.shared_with_state(result_df, batch_id):
            job.commit(
                batch_id,
                {table: extract_outputs(result_df)},
                {state_table: extract_state_changes(result_df)},
            )

    job.each_batch(
        name, with_heartbeat(job, df, order_cols[0], max_delay), process_batch
    )
    return table


def process_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    processor: KeyedProcessor,
    ttl: timedelta | None = None,
) -> DataFrame:
    """Run the processor on a stream in processing time, with millisecond-precision timers.

    A key's state expires ``ttl`` after its last use. Each key's rows in a micro-batch are sorted in
    memory, so choose keys and a batch size that keep these groups small.
    """
    columns = StructType.fromDDL(processor.output_schema).names
    adapter = _StatefulProcessorAdapter(
        processor, order_cols, columns, ttl and millis(ttl)
    )
    grouped = df.groupBy(*keys)
    return grouped.transformWithState(
        adapter, processor.output_schema, "Append", "ProcessingTime"
    )


@dataclass
class _StatefulProcessorAdapter(StatefulProcessor):
    logic: KeyedProcessor
    order: Sequence[str]
    columns: Sequence[str]
    lifetime_ms: int | None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._state = handle.getValueState(
            "state", self.logic.state_schema, self.lifetime_ms
        )
        self._as_row = Row(*self.columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now_us = 1000 * timerValues.getCurrentProcessingTimeInMs()
        registered_timers = self._timers()
        context = KeyContext(
            key,
            now_us,
            self._state.get(),
            Timers(1000 * ms for ms in registered_timers),
        )
        yield from (
            self._as_row(*values) for values in self.logic.fire_timers(context, now_us)
        )
        context.now = now_us
        for row in sorted(rows, key=itemgetter(*self.order)):
            yield from (
                self._as_row(*values) for values in self.logic.on_row(row, context)
            )
        self._save(context, registered_timers)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self.handleInputRows(key, (), timerValues)

    def _timers(self) -> set[int]:
        return set(self._handle.listTimers())

    def _save(self, context: KeyContext, registered_timers: set[int]) -> None:
        if context.state is None:
            self._state.clear()
        else:
            self._state.update(context.state)
        requested_timers = {-(-time_us // 1000) for time_us in context.timers}
        for ms in registered_timers - requested_timers:
            self._handle.deleteTimer(ms)
        for ms in requested_timers - registered_timers:
            self._handle.registerTimer(ms)
