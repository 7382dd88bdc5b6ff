"""User-defined row-by-row processing with per-key state and timers.

Use this only for logic that can't be expressed as an associative ``Fold``, as each key is processed
in Python by a single task. Rows are sorted by Spark and read lazily, so only state stays in memory.
"""

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_min, col, isnull, struct, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillwork.frames import filter_not_null, union_by_name
from rillwork.operators.upserts import DELETED

_ROWS_PER_BATCH = 10_000


class Timers:
    """The pending timers for a key. A timer set twice for the same time fires only once."""

    def __init__(self, times: Iterable[int] = ()):
        self._times = sorted(times)

    def __iter__(self) -> Iterator[int]:
        return iter(self._times)

    def set(self, time: int) -> None:
        self.cancel(time)
        self._times.insert(bisect_left(self._times, time), time)

    def cancel(self, time: int) -> None:
        index = bisect_left(self._times, time)
        if self._times[index : index + 1] == [time]:
            del self._times[index]

    def cancel_all(self) -> None:
        self._times.clear()

    def take_due(self, now: float) -> int | None:
        """Remove and return the earliest timer due at or before ``now``, if any."""
        return self._times.pop(0) if self._times and self._times[0] <= now else None


@dataclass
class KeyContext:
    """The mutable state and timers of the current key. Times are epoch microseconds.

    Attributes:
        now: The timestamp of the row or timer being processed.
        state: Values in state schema order. Set to None to clear the key's state.
    """

    key: tuple
    now: int
    state: tuple | None
    timers: Timers


class KeyedProcessor(ABC):
    """Base class for stateful processors. Subclasses set ``state_schema`` and ``output_schema``."""

    state_schema: str
    output_schema: str

    @abstractmethod
    def on_row(self, row: Row, context: KeyContext) -> Iterable[tuple]:
        """Process a key's next row and yield zero or more output rows."""

    def on_timer(self, context: KeyContext) -> Iterable[tuple]:
        """Handle a timer. Timers fire even when no rows arrive for their key."""
        return ()

    def fire_timers(self, context: KeyContext, until: float) -> Iterator[tuple]:
        """Fire all due timers in time order, including any set by ``on_timer`` itself."""
        while (time := context.timers.take_due(until)) is not None:
            context.now = time
            yield from self.on_timer(context)


def run_by_key(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak_col: str,
    processor: KeyedProcessor,
) -> DataFrame:
    """Run the processor over a batch DataFrame, using the ``time`` column as event time.

    A timer fires before any row at or after its time, and remaining timers fire at the end of the
    input. Rows with a null timestamp are skipped.
    """
    return extract_outputs(
        advance_keys(df, None, keys, time, tiebreak_col, processor, float("inf"))
    )


def advance_keys(
    df: DataFrame,
    state_df: DataFrame | None,
    keys: Sequence[str],
    time: str,
    tiebreak_col: str,
    processor: KeyedProcessor,
    until: float,
) -> DataFrame:
    """Restore state from ``state_df``, process the rows, and fire the timers due by ``until``.

    Use ``extract_outputs`` and ``extract_state_changes`` to split the result.
    """
    key = struct(*keys).alias("key")
    order_cols = unix_micros(time).alias("now"), col(tiebreak_col).alias("tie")
    inputs = filter_not_null(df, time).select(
        key, *order_cols, struct("*").alias("row")
    )
    # State records have a null timestamp, so they sort before their key's input rows.
    merged = union_by_name(
        inputs, None if state_df is None else state_df.select(key, "_state", "_timers")
    )
    schema = StructType.fromDDL(
        f"output struct<{processor.output_schema}>, _state struct<{processor.state_schema}>,"
        " _timers array<bigint>"
    ).add("key", inputs.schema["key"].dataType.toNullable())
    arrow_schema = to_arrow_schema(schema)

    def process_key(
        key_records: Iterator[dict], context: KeyContext
    ) -> Iterator[tuple]:
        for record in key_records:
            if record["now"] is None:
                context.state = record["_state"] and tuple(record["_state"].values())
                context.timers = Timers(record["_timers"])
                continue
            yield from processor.fire_timers(context, record["now"])
            context.now = record["now"]
            yield from processor.on_row(Row(**record["row"]), context)
        yield from processor.fire_timers(context, until)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = (record for batch in batches for record in batch.to_pylist())
        for key, key_records in groupby(records, itemgetter("key")):
            context = KeyContext(tuple(key.values()), 0, None, Timers())
            yield from (
                {"output": tuple(values)}
                for values in process_key(key_records, context)
            )
            yield {"key": key, "_state": context.state, "_timers": list(context.timers)}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter_results(batches)
        while batch := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    sorted_df = merged.repartition("key").sortWithinPartitions("key", "now", "tie")
    return sorted_df.mapInArrow(process_partition, schema)


def extract_outputs(results: DataFrame) -> DataFrame:
    return filter_not_null(results, "output").select("output.*")


def extract_state_changes(results: DataFrame) -> DataFrame:
    """Return state table upserts and tombstones, with each key's next timer in ``_due``."""
    next_timer = array_min("_timers")
    is_deleted = (isnull("_state") & next_timer.isNull()).alias(DELETED)
    state_df = filter_not_null(results, "_timers")
    return state_df.select(
        "key.*", "_state", "_timers", next_timer.alias("_due"), is_deleted
    )
