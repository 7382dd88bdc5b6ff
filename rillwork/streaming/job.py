"""Job inputs, outputs and checkpoints, and the lifecycle of a job's streaming queries."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from rillwork.frames import cached, empty
from rillwork.functions.times import format_duration
from rillwork.session import (
    configure_session,
    configure_checkpoints,
    create_scratch_folder,
    run_concurrently,
)
from rillwork.sinks.files import FileArchive, export_parquet
from rillwork.sinks.logs import Encoding, UpsertLog
from rillwork.sinks.tables import AppendTable, BatchHandler, KeyedTable, Sink, StateLog
from rillwork.sources.tables import Table
from rillwork.storage import Folder

# Handlers can also receive two synthetic empty batches: one that creates the outputs when there
# was no input, and one that flushes pending results at end of input.
OPENING_BATCH = -1
CLOSING_BATCH = 10**12

_END_OF_INPUT_MARKER = "input-ended"
_RUN_ID = "_run_id"

T = TypeVar("T")
AnyTable = TypeVar("AnyTable", bound=AppendTable)


@dataclass(frozen=True)
class Run:
    """Configuration for a job run. Rerunning with the same folders resumes the job.

    Attributes:
        output: The root output folder, with one subfolder per output.
        checkpoint: The folder for query checkpoints and persisted state.
        every: Run continuously with this trigger interval. By default the job processes the
            available input and stops.
        end_of_input: No more input will arrive, so open windows and buffered rows are flushed.
        as_batch: Read the input once with batch readers. Requires an unused output folder.
        files_per_batch: The maximum number of input files per micro-batch.
        allow_disorder: Let a job that depends on arrival order accept an out-of-order batch, as if
            its rows had arrived later. By default the job fails.
        inputs: DataFrames that override source tables by name, such as Kafka topics.
        mirrors: Additional sinks, by output name, that receive each batch of that output.
    """

    output: str
    checkpoint: str
    every: timedelta | None = None
    end_of_input: bool = False
    as_batch: bool = False
    files_per_batch: int | None = None
    allow_disorder: bool = False
    inputs: Mapping[str, DataFrame] = field(default_factory=dict)
    mirrors: Mapping[str, Sink] = field(default_factory=dict)

    def __post_init__(self):
        if self.every is not None and (self.end_of_input or self.as_batch):
            raise ValueError(
                "A job that keeps running can't be a batch or have ended its input."
            )
        if self.as_batch and any(df.isStreaming for df in self.inputs.values()):
            raise ValueError(
                "A batch saves no state, so none of its inputs can be a stream."
            )


class Readable(Protocol):
    def read(self) -> DataFrame: ...


class Job:
    """Registers a job's streaming queries and runs them together.

    Without a ``Run``, the job processes all available input as one micro-batch, treats it as
    complete and writes to a scratch folder that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, source: str, run: Run | None = None):
        self.spark = configure_session(spark)
        self.source = str(source)
        self.is_single_batch = run is None or run.as_batch
        self.run = run or _create_scratch_run(spark)
        self.output = Folder(spark, self.run.output)
        self.checkpoint = Folder(spark, self.run.checkpoint)
        self._is_scratch = run is None
        self._spark_can_drain = True
        self._writers: dict[str, DataStreamWriter] = {}
        self._afterwards: list[Callable[[], None]] = []
        self._unused_mirrors = dict(self.run.mirrors)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot, or its override in ``Run.inputs``."""
        override_df = self.run.inputs.get(table.name)
        return (
            table.read(self.spark, self.source) if override_df is None else override_df
        )

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream, falling back to ``read`` for batch runs and overrides."""
        if self.run.as_batch or table.name in self.run.inputs:
            return self.read(table)
        return table.stream(self.spark, self.source, **self._batch_limit)

    def reader(self) -> DataFrameReader | DataStreamReader:
        """Return a batch or streaming reader for other inputs, depending on the run mode."""
        if self.run.as_batch:
            return self.spark.read
        return self.spark.readStream.options(**self._batch_limit)

    def python_source(self, name: str) -> DataFrameReader | DataStreamReader:
        """Return a reader for a registered Python data source."""
        # availableNow can't drain a Python source: after a crash it would only replay one batch.
        self._spark_can_drain = False
        return self.reader().format(name)

    def ticks(self) -> DataFrame:
        """Return a stream with one row per trigger, for work that must run even without input."""
        if self.run.as_batch:
            return self.spark.range(1)
        reader = self.spark.readStream.format("rate-micro-batch")
        return reader.options(rowsPerBatch=1, numPartitions=1).load()

    def append_table(self, name: str, **options) -> AppendTable:
        return self._mirrored(name, AppendTable(self.output / name, **options))

    def keyed_table(self, name: str, keys: Sequence[str], **options) -> KeyedTable:
        lookup_by = () if self.is_single_batch else keys
        table = KeyedTable(self.output / name, keys, lookup_by=lookup_by, **options)
        return self._mirrored(name, table)

    def upsert_log(
        self, name: str, keys: Sequence[str], schema: str, encoding: Encoding
    ) -> UpsertLog:
        return self._mirrored(
            name, UpsertLog(self.output / name, keys, schema, encoding)
        )

    def state_table(self, name: str, keys: Sequence[str] = ()) -> KeyedTable:
        """Return a state table that each batch upserts by key, or overwrites if it has no keys."""
        return KeyedTable(
            self.checkpoint / "state" / name, keys, lookup_by=keys, expires=True
        )

    def state_log(self, name: str, lookup_by: Sequence[str] = ()) -> StateLog:
        """Return an append-only state log."""
        return StateLog(
            self.checkpoint / "state" / name, lookup_by=lookup_by, expires=True
        )

    def decide_once(self, name: str, compute_value: Callable[[], T]) -> T:
        """Return a small JSON value, checkpointed on the first run because state depends on it."""
        if self.checkpoint.read_note(name) is None:
            self.checkpoint.write_note(name, json.dumps(compute_value()))
        return json.loads(self.checkpoint.read_note(name))

    def is_last(self, batch_id: int) -> bool:
        """Return whether this is the final batch, in which case no state needs to be saved."""
        if self.is_single_batch and 0 < batch_id < CLOSING_BATCH:
            raise RuntimeError(
                "A second batch came to a job that saved no state; give it a Run."
            )
        return self.is_single_batch or batch_id == CLOSING_BATCH

    def shared_with_state(
        self, rows: DataFrame, batch_id: int
    ) -> AbstractContextManager[DataFrame]:
        """Cache rows that feed both an output and the state, unless no state will be written."""
        return nullcontext(rows) if self.is_last(batch_id) else cached(rows)

    def commit(
        self,
        batch_id: int,
        outputs: Mapping[Sink, DataFrame],
        state: Mapping[Sink, DataFrame] | None = None,
    ) -> None:
        """Concurrently write a batch's outputs and any state needed by the next batch."""
        writes = dict(outputs)
        if state and not self.is_last(batch_id):
            writes.update(state)
        actions = [partial(sink.write, df, batch_id) for sink, df in writes.items()]
        run_concurrently(self.spark, actions)

    def each_batch(
        self,
        name: str,
        rows: DataFrame | AppendTable,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> None:
        """Call ``handler`` for each micro-batch of a stream, or each batch written to a table."""
        if isinstance(rows, AppendTable):
            rows.follow(handler)
        elif rows.isStreaming:
            self._each_micro_batch(name, rows, handler, output_mode)
        else:
            if not self.is_single_batch:
                raise ValueError(
                    f"The input of {name} is no stream; run the job with as_batch."
                )
            self._afterwards.append(lambda: handler(rows, 0))

    def archive(self, name: str, rows: DataFrame, **options) -> FileArchive:
        """Append rows to files using Spark's built-in file sink."""
        archive = FileArchive(self.output / name, rows.schema, **options)
        if rows.isStreaming:
            self._writers[name] = archive.stream_writer(rows)
        else:
            self._afterwards.append(lambda: archive.write_once(rows))
        return archive

    def set_aside(self, name: str, rows: DataFrame) -> None:
        """Quarantine rows rejected by a streaming or batch job in a separate output."""
        if rows.isStreaming:
            self.archive(name, rows)
        else:
            self._afterwards.append(lambda: export_parquet(rows, self.output / name))

    def finish(self) -> None:
        """Run until all available input is processed or, with ``every``, until a query stops."""
        if self._unused_mirrors:
            raise ValueError(
                f"No output table to mirror is named {sorted(self._unused_mirrors)}."
            )
        if not self._is_scratch:
            self._claim_folders()
        configure_checkpoints(self.checkpoint)
        queries = []
        try:
            for name, writer in self._writers.items():
                queries.append(self._start(name, writer))
            self._wait_for(queries)
        finally:
            for query in queries:
                query.stop()
        if self.run.end_of_input:
            self.checkpoint.touch(_END_OF_INPUT_MARKER)
        for callback in self._afterwards:
            callback()

    def result(self, output: Readable) -> DataFrame:
        """Run the job to completion and read back one of its outputs."""
        self.finish()
        return output.read()

    def export(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an output with a batch result and read it back."""
        export_parquet(rows, self.output / name)
        return self.spark.read.schema(rows.schema).parquet((self.output / name).path)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Return a batch job's result, exported if a ``Run`` was provided and lazy otherwise."""
        if self.run.every is not None or self.run.mirrors:
            raise ValueError("A batch job can't keep running or be mirrored.")
        for callback in self._afterwards:
            callback()
        return rows if self._is_scratch else self.export(name, rows)

    @property
    def _batch_limit(self) -> dict[str, int]:
        limit = self.run.files_per_batch
        return {} if limit is None else {"maxFilesPerTrigger": limit}

    def _claim_folders(self) -> None:
        """Bind output to checkpoint so another run's batches aren't mistaken for replays."""
        is_new_run = not (self.checkpoint / "progress").exists()
        if self.checkpoint.read_note(_RUN_ID) is None:
            self.checkpoint.write_note(_RUN_ID, uuid.uuid4().hex)
        # A batch run doesn't checkpoint its progress, so it can't be resumed.
        run_id = (
            uuid.uuid4().hex
            if self.run.as_batch
            else self.checkpoint.read_note(_RUN_ID)
        )
        if is_new_run and self.output.read_note(_RUN_ID) is None:
            self.output.write_note(_RUN_ID, run_id)
        if self.output.read_note(_RUN_ID) != run_id:
            raise ValueError(
                f"{self.output.path} and {self.checkpoint.path} don't belong to one streaming run. "
                "Resume with both of its folders, or start with two new ones."
            )

    def _mirrored(self, name: str, table: AnyTable) -> AnyTable:
        if name in self._unused_mirrors:
            table.mirror_to(self._unused_mirrors.pop(name))
        return table

    def _each_micro_batch(
        self, name: str, rows: DataFrame, handler: BatchHandler, output_mode: str
    ) -> None:
        input_ended = (self.checkpoint / _END_OF_INPUT_MARKER).exists()
        received_input = False

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal received_input
            if input_ended:
                raise RuntimeError(
                    "More input arrived after a run that declared its end."
                )
            received_input = True
            handler(batch_df, batch_id)

        def finalize_outputs() -> None:
            if self.run.end_of_input:
                handler(empty(self.spark, rows.schema), CLOSING_BATCH)
            elif not received_input:
                handler(empty(self.spark, rows.schema), OPENING_BATCH)

        self._writers[name] = rows.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        self._afterwards.append(finalize_outputs)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", (self.checkpoint / "progress" / name).path
        )
        if self.run.every is not None:
            writer = writer.trigger(processingTime=format_duration(self.run.every))
        elif self._spark_can_drain:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def _wait_for(self, queries: Sequence[StreamingQuery]) -> None:
        if self.run.every is not None:
            while queries and not any(query.awaitTermination(1) for query in queries):
                continue
        elif self._spark_can_drain:
            for query in queries:
                query.awaitTermination()
        else:
            for query in queries:
                query.processAllAvailable()


def _create_scratch_run(spark: SparkSession) -> Run:
    folder = create_scratch_folder(spark)
    return Run((folder / "output").path, (folder / "checkpoint").path)
