"""File sinks: rolling streaming archives and batch exports that overwrite previous output."""

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rillwork.functions.delimited import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from rillwork.storage import Folder

_BLOCK_BYTES = 2**20
_BUFFER_BYTES = 64 * 2**20


@dataclass(frozen=True)
class FileArchive:
    """An append-only streaming file sink with exactly-once semantics.

    Every micro-batch starts new files, so the trigger interval is the rolling interval. Spark
    commits a batch's files to the metadata log once all are complete and reads only those files.

    Attributes:
        partition_by: Columns to partition the output by.
        rows_per_file: Maximum rows per file within a batch; 0 for no limit.
        gather: Rebalance each batch by the partition columns, so the file count depends on data
            volume rather than task count. Otherwise the input partitioning is preserved.
    """

    folder: Folder
    schema: StructType
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    rows_per_file: int = 0
    gather: bool = False

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        return self._configure(self._clustered(df).writeStream)

    def write_once(self, df: DataFrame) -> None:
        self._configure(self._clustered(df).write).save()

    def read(self) -> DataFrame:
        reader = self.folder.spark.read.format(self.file_format).schema(self.schema)
        return reader.load(self.folder.path).select(self.schema.names)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance if ``gather`` is set. Unlike repartitioning, this splits skewed partitions."""
        return df.hint("rebalance", *self.partition_by) if self.gather else df

    def _configure(self, writer):
        writer = writer.format(self.file_format).partitionBy(*self.partition_by)
        return writer.options(
            path=self.folder.path, maxRecordsPerFile=self.rows_per_file
        )


def pack_lines_into_blocks(
    lines: DataFrame, max_file_bytes: int
) -> tuple[DataFrame, int]:
    """Pack (folder, line) rows into blocks and return them with the maximum blocks per file.

    Spark rolls files only by row count. Writing size-bounded blocks as rows turns that into a byte
    limit. The limit can be exceeded only by a line longer than the block size (at most 1 MiB).
    """
    block_bytes = min(max_file_bytes, _BLOCK_BYTES)
    arrow_schema = pa.schema(dict.fromkeys((lines.columns[0], "block"), pa.string()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[str, bytearray] = defaultdict(bytearray)

        def flush(*folders: str) -> pa.RecordBatch:
            # Strip the trailing newline, since the text writer adds its own.
            blocks = [bytes(buffers.pop(folder)[:-1]) for folder in folders]
            return pa.record_batch([list(folders), blocks], arrow_schema)

        for batch in batches:
            columns = (
                column.to_numpy(False)
                for column in (batch[0], batch[1].cast(pa.binary()))
            )
            for folder, line in zip(*columns):
                if (
                    folder in buffers
                    and len(buffers[folder]) + len(line) >= block_bytes
                ):
                    yield flush(folder)
                buffers[folder] += line + b"\n"
            if sum(map(len, buffers.values())) > _BUFFER_BYTES:
                yield flush(*buffers)
        yield flush(*buffers)

    return (
        lines.mapInArrow(pack, from_arrow_schema(arrow_schema)),
        max_file_bytes // block_bytes,
    )


def export_parquet(df: DataFrame, folder: Folder) -> None:
    """Overwrite the folder with the DataFrame as Parquet."""
    _overwrite_folder(folder, df.write.parquet)


def export_csv(df: DataFrame, folder: Folder) -> None:
    """Overwrite the folder with CSV that round-trips losslessly through ``read_csv``."""
    _overwrite_folder(folder, df.write.options(**CSV_WRITE_OPTIONS).csv)


def read_csv(folder: Folder, schema: StructType | str) -> DataFrame:
    reader = folder.spark.read.schema(schema).options(**CSV_READ_OPTIONS)
    return reader.csv(folder.path, multiLine=True, mode="FAILFAST")


def export_text(lines: DataFrame, folder: Folder) -> None:
    """Overwrite the folder with the values of a single string column as UTF-8 lines."""
    _overwrite_folder(folder, lines.write.text)


def _overwrite_folder(folder: Folder, write: Callable[[str], None]) -> None:
    """Write to a staging folder and swap it in, so a failed write leaves existing output intact.

    Previous contents are moved to ``<folder>.history``, so a mistyped path causes no data loss.
    """
    history = Folder(folder.spark, f"{folder.path}.history")
    staging = history / f"staging-{uuid.uuid4().hex}"
    write(staging.path)
    if folder.exists():
        folder.rename_to(history / f"replaced-{time.time_ns()}")
    staging.rename_to(folder)
