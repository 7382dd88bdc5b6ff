"""A custom parallel data source, and a template for systems that have no Spark connector.

After ``register_event_replay(spark)``, ``spark.read`` and ``spark.readStream`` accept
``format("event_replay")`` with the URI of a Parquet file or folder of app events. Streaming reads
also require the ``manifests`` option: the URI of a folder alongside the checkpoint, used to track
which files have been processed.
"""

import json
import math
from collections import ChainMap
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillwork.session import configure_session
from rillwork.sources.tables import APP_EVENTS

FORMAT = "event_replay"

_MAX_BYTES_PER_SPLIT = 128 * 2**20


@dataclass
class FileSplit(InputPartition):
    """Every ``stride``-th row group of a file, starting at index ``first``."""

    path: str
    first: int
    stride: int


class _FileScanner:
    """Lists the files under a path, plans input splits and reads individual splits."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self._location = options["path"]
        self._readers = int(options.get("readers", 1))
        self._types = to_arrow_schema(schema)

    def listing(self) -> list[fs.FileInfo]:
        filesystem, root = fs.FileSystem.from_uri(self._location)
        root_info = filesystem.get_file_info(root)
        if root_info.is_file:
            return [root_info]
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        return [
            file
            for file in entries
            if file.is_file and not _is_hidden(file.path[len(root) :])
        ]

    def shares(self, sizes: Mapping[str, int]) -> list[FileSplit]:
        """Plan splits from file sizes alone to avoid opening files during planning."""
        split_size = min(sum(sizes.values()) // self._readers + 1, _MAX_BYTES_PER_SPLIT)
        strides = {
            path: math.ceil(file_size / split_size) for path, file_size in sizes.items()
        }
        return [
            FileSplit(path, n, stride)
            for path, stride in strides.items()
            for n in range(stride)
        ]

    def read(self, partition: FileSplit | None) -> Iterator[pa.RecordBatch]:
        """Read one split. The file is always closed, even if the task is cancelled."""
        if partition is None:
            return
        filesystem, _ = fs.FileSystem.from_uri(self._location)
        with filesystem.open_input_file(partition.path) as handle:
            file = pq.ParquetFile(handle, coerce_int96_timestamp_unit="us")
            for row_group in range(
                partition.first, file.num_row_groups, partition.stride
            ):
                for batch in file.iter_batches(
                    row_groups=[row_group], columns=self._types.names
                ):
                    yield batch.select(self._types.names).cast(self._types)


class _BatchReader(_FileScanner, DataSourceReader):
    def partitions(self) -> list[FileSplit]:
        return self.shares(_get_file_sizes(self.listing()))


class _StreamReader(_FileScanner, DataSourceStreamReader):
    """A stream reader whose offsets are manifest IDs. Each manifest lists one poll's new files.

    Each path is read once, regardless of modification time. Files must be added atomically.
    """

    def __init__(self, options: dict[str, str], schema: StructType):
        super().__init__(options, schema)
        self._manifests = options["manifests"]
        self._files_per_batch = int(options.get("maxFilesPerTrigger", 0)) or None
        self._served: set[str] = set()
        self._latest = 0

    def initialOffset(self) -> dict:
        return {"manifest": 0}

    def latestOffset(self) -> dict:
        while (manifest := self._read_manifest(self._latest + 1)) is not None:
            self._served.update(manifest)
            self._latest += 1
        new_files = [file for file in self.listing() if file.path not in self._served]
        if not new_files:
            return {"manifest": self._latest}
        batch_files = sorted(new_files, key=lambda f: (f.mtime_ns, f.path))[
            : self._files_per_batch
        ]
        self._write_manifest(self._latest + 1, _get_file_sizes(batch_files))
        return {"manifest": self._latest + 1}

    def partitions(self, start: dict, end: dict) -> list[FileSplit]:
        manifest_ids = range(start["manifest"] + 1, end["manifest"] + 1)
        return self.shares(ChainMap(*map(self._read_manifest, manifest_ids)))

    def _read_manifest(self, manifest_id: int) -> dict[str, int] | None:
        filesystem, folder = fs.FileSystem.from_uri(self._manifests)
        if not filesystem.get_file_info(f"{folder}/{manifest_id}.json").is_file:
            return None
        with filesystem.open_input_stream(f"{folder}/{manifest_id}.json") as stream:
            return json.loads(stream.read())

    def _write_manifest(self, manifest_id: int, sizes: dict[str, int]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(self._manifests)
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(f"{folder}/{manifest_id}.draft") as stream:
            stream.write(json.dumps(sizes).encode())
        filesystem.move(f"{folder}/{manifest_id}.draft", f"{folder}/{manifest_id}.json")


class EventReplaySource(DataSource):
    """A data source for app events. The ``readers`` option sets the minimum number of splits.

    Pass a narrower schema to the reader to prune columns.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return APP_EVENTS.schema

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.options, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options, schema)


def register_event_replay(spark: SparkSession) -> None:
    configure_session(spark).dataSource.register(EventReplaySource)


def _get_file_sizes(files: list[fs.FileInfo]) -> dict[str, int]:
    return {file.path: file.size for file in files}


def _is_hidden(relative_path: str) -> bool:
    return any(part.startswith(("_", ".")) for part in relative_path.split("/"))
