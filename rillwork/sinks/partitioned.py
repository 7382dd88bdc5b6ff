"""A partitioned catalog table whose partitions can be marked complete for downstream jobs."""

import hashlib
import re
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rillwork.session import run_concurrently
from rillwork.sinks.tables import BATCH
from rillwork.storage import Folder

SUCCESS_FILE = "_SUCCESS"

# Characters that Spark percent-encodes in partition paths.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F"#%'*/:=?\[\\\]^{\x7F]""")


class PartitionedTable:
    """A partitioned catalog table whose inserts resolve columns by position.

    Each micro-batch is committed atomically as a subfolder within each partition. A replayed
    batch writes only the missing subfolders.

    Args:
        schema: DDL schema. Partition columns must come last and be non-null strings.
    """

    def __init__(
        self, folder: Folder, schema: str, partition_by: Sequence[str], file_format: str
    ):
        self.folder = folder
        self.partition_by = list(partition_by)
        self.name = f"rillwork_{hashlib.sha256(folder.uri.encode()).hexdigest()[:16]}"
        self._spark = folder.spark
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}, {BATCH} bigint) "
            f"USING {file_format} OPTIONS (partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({', '.join(self.partition_by)}, {BATCH}) LOCATION {{location}}",
            location=folder.uri,
        )
        if folder.exists():
            self._spark.catalog.recoverPartitions(self.name)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Insert a batch, matching columns by position rather than by name."""
        table = self._spark.table(self.name)
        committed = (
            table.where(col(BATCH) == batch_id).select(self.partition_by).distinct()
        )
        batch_df = df.select("*", lit(batch_id)).toDF(*table.columns)
        pending = batch_df.join(committed, self.partition_by, "left_anti").select(
            table.columns
        )
        # Dynamic partition overwrite stages each new folder and renames it into place.
        pending.hint("rebalance", *self.partition_by).write.insertInto(
            self.name, overwrite=True
        )
        self._spark.catalog.refreshTable(self.name)

    def mark_complete(self, partitions: DataFrame) -> None:
        """Write a success marker to each given partition that has data, without listing folders."""

        def mark(values: Sequence[str]) -> None:
            folder = self.folder / self._path(values)
            if folder.exists():
                folder.touch(SUCCESS_FILE)

        partition_values = set(partitions.select(self.partition_by).collect())
        run_concurrently(
            self._spark, [partial(mark, values) for values in partition_values]
        )

    def complete_partitions(self) -> DataFrame:
        """Return the partitions that have a success marker."""
        marked = [
            self._values(path)
            for path in self.folder.glob(f"{self._pattern}/{SUCCESS_FILE}")
        ]
        arrow_schema = pa.schema((column, pa.string()) for column in self.partition_by)
        rows = [dict(zip(self.partition_by, values, strict=True)) for values in marked]
        return self._spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))

    def read(self) -> DataFrame:
        return self._spark.table(self.name).drop(BATCH)

    @property
    def _pattern(self) -> str:
        return "/".join(f"{column}=*" for column in self.partition_by)

    def _path(self, values: Sequence[str]) -> str:
        escaped = (
            _ESCAPE_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", value)
            for value in values
        )
        return "/".join(map("=".join, zip(self.partition_by, escaped, strict=True)))

    def _values(self, path: str) -> tuple[str, ...]:
        segments = path.split("/")[: len(self.partition_by)]
        return tuple(unquote(segment.partition("=")[2]) for segment in segments)
