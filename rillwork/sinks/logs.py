"""Upsert logs: a table's changelog as keyed records, where a null value is a tombstone."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_csv,
    from_json,
    isnull,
    struct,
    to_csv,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from rillwork.frames import filter_not_null
from rillwork.functions.delimited import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from rillwork.operators.upserts import DELETED, as_upserts, latest
from rillwork.sinks.tables import BATCH, AppendTable
from rillwork.storage import Folder

Encoding = Literal["csv", "json"]


class UpsertLog(AppendTable):
    """A changelog of (``rec_key``, ``rec_value``) records, ordered by batch.

    Records are stored as files and can be mirrored to a compacted topic.

    Args:
        keys: Columns to encode as the record key.
        schema: DDL schema of the full row, which is encoded as the record value.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], schema: str, encoding: Encoding
    ):
        super().__init__(folder)
        self.keys = keys
        self.row_schema = schema
        self.encoding = encoding

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append upserts and tombstones. A batch may contain at most one record per key."""
        value = self._encode(StructType.fromDDL(self.row_schema).names)
        records = as_upserts(df).select(
            self._encode(self.keys).alias("rec_key"),
            when(~col(DELETED), value).alias("rec_value"),
        )
        super().write(records, batch_id)

    def records(self) -> DataFrame:
        return self.scan(self.batch_ids())

    def read(self) -> DataFrame:
        """Return the current table state by decoding the latest value for each key."""
        current = filter_not_null(
            latest(self.records(), ["rec_key"], [BATCH]), "rec_value"
        )
        if self.encoding == "json":
            row = from_json("rec_value", self.row_schema)
        else:
            row = from_csv("rec_value", self.row_schema, CSV_READ_OPTIONS)
        return current.select(row.alias("row")).select("row.*")

    def _encode(self, columns: Sequence[str]) -> Column:
        if self.encoding == "json":
            return to_json(struct(*columns))
        line = to_csv(struct(*columns), CSV_WRITE_OPTIONS)
        # A single null column encodes to an empty line, which makes to_csv fail.
        return line if len(columns) > 1 else when(isnull(*columns), "").otherwise(line)
