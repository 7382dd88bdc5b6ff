"""Apply upserts and deletes to a relational table through any DB-API driver.

Spark's JDBC writer can only insert rows. The statements used here are plain SQL and avoid
dialect-specific upsert syntax.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rillwork.operators.upserts import DELETED, as_upserts


@dataclass(frozen=True)
class DatabaseTable:
    """A database table maintained by a single job. It is created if it does not exist.

    Attributes:
        connect: Connection factory. It also runs on executors, so it must be picklable.
        columns: Each column's name and SQL type.
        keys: The non-null primary key columns used for upserts and deletes.
        placeholder: The DB-API parameter placeholder, such as ``?`` or ``%s``.
        connections: The maximum number of concurrent write connections.
    """

    connect: Callable[[], Any]
    name: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    placeholder: str = "?"
    connections: int = 8

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, which must have unique keys."""
        with self._transaction() as cursor:
            self._create(cursor, self.name, f"{self.name}_staging")
        staging_clause = self._load(rows)
        with self._transaction() as cursor:
            cursor.execute(f"DELETE FROM {self.name}")
            self._take_over(cursor, staging_clause)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of upserts and tombstones atomically and exactly once.

        Tasks load ``<name>_staging`` in parallel. A single transaction then applies the staged
        changes and records the batch in the commit log ``<name>_batches``.
        """
        with self._transaction() as cursor:
            self._create(
                cursor, self.name, f"{self.name}_staging", f"{self.name}_batches"
            )
            cursor.execute(
                f"SELECT 1 FROM {self.name}_batches WHERE batch_id = {batch_id:d}"
            )
            if cursor.fetchall():
                return
        staging_clause = self._load(rows)
        keys = ", ".join(self.keys)
        with self._transaction() as cursor:
            cursor.execute(f"INSERT INTO {self.name}_batches VALUES ({batch_id:d})")
            cursor.execute(
                f"DELETE FROM {self.name} WHERE ({keys}) IN (SELECT {keys} FROM {staging_clause})"
            )
            self._take_over(cursor, staging_clause)

    def _create(self, cursor, *tables: str) -> None:
        columns = ", ".join(f"{name} {sql_type}" for name, sql_type in self.columns)
        definitions = {
            self.name: f"{columns}, PRIMARY KEY ({', '.join(self.keys)})",
            f"{self.name}_staging": f"load_id CHAR(32), is_delete INTEGER, {columns}",
            f"{self.name}_batches": "batch_id BIGINT PRIMARY KEY",
        }
        for table in tables:
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {table} ({definitions[table]})")

    def _load(self, rows: DataFrame) -> str:
        """Stage changes in parallel and return the table and WHERE clause that select them."""
        changes_df = as_upserts(rows).select(
            col(DELETED).cast("int"), *dict(self.columns)
        )
        loads_df = changes_df.repartition(self.connections).mapInArrow(
            self._stage, "load_id string"
        )
        # Spark returns one load ID per partition, so failed or duplicate task attempts are ignored.
        load_ids = "', '".join(row.load_id for row in loads_df.collect())
        return f"{self.name}_staging WHERE load_id IN ('{load_ids}')"

    def _stage(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_id = uuid.uuid4().hex
        insert_sql = self._insert(f"{self.name}_staging", "load_id", "is_delete")
        for batch in batches:
            with self._transaction() as cursor:
                cursor.executemany(
                    insert_sql, [(load_id, *row) for row in _values(batch)]
                )
        yield pa.record_batch({"load_id": [load_id]})

    def _take_over(self, cursor, staging_clause: str) -> None:
        columns = ", ".join(dict(self.columns))
        cursor.execute(
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_clause} AND is_delete = 0"
        )
        cursor.execute(f"DELETE FROM {self.name}_staging")

    def _insert(self, table: str, *metadata_cols: str) -> str:
        columns = [*metadata_cols, *dict(self.columns)]
        placeholders = ", ".join([self.placeholder] * len(columns))
        return f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({placeholders})"

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a cursor and commit on success. Closing without a commit rolls back."""
        with closing(self.connect()) as connection:
            yield connection.cursor()
            connection.commit()


def _values(batch: pa.RecordBatch) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
