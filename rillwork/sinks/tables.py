"""Parquet tables with exactly-once micro-batch writes.

Each batch is written to a staging folder and then renamed to ``batch=N``. Commits are therefore
atomic, and a replayed batch is not rewritten if its folder exists. Because a table can be read as
it was before any batch, a replay also starts from the same state as the first attempt. Like
Spark's own checkpoints, this requires storage with atomic renames.

These tables give plain Spark the equivalent of a table format's idempotent append and ``MERGE``.
Rows are sorted by their lookup columns, so Parquet page statistics enable data skipping.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, struct

from rillwork.frames import (
    Transform,
    null_safe_join,
    force_evaluation,
    union_by_name,
    unchanged,
)
from rillwork.operators.upserts import as_upserts, latest, live
from rillwork.session import run_concurrently
from rillwork.storage import Folder

BATCH = "batch"

_KEY_METADATA_FILE = "_key.json"

# Keep pages small, as lookups read whole pages. Cap the number of keys pushed down to the scan.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "200"}
_MAX_PUSHDOWN_KEYS = 300

BatchHandler = Callable[[DataFrame, int], None]

_log = logging.getLogger(__name__)


class Sink(Protocol):
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The same batch may be replayed after a failure."""


class AppendTable:
    """An append-only table.

    ``lookup_by`` lists the columns that later batches use as lookup keys.
    """

    def __init__(
        self,
        folder: Folder,
        partition_by: Sequence[str] = (),
        retries: int = 2,
        lookup_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.partition_by = partition_by
        self.retries = retries
        self.lookup_by = list(lookup_by)
        self._schema = None
        self._written: set[int] | None = None
        self._made: dict[int, Folder] = {}
        self._followers: list[BatchHandler] = []

    def follow(self, handler: BatchHandler) -> None:
        """Register ``handler`` to receive each batch's stored rows after it is committed."""
        self._followers.append(handler)

    def mirror_to(self, sink: Sink) -> None:
        """Replicate each committed batch to a sink."""
        self.follow(sink.write)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._schema = df.schema
        target = self.folder / f"{BATCH}={batch_id}"
        if target.exists():
            # Upstream stateful operators and metrics must still process a replayed batch.
            force_evaluation(df)
        else:
            self._stage(df).rename_to(target)
            self._made[batch_id] = target
        # A table has a single writer, so batch IDs can be cached after the first listing.
        self._written = {*self.batch_ids(), batch_id}
        if self._followers:
            committed_df = self.scan([batch_id]).drop(BATCH)
            actions = [
                partial(handler, committed_df, batch_id) for handler in self._followers
            ]
            run_concurrently(self.folder.spark, actions)

    def batch_ids(self, before: int | None = None) -> list[int]:
        all_ids = self._written or [
            int(name.split("=")[1]) for name in self.folder.glob("*=*")
        ]
        return sorted(
            batch_id for batch_id in all_ids if before is None or batch_id < before
        )

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*(f"{self.folder.path}/{BATCH}={n}" for n in batch_ids))

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        df = self.before(None)
        if df is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}.")
        return df

    def before(
        self, batch_id: int | None, among: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the snapshot before a batch, or None if nothing had been written.

        If given, ``among`` filters the result with a null-safe semi join on all its columns.
        """
        batch_ids = self.batch_ids(batch_id)
        return (
            _build_pushdown_filter(among)(self.scan(batch_ids)).drop(BATCH)
            if batch_ids
            else None
        )

    def expire(self, before: int, retained_ids: Sequence[int]) -> None:
        """Delete earlier batches written by this run, except those in ``retained_ids``."""
        for batch_id in [n for n in self._made if n < before and n not in retained_ids]:
            self._written.discard(batch_id)
            self._made.pop(batch_id).remove()

    def _stage(self, df: DataFrame) -> Folder:
        writer = df.write
        if self.lookup_by:
            sorted_df = df.sortWithinPartitions(_lookup_order(df, self.lookup_by))
            writer = sorted_df.write.options(**_SMALL_PAGE_OPTIONS)
        retries_left = self.retries
        while True:
            staging = self.folder / f"_staging-{uuid.uuid4().hex}"
            try:
                writer.partitionBy(*self.partition_by).parquet(staging.path)
                return staging
            except (Py4JJavaError, PySparkException) as error:
                staging.remove()
                if retries_left == 0 or _is_cancellation(error):
                    raise
                retries_left -= 1
                _log.warning(
                    "Writing to %s failed; trying again.",
                    self.folder.path,
                    exc_info=True,
                )


class _CompactedTable(AppendTable):
    """A table that is compacted every ``compact_every`` batches. Reads start from compacted data.

    If ``expires`` is set, data no longer needed for reads or for replaying the last batch is
    deleted. Use this only when the table's writer is also its sole reader.
    """

    def __init__(
        self, folder: Folder, compact_every: int = 16, expires: bool = False, **options
    ):
        super().__init__(folder, **options)
        self.compact_every = compact_every
        self.expires = expires
        self._compacted = AppendTable(
            Folder(folder.spark, f"{folder.path}.compacted"), **options
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        should_compact = (batch_id + 1) % self.compact_every == 0 and any(
            self._parts(batch_id)
        )
        if should_compact and (merged := self._compaction(batch_id)) is not None:
            order = _lookup_order(merged, self.lookup_by)
            self._compacted.write(
                merged.repartitionByRange(*order) if order else merged, batch_id
            )
        if self.expires:
            for table, retained in zip(
                (self._compacted, self), self._parts(batch_id), strict=True
            ):
                table.expire(batch_id, retained)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the compacted and uncompacted batch IDs that form the snapshot before a batch."""
        raise NotImplementedError

    def _compaction(self, batch_id: int) -> DataFrame | None:
        raise NotImplementedError


class StateLog(_CompactedTable):
    """An append-only table with tiered compaction and a default fan-in of 16.

    This limits both write amplification and the number of folders scanned per read.
    """

    def before(
        self, batch_id: int | None, among: DataFrame | None = None
    ) -> DataFrame | None:
        df = self._between(None, batch_id)
        return None if df is None else _build_pushdown_filter(among)(df)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        compacted_ids = self._compacted.batch_ids(before)
        active_compacted_ids = []
        uncompacted_ids = []
        max_uncovered_id = None
        for batch_id in sorted({*compacted_ids, *self.batch_ids(before)}, reverse=True):
            if max_uncovered_id is not None and batch_id > max_uncovered_id:
                continue
            if batch_id in compacted_ids:
                active_compacted_ids.append(batch_id)
                max_uncovered_id = batch_id - self._span(batch_id)
            else:
                uncompacted_ids.append(batch_id)
        return active_compacted_ids, uncompacted_ids

    def _compaction(self, batch_id: int) -> DataFrame | None:
        return self._between(batch_id - self._span(batch_id), batch_id + 1)

    def _between(self, after: int | None, before: int | None) -> DataFrame | None:
        parts = [
            [n for n in part if after is None or n > after]
            for part in self._parts(before)
        ]
        scans = [
            table.scan(part)
            for table, part in zip((self._compacted, self), parts)
            if part
        ]
        return union_by_name(*scans).drop(BATCH) if scans else None

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by the compaction at ``batch_id``."""
        span = self.compact_every
        while (batch_id + 1) % (span * self.compact_every) == 0:
            span *= self.compact_every
        return span


class KeyedTable(_CompactedTable):
    """A merge-on-read table that supports upserts and deletes by key.

    Each batch stores only its changes, and reads merge them with the latest compaction.

    Args:
        keys: Key columns, which may contain nulls. If empty, each batch overwrites the table.
        version: If given, each key keeps the row with the highest values in these columns,
            regardless of write order. Otherwise it keeps all its rows from its latest batch.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        version: Sequence[str] = (),
        **options,
    ):
        super().__init__(folder, **options)
        self.keys = list(keys)
        self.version = list(version)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. Rows where ``_deleted`` is true delete their key."""
        if not (self.folder / _KEY_METADATA_FILE).exists():
            metadata = {"keys": self.keys, "version": self.version}
            self.folder.write_note(_KEY_METADATA_FILE, json.dumps(metadata))
        super().write(as_upserts(df), batch_id)

    def before(
        self, batch_id: int | None, among: DataFrame | None = None
    ) -> DataFrame | None:
        merged = self._merged(batch_id, among)
        return None if merged is None else live(merged)

    def mirror_to(self, sink: Sink) -> None:
        """Replicate changes to a sink, skipping any that are not newer than the stored version."""

        def replicate_changes(changes: DataFrame, batch_id: int) -> None:
            stored = (
                self._merged(batch_id, changes.select(self.keys))
                if self.version
                else None
            )
            if stored is not None:
                version = struct(*self.version)
                stored_versions = stored.select(*self.keys, version.alias("_held"))
                joined = null_safe_join(changes, stored_versions, self.keys, "left")
                changes = joined.where(isnull("_held") | (version > col("_held"))).drop(
                    "_held"
                )
            sink.write(changes, batch_id)

        self.follow(replicate_changes)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        if not self.keys:
            return [], self.batch_ids(before)[-1:]
        compacted = self._compacted.batch_ids(before)[-1:]
        return compacted, [
            n for n in self.batch_ids(before) if not compacted or n > compacted[0]
        ]

    def _compaction(self, batch_id: int) -> DataFrame | None:
        if not self.keys:
            return None
        merged = self._merged(batch_id + 1, among=None)
        # Retain versioned tombstones so late-arriving older changes can't restore deleted keys.
        return merged if self.version else as_upserts(live(merged))

    def _merged(self, before: int | None, among: DataFrame | None) -> DataFrame | None:
        compacted, batch_ids = self._parts(before)
        if not compacted and not batch_ids:
            return None
        key_filter = _build_pushdown_filter(among)
        base_scan = (
            self._compacted.scan(compacted)
            if compacted
            else self.scan([batch_ids.pop(0)])
        )
        base = key_filter(base_scan).drop(BATCH)
        if not batch_ids:
            return base
        changes = key_filter(self.scan(batch_ids))
        if self.version:
            return latest(
                union_by_name(base, changes.drop(BATCH)), self.keys, self.version
            )
        latest_batches = changes.groupBy(self.keys).agg(F.max(BATCH).alias(BATCH))
        return union_by_name(
            null_safe_join(base, latest_batches.drop(BATCH), self.keys, "left_anti"),
            null_safe_join(
                changes, latest_batches, [*self.keys, BATCH], "left_semi"
            ).drop(BATCH),
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of an append or keyed table, even while a job is writing to it."""
    folder = Folder(spark, path)
    meta = folder.read_note(_KEY_METADATA_FILE)
    return (
        AppendTable(folder) if meta is None else KeyedTable(folder, **json.loads(meta))
    ).read()


def _build_pushdown_filter(among: DataFrame | None) -> Transform:
    """Build a filter for rows matching ``among``, using predicate pushdown where possible."""
    if among is None or not among.columns:
        return unchanged
    keys_df, predicate = among.distinct(), lit(True)
    collected_keys = keys_df.limit(_MAX_PUSHDOWN_KEYS + 1).toArrow()
    if collected_keys.num_rows <= _MAX_PUSHDOWN_KEYS:
        keys_df = broadcast(
            among.sparkSession.createDataFrame(collected_keys, among.schema)
        )
        for name, data_type in among.dtypes:
            if data_type in ("int", "bigint", "string"):
                predicate &= _isin_chunked(
                    name, collected_keys[name].unique().to_pylist()
                )
    # Batches mostly touch recent windows, so a lower time bound lets the scan skip older data.
    for ts_col in _times(among):
        predicate &= isnull(ts_col) | (
            col(ts_col) >= keys_df.agg(F.min(ts_col)).scalar()
        )
    return lambda df: null_safe_join(
        df.where(predicate), keys_df, among.columns, "left_semi"
    )


def _isin_chunked(column: str, values: Sequence) -> Column:
    """Build a null-safe IN filter in chunks of 10; Parquet uses only min/max for longer lists."""
    non_null = [value for value in values if value is not None]
    predicates = [
        col(column).isin(non_null[n : n + 10]) for n in range(0, len(non_null), 10)
    ]
    return reduce(or_, predicates, isnull(column) if None in values else lit(False))


def _lookup_order(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*_times(df.select(*columns)), *columns]))


def _times(keys: DataFrame) -> list[str]:
    """Return a list containing the name of the first timestamp column, if any."""
    return [name for name, data_type in keys.dtypes if data_type == "timestamp"][:1]


def _is_cancellation(error: Exception) -> bool:
    return any(
        marker in str(error)
        for marker in ("SPARK_JOB_CANCELLED", "InterruptedException")
    )
