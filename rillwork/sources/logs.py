"""Helpers for partitioned log records, identified by ``partition_no`` and ``offset_no``."""

from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    try_element_at,
)

POSITION_COLUMNS = ["partition_no", "offset_no"]

Offsets = Mapping[int, int]
StartingOffsets = Literal["earliest", "latest"] | Offsets


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop redeliveries (exact duplicates). Works on any projection with partition and offset."""
    return records.distinct()


def get_header(name: str) -> Column:
    """Decode the last header with this name as UTF-8, replacing invalid bytes with U+FFFD."""
    matches = F.filter("headers", lambda header: header["name"] == name)
    return make_valid_utf8(try_element_at(matches, lit(-1))["payload"].cast("string"))


def offsets_for_time(records: DataFrame, time: datetime) -> Offsets:
    """Return each partition's earliest offset with a timestamp at or after ``time``, if any."""
    candidates = records.where(col("rec_ts") >= time)
    return dict(candidates.groupBy("partition_no").agg(F.min("offset_no")).collect())


def end_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's end offset (its last offset plus one)."""
    return records.groupBy("partition_no").agg(
        (F.max("offset_no") + 1).alias("offset_no")
    )


def filter_from_offsets(records: DataFrame, start: Offsets) -> DataFrame:
    """Return records at or after the ``start`` offsets. Unlisted partitions are read in full."""
    return records.where(
        col("offset_no") >= coalesce(_lookup_partition_offset(start), col("offset_no"))
    )


def filter_offset_range(records: DataFrame, start: Offsets, stop: Offsets) -> DataFrame:
    """Filter to [start, stop) for the partitions in ``start``. A missing stop is unbounded."""
    offset = col("offset_no")
    # This global lower bound can be pushed down to the file scan to skip row groups.
    candidates = records.where(offset >= min(start.values(), default=0))
    return candidates.where(
        (offset >= _lookup_partition_offset(start))
        & ~(offset >= _lookup_partition_offset(stop)).eqNullSafe(True)
    )


def _lookup_partition_offset(offsets: Offsets) -> Column:
    """Look up the offset for each record's partition, returning null if it has none."""
    partitions = lit(list(offsets)).cast("array<int>")
    offset_values = lit(list(offsets.values())).cast("array<bigint>")
    return try_element_at(
        map_from_arrays(partitions, offset_values), col("partition_no")
    )
