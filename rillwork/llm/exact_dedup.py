"""Exact deduplication using Grace hashing. Equality is based on full content, never on hashes.

Each scan task first deduplicates its own partition, so a heavily duplicated text contributes one
record per task to the shuffle. Records are then hash-partitioned into buckets, and each bucket is
streamed through a bounded-size hash table. Records that do not fit are spilled to the shared
directory and repartitioned with a new hash until every bucket fits.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from rillwork.frames import aggregate, union_by_name
from rillwork.llm.batches import Batches, map_batches, slice_batches, values
from rillwork.llm.corpus import filter_by_row_key, row_key, select_texts
from rillwork.llm.scratch import materialize
from rillwork.llm.words import WHITE_SPACE
from rillwork.session import release, task_count

TABLE_BYTES = 64 << 20

# Per-entry hash table overhead, and the target load factor used to size buckets.
_ENTRY_BYTES = 128
_TARGET_LOAD_FACTOR = 0.8


class ContentHashTable:
    """An open-addressing hash table with linear probing, mapping content to its first record ID."""

    def __init__(self, size: int):
        num_slots = 2 * (size // _ENTRY_BYTES + 1)
        self._contents: list[bytes | None] = [None] * num_slots
        self._records = [0] * num_slots
        self._room = size

    def first_record(self, content: bytes, record_id: int) -> int | None:
        """Return the first record ID seen for ``content``, inserting ``record_id`` if it is new.

        Returns None if the content is new and the table is full. An empty table accepts content of
        any size, and entries are never evicted.
        """
        slot = xxhash.xxh3_64_intdigest(content) % len(self._contents)
        while (existing := self._contents[slot]) is not None:
            if existing == content:
                return self._records[slot]
            slot = (slot + 1) % len(self._contents)
        if self._room <= 0:
            return None
        self._contents[slot], self._records[slot] = content, record_id
        self._room -= len(content) + _ENTRY_BYTES
        return record_id


def group_exact_duplicates(
    documents: DataFrame, ignored: bytes = WHITE_SPACE, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Group texts that are identical after removing the ``ignored`` ASCII characters.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised
    text) and row_key. Each group keeps the row with the longest original text, breaking ties by
    lowest doc_id, nulls last. Null texts are treated as empty and therefore compare equal.
    Identical rows all count towards group_size, and each group keeps exactly one row.
    """
    if table_bytes <= 0:
        raise ValueError("table_bytes must be positive.")
    numbered = select_texts(
        documents, row_key(), monotonically_increasing_id().alias("row_no")
    )
    schema = (
        "doc_id long, row_key struct<doc_id: long, text_hash: long>, row_no long, length int,"
        " text_sha256 string, record long, content binary, weight long"
    )
    deduplicate = partial(
        _deduplicate_partition, ignored=ignored, table_bytes=table_bytes
    )
    locally_deduped = materialize(map_batches(numbered, deduplicate, schema), "zstd")
    # Force a sort-merge join: row numbers compress so well that Spark would underestimate the size
    # of this DataFrame and broadcast it.
    groups = _group_records(locally_deduped.where("record = row_no"), table_bytes).hint(
        "merge"
    )
    rows = materialize(locally_deduped.drop("content", "weight"))
    release(locally_deduped)

    sort_key = struct(
        -col("length"), isnull("doc_id"), "doc_id", "row_key.text_hash", "row_no"
    )
    by_record = aggregate(
        rows, ["record"], {"best": F.min(sort_key), "rows": F.count("*")}
    )
    aggregations = {"best": F.min("best"), "group_size": F.sum("rows")}
    by_group = aggregate(by_record.join(groups, "record"), ["group"], aggregations)
    return rows.join(groups.join(by_group, "group").hint("merge"), "record").select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("best.row_no")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    documents: DataFrame, ignored: bytes = WHITE_SPACE
) -> DataFrame:
    """Return the documents kept by ``group_exact_duplicates``, preserving all columns."""
    return filter_by_row_key(
        documents, group_exact_duplicates(documents, ignored).where("kept"), once=True
    )


def _deduplicate_partition(
    batches: Batches, ignored: bytes, table_bytes: int
) -> Iterator[Sequence]:
    """Map each row to the first occurrence of its content in the task's hash table.

    Only that first occurrence retains its content. The table is reset when it overflows.
    """
    table = ContentHashTable(table_bytes)
    for batch in slice_batches(batches):
        digests, record_ids, contents = [], [], []
        for text, row_no in zip(
            values(batch["text"].cast(pa.binary())), batch["row_no"].to_pylist()
        ):
            content = text.translate(None, ignored)
            while (record_id := table.first_record(content, row_no)) is None:
                table = ContentHashTable(table_bytes)
            digests.append(hashlib.sha256(content).hexdigest())
            record_ids.append(record_id)
            contents.append(content if record_id == row_no else None)
        lengths = pc.utf8_length(batch["text"])
        yield *batch.columns[
            :3
        ], lengths, digests, record_ids, contents, _estimate_entry_sizes(contents)


def _group_records(records: DataFrame, table_bytes: int) -> DataFrame:
    """Return (record, group), where group is a representative record with the same content."""

    def probe(batches: Batches) -> Iterator[Sequence]:
        table = ContentHashTable(table_bytes)
        for batch in batches:
            contents = values(batch["content"])
            groups = list(
                map(table.first_record, contents, batch["record"].to_pylist())
            )
            spilled = [
                c if group is None else None for c, group in zip(contents, groups)
            ]
            yield batch["record"], groups, spilled, _estimate_entry_sizes(spilled)

    resolved = records.select("record", col("record").alias("group")).limit(0)
    for level in count():
        (pending_bytes,) = records.agg(F.sum("weight")).first()
        if pending_bytes is None:
            return resolved
        min_partitions = int(pending_bytes / (table_bytes * _TARGET_LOAD_FACTOR)) + 1
        buckets = records.select("record", "content").repartition(
            max(min_partitions, task_count(records.sparkSession)),
            xxhash64(lit(level), "content"),
        )
        schema = "record long, group long, content binary, weight long"
        probed = materialize(map_batches(buckets, probe, schema), "zstd")
        resolved = union_by_name(
            resolved, probed.where("group IS NOT NULL").select("record", "group")
        )
        records = probed.where("group IS NULL")


def _estimate_entry_sizes(contents: Sequence[bytes | None]) -> list[int | None]:
    return [
        None if content is None else len(content) + _ENTRY_BYTES for content in contents
    ]
