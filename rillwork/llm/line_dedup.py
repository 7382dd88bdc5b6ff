"""Hash-based line deduplication across documents, with results returned as bitmaps.

Line hashes are range-partitioned and sorted by hash, document and position, which spreads a very
common line over many tasks to avoid skew. Each task streams through its runs of equal hashes and
buffers only the first few documents of a run. A partition's first and last runs may continue in
adjacent partitions, so their buffered documents are resolved together in a small second pass.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    dense_rank,
    desc_nulls_last,
    inline,
    struct,
)

from rillwork.frames import union_by_name
from rillwork.llm.batches import (
    Batches,
    annotate_texts,
    rows_to_column_batches,
    build_struct_lists,
    map_batches,
    iter_rows,
    values,
)
from rillwork.llm.corpus import row_key, select_texts
from rillwork.llm.scratch import materialize
from rillwork.llm.words import WHITE_SPACE
from rillwork.session import task_count

_OCCURRENCE_SCHEMA = "high long, low long, doc_id long, text_hash long, position int"
_HASH = itemgetter(0, 1)
_DOCUMENT = itemgetter(2, 3)


def compute_keep_bitmaps(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Select the lines to keep, returning row_key, n_lines, n_dropped and keep_bitmap per document.

    A line's deduplication key is the line with whitespace trimmed and A-Z lowercased. A key of at
    least ``min_length`` code points that appears in at least ``min_documents`` documents is dropped
    from all but the one with the largest doc_id, which keeps every occurrence. Keys are compared by
    128-bit hash.

    A null or empty text counts as one empty line. Rows with the same id and text count as one
    document. Null ids rank lowest, and ties are broken by text hash. Use ``unpack_bitmap`` to
    decode the bitmaps.
    """
    schema = "n_lines long, lines array<struct<high: long, low: long, position: int>>"
    texts = select_texts(documents, row_key()).drop("doc_id")
    hashed = materialize(
        annotate_texts(texts, partial(_hash_lines, min_length=min_length), schema)
    )

    lines = hashed.select("row_key.*", inline("lines"))
    document_order = [desc_nulls_last("doc_id"), asc("text_hash")]
    sort_order = [asc("high"), asc("low"), *document_order, asc("position")]
    sorted_lines = (
        lines.select("high", "low", "doc_id", "text_hash", "position")
        .repartitionByRange(task_count(documents.sparkSession), *sort_order)
        .sortWithinPartitions(*sort_order)
    )

    def flag_duplicates(batches: Batches) -> Iterator[Sequence]:
        return rows_to_column_batches(
            _flag_duplicate_occurrences(iter_rows(batches), min_documents)
        )

    flagged = materialize(
        map_batches(
            sorted_lines, flag_duplicates, f"{_OCCURRENCE_SCHEMA}, settled boolean"
        )
    )
    hash_window = Window.partitionBy("high", "low")
    boundary_duplicates = (
        flagged.where("NOT settled")
        .withColumn("rank", dense_rank().over(hash_window.orderBy(*document_order)))
        .withColumn("holders", F.max("rank").over(hash_window))
        .where((col("rank") > 1) & (col("holders") >= min_documents))
    )
    dropped = (
        union_by_name(
            hashed.select("row_key.*", "n_lines"),
            flagged.where("settled"),
            boundary_duplicates,
        )
        .groupBy(struct("doc_id", "text_hash").alias("row_key"))
        .agg(
            F.max("n_lines").alias("n_lines"), collect_set("position").alias("dropped")
        )
    )

    def build_bitmaps(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            bitmaps = list(
                map(_pack_bitmap, values(batch["n_lines"]), values(batch["dropped"]))
            )
            yield batch["row_key"], batch["n_lines"], batch[
                "dropped"
            ].value_lengths(), bitmaps

    key_schema = "row_key struct<doc_id: long, text_hash: long>"
    return map_batches(
        dropped,
        build_bitmaps,
        f"{key_schema}, n_lines long, n_dropped long, keep_bitmap binary",
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return doc_id, n_lines, n_dropped and the text without dropped lines for each input row."""

    def filter_lines(text: str, n_dropped: int, bitmap: bytes) -> str:
        return (
            "\n".join(compress(text.split("\n"), unpack_bitmap(bitmap)))
            if n_dropped
            else text
        )

    def rewrite_texts(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            inputs = map(
                values, batch.select(["text", "n_dropped", "keep_bitmap"]).columns
            )
            yield batch["doc_id"], batch["n_lines"], batch["n_dropped"], list(
                map(filter_lines, *inputs)
            )

    rows = select_texts(documents, row_key()).join(bitmaps, "row_key").drop("row_key")
    return map_batches(
        rows, rewrite_texts, "doc_id long, n_lines long, n_dropped long, text string"
    )


def unpack_bitmap(bitmap: bytes) -> np.ndarray:
    """Decode a bitmap into a per-line keep mask, padded with False to a multiple of 8."""
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).astype(bool)


def _pack_bitmap(n_lines: int, dropped: np.ndarray) -> bytes:
    keep_mask = np.ones(n_lines, bool)
    keep_mask[dropped] = False
    return zlib.compress(np.packbits(keep_mask))


def _hash_lines(texts: pa.Array, min_length: int) -> Sequence:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE.decode()))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            values(keys.take(eligible_indices).cast(pa.binary())),
        )
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    doc_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
    position = eligible_indices - lines.offsets.to_numpy()[doc_indices]
    hashed = build_struct_lists(
        doc_indices, len(texts), high=high, low=low, position=position
    )
    return lines.value_lengths(), hashed


def _flag_duplicate_occurrences(
    occurrences: Iterator[tuple], min_documents: int
) -> Iterator[tuple]:
    """Yield confirmed duplicates (True) and unresolved boundary rows (False) from sorted input."""
    buffered_docs: list[set[tuple]] = []
    for run_index, (_, run) in enumerate(groupby(occurrences, _HASH)):
        if len(buffered_docs) >= min_documents:
            yield from ((*line, True) for line in chain(*buffered_docs[1:]))
        buffered_docs = []
        for _, lines in groupby(run, _DOCUMENT):
            if len(buffered_docs) < max(min_documents, 1):
                buffered_docs.append(set(lines))
            else:
                yield from ((*line, True) for line in lines)
        if run_index == 0:
            yield from ((*line, False) for line in chain(*buffered_docs))
            buffered_docs = []
    yield from ((*line, False) for line in chain(*buffered_docs))
