"""Pack documents into fixed-length training sequences with a target source mixture.

Each source is a token queue scheduled by deficit round-robin: every cycle, a queue is credited
with its share of a window and emits as many whole tokens as its credit allows. The fractional
remainder (the deficit) carries over. After ``c`` cycles a queue has therefore emitted
``floor(c * quantum)`` tokens, so a task can compute the deficits at any point without waiting for
earlier tasks. The result matches a single sequential pass regardless of partitioning.

Only document lengths are shuffled into queue order. Token ids stay in their stored partitions and
are split there.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    least,
    lit,
    pmod,
    rpad,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rillwork.frames import union_by_name
from rillwork.llm.batches import (
    Batches,
    BroadcastModel,
    annotate_texts,
    map_batches,
    slice_batches,
    spread,
    values,
)
from rillwork.llm.byte_pairs import ID_TYPE
from rillwork.llm.corpus import row_key, select_texts
from rillwork.llm.scratch import materialize
from rillwork.llm.vocabularies import BytePairVocabulary
from rillwork.llm.words import lengths_to_offsets, to_utf8_buffers
from rillwork.plans.blocks import BLOCK, with_block_ids, join_by_block
from rillwork.session import task_count

_SHARDS_PER_TASK = 8

# Number of fraction bits that a double represents exactly.
_FRACTION_BITS = 52

_SEGMENT_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long,"
    " sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin over queues with ``totals`` tokens and ``quanta`` of credit per cycle."""

    totals: np.ndarray
    quanta: np.ndarray

    def served(self, queues: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before the given cycle."""
        credit = np.floor(cycles * self.quanta[queues])
        return np.minimum(credit, self.totals[queues]).astype(np.int64)

    def cycle_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return the cycle in which each queue emits the token at the given offset."""
        cycles = np.ceil((token_offsets + 1) / self.quanta[queues]).astype(np.int64) - 1
        cycles += self.served(queues, cycles + 1) <= token_offsets
        return cycles - (self.served(queues, cycles) > token_offsets)

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        """Split token ranges by cycle. Return each segment's input row, length and output offset."""
        first_cycle = self.cycle_of(queues, starts)
        last_cycle = self.cycle_of(queues, starts + lengths - 1)
        counts = np.minimum(last_cycle - first_cycle + 1, lengths)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        queue_ids = queues[row_indices]
        # A queue with less than one token of credit per cycle skips the cycles between its tokens.
        sparse_cycles = self.cycle_of(queue_ids, spread(starts, counts))
        cycles = np.where(
            self.quanta[queue_ids] < 1, sparse_cycles, spread(first_cycle, counts)
        )
        served_before = self.served(queue_ids, cycles)
        begin = np.maximum(served_before, starts[row_indices])
        end = np.minimum(
            self.served(queue_ids, cycles + 1), (starts + lengths)[row_indices]
        )
        base_offsets = sum(
            self.served(q, cycles + (q < queue_ids)) for q in range(len(self.totals))
        )
        return row_indices, end - begin, base_offsets + begin - served_before


def pack_documents(
    documents: DataFrame,
    vocabulary: BytePairVocabulary,
    window: int = 2048,
    eos_id: int = 1,
    shares: Mapping[str | None, float] | None = None,
    max_queues: int = 256,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` and split them into segments that fill windows exactly.

    Returns one row per segment: doc_id, source, doc_tokens, start (in the document), length,
    sequence_id, offset (in the sequence) and ids. Only the last sequence can be short.

    ``shares`` sets the target proportion of each source. Unlisted sources keep their share of the
    corpus, and all shares are normalized to sum to one. Every token is packed exactly once: when a
    source is exhausted, its share is redistributed proportionally among the others. Documents
    within a source are ordered by hash.

    The listed sources and the ``max_queues`` largest ones are mixed at token granularity. The rest
    share one queue, where their documents are interleaved so that all of them are consumed at the
    same relative rate.

    A null text is treated as empty and yields only ``eos_id``. A null source is treated as a
    separate source. Duplicate rows are packed once per occurrence.
    """
    shares = dict(shares or {})
    if window <= 0 or any(share <= 0 for share in shares.values()):
        raise ValueError("The window and all shares must be positive.")
    broadcast_vocab = BroadcastModel(documents.sparkSession, vocabulary)
    id_type = np.promote_types(vocabulary.id_type, np.min_scalar_type(eos_id))

    def tokenize(texts: pa.Array) -> Sequence:
        ids = [
            np.array([*broadcast_vocab.value.encode(text), eos_id], id_type)
            for text in values(texts)
        ]
        return [len(tokens) for tokens in ids], [tokens.tobytes() for tokens in ids]

    source = col("source").cast("string").alias("source")
    texts = select_texts(documents, source, xxhash64(row_key()).alias("rank"))
    tokenized = annotate_texts(texts, tokenize, "doc_tokens long, ids binary")
    encoded = materialize(with_block_ids(tokenized), "zstd", bucket_by=BLOCK)
    queued, scheduler = _assign_queues(encoded, window, shares, max_queues)
    ranked = queued.drop("ids")
    if scheduler.totals[0]:
        ranked = union_by_name(
            ranked.where("queue != 0"),
            _rank_by_source_progress(ranked.where("queue = 0")),
        )
    with_offsets = join_by_block(
        queued.drop("rank"), _with_token_offsets(ranked, "queue"), "before"
    )

    def split_into_segments(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, "ids"):
            queues, starts, doc_lengths = (
                values(batch[c]) for c in ("queue", "before", "doc_tokens")
            )
            segments = scheduler.turns(queues, starts, doc_lengths)
            row_indices, lengths, output_offsets = _split_at_window_boundaries(
                *segments, window
            )
            token_offsets = lengths_to_offsets(lengths)
            ids = to_utf8_buffers(batch["ids"])[1].view(id_type).astype(ID_TYPE)
            byte_offsets = (token_offsets * ID_TYPE.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield (
                *batch.select(["doc_id", "source", "doc_tokens"])
                .take(row_indices)
                .columns,
                token_offsets[:-1] - lengths_to_offsets(doc_lengths)[row_indices],
                lengths,
                *np.divmod(output_offsets, window),
                pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            )

    return map_batches(with_offsets, split_into_segments, _SEGMENT_SCHEMA)


def assemble_sequences(
    segments: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into sequences: sequence_id, n_tokens, starts (segment offsets) and ids.

    A short sequence is padded to the window size, unless its length is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    starts = col("pieces.offset").alias("starts")
    return sequences.select("sequence_id", "n_tokens", starts, padded.alias("ids"))


def _assign_queues(
    encoded: DataFrame, window: int, shares: Mapping[str | None, float], max_queues: int
) -> tuple[DataFrame, DeficitRoundRobin]:
    """Add queue ids and build the scheduler. Sources without a dedicated queue share queue 0."""
    is_prioritized = coalesce(
        col("source").isin([s for s in shares if s is not None]), lit(True)
    )
    source_totals = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    ranked = source_totals.orderBy(is_prioritized.desc(), desc("tokens"), "source")
    dedicated_totals = dict(ranked.limit(len(shares) + max_queues).collect())
    total = encoded.agg(F.sum("doc_tokens")).first()[0] or 1

    totals = np.array(
        [total - sum(dedicated_totals.values()), *dedicated_totals.values()]
    )
    weights = np.array(
        [
            totals[0] / total,
            *(shares.get(s, n / total) for s, n in dedicated_totals.items()),
        ]
    )
    sources = array(*(array(lit(source)) for source in dedicated_totals)).cast(
        "array<array<string>>"
    )
    queue = array_position(sources, array("source"))
    return encoded.withColumn("queue", queue), DeficitRoundRobin(
        totals, window * weights / weights.sum()
    )


def _rank_by_source_progress(df: DataFrame) -> DataFrame:
    """Rank documents by relative token position within their source, to interleave sources evenly.

    Each source has a hash-based phase that sets where in a document its position is measured. With
    the same phase for all, every single-document source would cluster at the same rank.
    """
    # Wrap the source in an array to make the join key null-safe.
    with_offsets = _with_token_offsets(df.withColumn("own", array("source")), "own")
    scale = 1 << _FRACTION_BITS
    phase = pmod(xxhash64("source"), lit(scale)) / scale
    progress = (col("before") + phase * col("doc_tokens")) / col("total")
    quantized = least(floor(progress * scale), lit(scale - 1))
    rank = shiftleft(quantized - scale // 2, 64 - _FRACTION_BITS)
    return with_offsets.withColumn("rank", rank).select(df.columns)


def _with_token_offsets(df: DataFrame, key: str) -> DataFrame:
    """Add the running token offset and total per key, sharding by rank range to handle key skew."""
    num_tasks = task_count(df.sparkSession)
    shard_bits = (num_tasks * _SHARDS_PER_TASK).bit_length()
    sharded = df.withColumn("shard", shiftright("rank", 64 - shard_bits))
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_total = F.sum("tokens").over(
        running_window.partitionBy(key).orderBy("shard")
    )
    total = F.sum("tokens").over(Window.partitionBy(key)).alias("total")
    shard_starts = (
        sharded.groupBy(key, "shard")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select(
            key, "shard", (running_total - col("tokens")).alias("shard_start"), total
        )
    )
    shard_window = running_window.partitionBy(key, "shard").orderBy(
        "rank", "doc_id", "source"
    )
    token_offset = (
        col("shard_start") + F.sum("doc_tokens").over(shard_window) - col("doc_tokens")
    )
    # AQE coalesces partitions by compressed size and would give one task millions of narrow rows.
    repartitioned = sharded.repartition(num_tasks, key, "shard")
    return repartitioned.join(shard_starts, [key, "shard"]).withColumn(
        "before", token_offset
    )


def _split_at_window_boundaries(
    row_indices: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments that cross a window boundary."""
    counts = (offsets + lengths - 1) // window - offsets // window + 1
    window_starts = spread(offsets // window, counts) * window
    begin = np.maximum(np.repeat(offsets, counts), window_starts)
    end = np.minimum(np.repeat(offsets + lengths, counts), window_starts + window)
    return np.repeat(row_indices, counts), end - begin, begin
