"""BPE encoding and decoding, with text shared across documents encoded only once.

Content-defined chunking with a rolling hash splits duplicate passages the same way regardless of
their offset. Each chunk that occurs in multiple documents is encoded from one of them, and its
token IDs are joined back to all of them. The remaining text is then encoded and the tokens at chunk
boundaries are corrected. Only chunk hashes, shared token IDs and one compressed copy of the text
are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    collect_set,
    inline,
    length,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rillwork.llm.batches import (
    SLICE_BYTES,
    Batches,
    BroadcastModel,
    annotate_texts,
    compress_texts,
    decompress_texts,
    build_struct_lists,
    map_batches,
    slice_batches,
)
from rillwork.llm.corpus import row_key, select_texts
from rillwork.llm.scratch import materialize
from rillwork.llm.vocabularies import BytePairVocabulary
from rillwork.llm.words import WHITE_SPACE, to_utf8_buffers, extend_hash, outside
from rillwork.plans.salting import lookup_join

# Token IDs are stored as contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_HASH_WINDOW = 32
_MIN_CHUNK_SIZE = 64
_GEAR_TABLE = extend_hash(np.arange(256, dtype=np.uint64), np.uint64(256)).astype(
    np.uint32
)

# Final UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LAST_BYTES = bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def encode(
    documents: DataFrame, vocabulary: BytePairVocabulary, chunk_bytes: int = 512
) -> DataFrame:
    """Tokenize documents, returning (doc_id, ids, n_tokens, n_reused) for each input row.

    ``n_reused`` counts the tokens reused from shared chunks. The token IDs are identical to those
    from encoding the whole text at once, regardless of the mean chunk size ``chunk_bytes``. Null or
    empty text produces no tokens. Null and duplicate ``doc_id`` values pass through unchanged.
    """
    broadcast_vocab = BroadcastModel(documents.sparkSession, vocabulary)
    texts = select_texts(documents, xxhash64(row_key()).alias("holder"))
    chunk_schema = "chunks array<struct<start: int, content: binary>>"
    chunked = annotate_texts(
        texts.drop("doc_id"),
        partial(_split_content_defined_chunks, mean=chunk_bytes),
        chunk_schema,
    )
    chunks = materialize(
        chunked.select("holder", inline("chunks"))
        .withColumns({"chunk": xxhash64("content"), "size": length("content")})
        .drop("content")
    )

    # Both joins below reuse the same shuffle of the compressed text.
    compressed = compress_texts(texts)
    chunk_assignments = (
        chunks.groupBy("chunk")
        .agg(
            F.min(struct("holder", "start", "size")).alias("at"),
            F.max("holder").alias("last"),
        )
        .where("at.holder != last")
        .groupBy("at.holder")
        .agg(collect_list(struct("chunk", "at.start", "at.size")).alias("duties"))
    )

    def encode_shared_chunks(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, "packed_text"):
            batch = batch.filter(batch["duties"].is_valid())
            chunk_hashes, encoded = [], []
            for text, assigned in zip(
                decompress_texts(batch["packed_text"]), batch["duties"].to_pylist()
            ):
                for chunk_hash, start, size in map(dict.values, assigned):
                    ids = broadcast_vocab.value.encode(
                        text[start : start + size].decode(errors="ignore")
                    )
                    chunk_hashes.append(chunk_hash)
                    encoded.append(
                        np.array(ids, broadcast_vocab.value.id_type).tobytes()
                    )
            yield chunk_hashes, encoded

    encoded_chunks = map_batches(
        compressed.join(chunk_assignments, "holder", "left"),
        encode_shared_chunks,
        "chunk long, ids binary",
    )
    reusable_chunks = (
        lookup_join(
            chunks, encoded_chunks.dropDuplicates(["chunk"]), ["chunk"], "inner"
        )
        .groupBy("holder")
        .agg(array_sort(collect_set(struct("start", "ids"))).alias("offers"))
    )

    def encode_documents(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, "packed_text", SLICE_BYTES // 2):
            texts, chunk_lists = (
                decompress_texts(batch["packed_text"]),
                batch["offers"].to_pylist(),
            )
            merged = [
                merge_encoded_chunks(
                    broadcast_vocab.value, text, map(dict.values, doc_chunks or ())
                )
                for text, doc_chunks in zip(texts, chunk_lists)
            ]
            ids, reused_counts = zip(*merged)
            yield batch["doc_id"], [x.tobytes() for x in ids], [
                len(x) for x in ids
            ], list(reused_counts)

    output_schema = "doc_id long, ids binary, n_tokens long, n_reused long"
    return map_batches(
        compressed.join(reusable_chunks, "holder", "left"),
        encode_documents,
        output_schema,
    )


def decode(encoded: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Decode ``ids`` into ``text``, including special tokens. Null ``ids`` decode to empty text.

    Invalid UTF-8, such as a character split at the edge of a packed segment, becomes U+FFFD.
    """
    broadcast_vocab = BroadcastModel(encoded.sparkSession, vocabulary)
    df = encoded.drop("text")

    def decode_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, "ids"):
            offsets, data = to_utf8_buffers(batch["ids"].fill_null(b""))
            token_offsets, decoded = broadcast_vocab.value.spell(data.view(ID_TYPE))
            spans = pairwise(token_offsets[offsets // ID_TYPE.itemsize])
            yield *batch.columns, [
                str(decoded[a:b], "utf-8", "replace") for a, b in spans
            ]

    return map_batches(
        df, decode_partition, StructType([*df.schema]).add("text", "string")
    )


def merge_encoded_chunks(
    vocabulary: BytePairVocabulary,
    text: bytes,
    encoded_chunks: Iterable[tuple[int, bytes]],
) -> tuple[np.ndarray, int]:
    """Encode text using pre-encoded chunks and return its token IDs and the number reused.

    Each chunk is a (start offset, serialized token IDs) pair. Chunks are encoded in isolation, so
    tokens near their boundaries may be wrong. The preceding text is encoded with a growing overlap
    into the chunk until a complete word matches the cached IDs. The cached IDs are then valid up to
    the chunk's last word end, where encoding resumes.
    """
    parts, position, num_reused = [], 0, 0
    for start, serialized_ids in encoded_chunks:
        cached_ids = np.frombuffer(serialized_ids, vocabulary.id_type)
        token_offsets, decoded = vocabulary.spell(cached_ids)
        content = decoded.tobytes()
        if start < position or not text.startswith(content, start):
            continue
        word_ends = _find_word_ends(content)
        token_indices = np.searchsorted(token_offsets, word_ends)
        lookahead = 1
        while lookahead < len(word_ends):
            new_ids = vocabulary.encode(
                text[position : start + word_ends[lookahead]].decode()
            )
            word_ids = cached_ids[
                token_indices[lookahead - 1] : token_indices[lookahead]
            ].tolist()
            if new_ids[-len(word_ids) :] == word_ids:
                parts += [
                    np.array(new_ids, ID_TYPE),
                    cached_ids[token_indices[lookahead] : token_indices[-1]],
                ]
                position = start + word_ends[-1]
                num_reused = num_reused + len(parts[-1])
                break
            lookahead *= 2
    parts.append(np.array(vocabulary.encode(text[position:].decode()), ID_TYPE))
    return np.concatenate(parts, dtype=ID_TYPE), num_reused


def _find_word_ends(text: bytes) -> np.ndarray:
    """Return offsets where whitespace follows definite non-whitespace. BPE always splits there."""
    is_non_space = outside(text, WHITE_SPACE + _UNICODE_SPACE_LAST_BYTES)
    is_space = ~outside(text, WHITE_SPACE)
    return np.flatnonzero(is_non_space[:-1] & is_space[1:]) + 1


def _split_content_defined_chunks(texts: pa.Array, mean: int) -> Sequence:
    """Split texts at character boundaries where the rolling Gear hash is below a threshold."""
    offsets, data = to_utf8_buffers(texts)
    hashes, window = _GEAR_TABLE[data], 1
    while window < _HASH_WINDOW:
        hashes[window:] += hashes[:-window] << np.uint32(window)
        window *= 2
    cut_points = np.flatnonzero(hashes < (1 << 32) // mean)
    relative_offsets = (
        cut_points - offsets[np.searchsorted(offsets, cut_points, "right") - 1]
    )
    cut_points = cut_points[
        (relative_offsets >= _MIN_CHUNK_SIZE) & (data[cut_points] >> 6 != 0b10)
    ]
    chunk_offsets = np.union1d(
        offsets, cut_points[np.diff(cut_points, prepend=0) >= _MIN_CHUNK_SIZE]
    ).astype(np.int32)
    text_indices = np.searchsorted(offsets, chunk_offsets[:-1], "right") - 1
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    contents = pa.Array.from_buffers(pa.binary(), len(text_indices), buffers)
    return [
        build_struct_lists(
            text_indices,
            len(texts),
            start=chunk_offsets[:-1] - offsets[text_indices],
            content=contents,
        )
    ]
