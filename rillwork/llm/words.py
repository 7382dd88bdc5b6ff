"""Vectorized word tokenization of text batches, so Python handles each distinct word only once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rillwork.llm.batches import values

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The odd multiplier used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split on ASCII ``separators`` into ordered, dictionary-encoded words.

    ``codes`` holds each word's index in ``vocabulary``. The words of text ``i`` are those from
    ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", chr(separators[0])
        )
        self._text_starts, self._bytes = to_utf8_buffers(terminated)
        in_word = outside(self._bytes.tobytes(), separators)
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        words_and_gaps = from_utf8_buffers(self._edges, self._bytes)
        encoded = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(self._edges[::2], self._text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        return sum_segments(vocabulary_values[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def places(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word spans within their texts, in code points."""
        continuations = np.flatnonzero(self._bytes >> 6 == 0b10)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        text_starts = to_char_offsets(self._text_starts[self.owners[first]])
        starts = to_char_offsets(self._edges[2 * first])
        ends = to_char_offsets(self._edges[2 * last + 1])
        return starts - text_starts, ends - text_starts


def outside(data: bytes, excluded: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are not in ``excluded``."""
    return np.frombuffer(data.translate(_build_byte_mask(excluded)), bool)


def _build_byte_mask(excluded: bytes) -> bytes:
    mask = np.ones(256, bool)
    mask[np.frombuffer(excluded, np.uint8)] = False
    return mask.tobytes()


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the text index of each code point."""
    code_points = np.frombuffer(
        str(to_utf8_buffers(texts)[1], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, np.repeat(
        np.arange(len(texts)), pc.utf8_length(texts).to_numpy()
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets and concatenated UTF-8 data of the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_utf8_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from byte offsets and UTF-8 data."""
    if len(offsets) < 2:
        return pa.array([], pa.large_string())
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sum_segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive offsets. The offsets must cover all of ``data``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if data.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(data, offsets[non_empty], dtype=sums.dtype)
    return sums


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def extend_hash(state: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Return each sequence's hash state after appending one item."""
    state = (state ^ item) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(29))


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` items."""
    count = max(len(hashes) - width + 1, 0)
    state = np.full(count, width, np.uint64)
    for shift in range(width):
        state = extend_hash(state, hashes[shift : shift + count])
    return state
