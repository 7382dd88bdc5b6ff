"""Word shingle sets, Jaccard similarity thresholds and rarest-first shingle ordering."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from rillwork.llm.batches import (
    Batches,
    decompress_texts,
    map_batches,
    iter_rows,
    slice_batches,
)
from rillwork.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    compute_rolling_hashes,
)

_LENGTH_BITS = np.uint64(6)
_MAX_LENGTH = (1 << int(_LENGTH_BITS)) - 1

_SKETCH_SIZE = 1 << 22
_SKETCH_PARTITIONS = 64
_NOISE_DEVIATIONS = 5


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, in ``percent``, for sets of ``width``-word shingles to match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100."
            )

    def reached(self, overlap, size, other_size):
        """Check whether two sets meet the threshold. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def prefix_size(self, size: int) -> int:
        """Return the prefix length within which matching sets must share a shingle."""
        return size * (100 - self.percent) // 100 + 1

    def is_central(self, overlap: int, size: int, centre_size: int) -> bool:
        """Check whether a set is close enough to a cluster centre to match all other such sets.

        The intersection of two sets contains at least the centre minus the shingles missing from
        either. That meets the threshold if each set uses at most half of the allowed difference.
        """
        missing = centre_size - overlap
        extra = size - overlap
        return (
            2 * (100 * missing + self.percent * extra)
            <= (100 - self.percent) * centre_size
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, ignoring ASCII case.

    A shorter text yields one shingle, and a text without words yields none. The low 58 bits hold
    the hash and the high bits the inverted length, so shingles of long (rare) words sort first.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.hashes()
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    inverted_lengths = np.maximum(
        _MAX_LENGTH - (char_offsets[width:] - char_offsets[:-width]), 0
    ).astype(np.uint64)
    shingles = (
        inverted_lengths << (64 - _LENGTH_BITS)
        | compute_rolling_hashes(hashes, width) >> _LENGTH_BITS
    )

    def build_set(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            return compute_rolling_hashes(hashes[start:stop], max(stop - start, 1))
        sorted_shingles = np.sort(shingles[start : stop - width + 1])
        return sorted_shingles[
            np.concatenate(([True], sorted_shingles[1:] != sorted_shingles[:-1]))
        ]

    return [build_set(start, stop) for start, stop in pairwise(words.bounds.tolist())]


def unpack_shingle_sets(
    compressed_texts: pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Decompress the texts and apply ``build_shingle_sets``."""
    return build_shingle_sets(
        pa.array(decompress_texts(compressed_texts), pa.string()), width
    )


class ShingleFrequencyOrder:
    """Orders shingles by document frequency, estimated with a fixed-size sketch.

    The sketch counts every shingle of every text. Shingles at or below its noise floor stay in hash
    order. Any fixed order gives the same join result; the choice only affects performance.
    """

    def __init__(self, texts: DataFrame, width: int):
        counts = _count_shingles(texts, width)
        noise = np.median(counts)
        excess = np.maximum(
            counts - int(noise + _NOISE_DEVIATIONS * np.sqrt(noise + 1)), 0
        )
        self._levels = np.ceil(np.log2(excess + 1, dtype=np.float32)).astype(np.uint8)

    def rarest(self, shingles: np.ndarray, count: int) -> np.ndarray:
        levels = self._levels[shingles & np.uint64(_SKETCH_SIZE - 1)]
        return shingles[np.argsort(levels, kind="stable")[:count]]


def _count_shingles(texts: DataFrame, width: int) -> np.ndarray:
    def build_partial_sketch(batches: Batches) -> Iterator[Sequence]:
        counts = np.zeros(_SKETCH_SIZE, np.uint32)
        for batch in slice_batches(batches):
            buckets = np.concatenate(
                build_shingle_sets(batch["text"], width)
            ) & np.uint64(_SKETCH_SIZE - 1)
            np.add.at(counts, buckets.astype(np.intp), np.uint32(1))
        if counts.any():
            parts = np.split(counts, _SKETCH_PARTITIONS)
            yield list(range(len(parts))), [
                zstandard.compress(part, 1) for part in parts
            ]

    def merge_sketches(batches: Batches) -> Iterator[Sequence]:
        sums = defaultdict(
            lambda: np.zeros(_SKETCH_SIZE // _SKETCH_PARTITIONS, np.int64)
        )
        for part, counts in iter_rows(batches):
            sums[part] += np.frombuffer(zstandard.decompress(counts), np.uint32)
        yield list(sums), [zstandard.compress(counts, 1) for counts in sums.values()]

    schema = "part int, counts binary"
    partial_sketches = map_batches(texts.select("text"), build_partial_sketch, schema)
    total = np.zeros((_SKETCH_PARTITIONS, _SKETCH_SIZE // _SKETCH_PARTITIONS), np.int64)
    for part, counts in map_batches(
        partial_sketches.repartition("part"), merge_sketches, schema
    ).collect():
        total[part] = np.frombuffer(zstandard.decompress(counts), np.int64)
    return total.ravel()
