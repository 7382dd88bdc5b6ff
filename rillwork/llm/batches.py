"""Utilities for processing Arrow batches within Spark tasks using bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Intermediate arrays can use up to 50 times as much memory as the input text.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches on row boundaries into slices with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(lengths + _ROW_BYTES, dtype=np.int64) // size
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            if stop > start:
                yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield batches as one sequence per schema column."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def annotate_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_schema: str,
    keep_text: bool = False,
) -> DataFrame:
    """Append the columns ``func`` derives from ``text``, dropping ``text`` unless ``keep_text``."""
    retained_fields = [
        field for field in df.schema if keep_text or field.name != "text"
    ]
    retained_names = [field.name for field in retained_fields]

    def annotate_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches):
            yield [*batch.select(retained_names).columns, *func(batch["text"])]

    return map_batches(
        df,
        annotate_partition,
        StructType([*retained_fields, *StructType.fromDDL(added_schema)]),
    )


def values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. String and binary values become Python objects."""
    return column.to_numpy(zero_copy_only=False)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple."""
    for batch in batches:
        columns = (
            c.to_pylist() if c.null_count else values(c).tolist() for c in batch.columns
        )
        yield from zip(*columns)


def rows_to_column_batches(
    rows: Iterator[tuple], size: int = 10_000
) -> Iterator[Sequence]:
    """Group rows into columnar batches of at most ``size`` rows."""
    while batch := list(islice(rows, size)):
        yield [list(column) for column in zip(*batch)]


def build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields: Sequence
) -> pa.Array:
    """Build ``num_lists`` struct lists. Sorted ``parent_indices`` map each struct to its list."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), fields)
    )


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def compress_texts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with zstd ``packed_text``, a third smaller than with shuffle compression."""

    def compress(texts: pa.Array) -> Sequence:
        return [
            list(
                map(
                    zstandard.ZstdCompressor(1).compress,
                    values(texts.cast(pa.binary())),
                )
            )
        ]

    return annotate_texts(df, compress, "packed_text binary")


def decompress_texts(compressed: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Decompress the output of ``compress_texts`` to UTF-8 bytes."""
    return map(zstandard.ZstdDecompressor().decompress, values(compressed))


class BroadcastModel(Generic[T]):
    """A bounded-size model, broadcast once per executor and deserialized once per worker."""

    def __init__(self, spark: SparkSession, value: T):
        self._held = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> T:
        cache = self._held.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]
