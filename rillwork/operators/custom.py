"""Operators that apply user-defined Python functions to rows and groups.

Data is passed through Arrow, which preserves nulls and 64-bit integers that pandas would coerce
to floats. Prefer built-in expressions where possible, as they are much faster.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000
_PARTIALS_PER_MERGE = 256


@dataclass(frozen=True)
class RowProcessor:
    """A user-defined function that yields zero or more rows per input row.

    Attributes:
        open: Called once per task. Returns a context manager that handles setup and teardown and
            provides a function from an input row to output rows. All rows are dicts.
        schema: The output schema, as a DDL string.
    """

    open: Callable[[], AbstractContextManager[Callable[[dict], Iterable[dict]]]]
    schema: str


@dataclass(frozen=True)
class GroupProcessor:
    """A user-defined function that processes an entire group at once.

    Attributes:
        apply: Takes the group's keys as a dict and one Arrow table per input, and returns a
            table with any number of rows. The key columns are added automatically.
        schema: The schema of the returned table, as a DDL string.
    """

    apply: Callable[..., pa.Table]
    schema: str


def process_rows(df: DataFrame, processor: RowProcessor) -> DataFrame:
    """Apply a row processor to a batch or streaming DataFrame. Teardown also runs on failure."""
    schema = to_arrow_schema(StructType.fromDDL(processor.schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with processor.open() as handle:
            results = (
                out
                for batch in batches
                for row in batch.to_pylist()
                for out in handle(row)
            )
            while chunk := list(islice(results, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(process_partition, processor.schema)


def apply_to_groups(
    processor: GroupProcessor, keys: Sequence[str], *inputs: DataFrame
) -> DataFrame:
    """Apply a group processor to each group of one input, or to each cogroup of two inputs.

    Each group is loaded into memory, so include a time window in the keys to bound its size.
    """
    key_schema = inputs[0].select(*keys).schema.toNullable()
    result_schema = StructType.fromDDL(processor.schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_group(key: tuple[pa.Scalar, ...], *groups: pa.Table) -> pa.Table:
        key_scalars = dict(zip(keys, key, strict=True))
        key_values = {name: scalar.as_py() for name, scalar in key_scalars.items()}
        result = (
            processor.apply(key_values, *groups)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )
        key_arrays = {
            name: pa.repeat(scalar, result.num_rows)
            for name, scalar in key_scalars.items()
        }
        return pa.table(
            {
                **key_arrays,
                **dict(zip(result.column_names, result.columns, strict=True)),
            }
        )

    schema = StructType([*key_schema, *result_schema])
    first, *others = (df.groupBy(*keys) for df in inputs)
    if others:
        return first.cogroup(*others).applyInArrow(
            lambda key, a, b: process_group(key, a, b), schema
        )
    return first.applyInArrow(lambda key, group: process_group(key, group), schema)


def reduce_groups(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply a user-defined aggregate that may return multiple rows per group.

    ``reduce_fn`` takes a subset of one group's rows and returns a few rows with the same schema.
    It runs map-side first, then on the partial results in two merge stages, so no task has to
    hold an entire group. Its result must not depend on how the rows are partitioned.
    """

    def reduce_by_key(table: pa.Table) -> pa.Table:
        indexed = table.select(keys).append_column("_row", pa.arange(0, table.num_rows))
        group_indices = indexed.group_by(keys).aggregate([("_row", "list")])[
            "_row_list"
        ]
        return pa.concat_tables(
            reduce_fn(table.take(indices.values)) for indices in group_indices
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        buffered_rows = 0
        limit = _ROWS_PER_BATCH
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows > limit:
                reduced = reduce_by_key(pa.Table.from_batches(buffer))
                buffer = reduced.to_batches()
                buffered_rows = reduced.num_rows
                limit = max(limit, 2 * buffered_rows)
        if buffered_rows:
            yield from reduce_by_key(pa.Table.from_batches(buffer)).to_batches()

    def merge_partials(group: pa.Table) -> pa.Table:
        return reduce_fn(group.select(columns))

    columns, schema = df.columns, df.schema
    partials = df.mapInArrow(reduce_partition, schema)
    partials = partials.withColumn(
        "_part", floor(spark_partition_id() / _PARTIALS_PER_MERGE)
    )
    merged = partials.groupBy(*keys, "_part").applyInArrow(merge_partials, schema)
    return merged.groupBy(*keys).applyInArrow(merge_partials, schema)
