"""Join results back to rows that are too wide to shuffle.

Each task assigns row IDs and writes its rows bucketed by blocks of consecutive IDs, which needs
no shuffle. Results computed from the narrow columns are then shuffled to the matching buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from rillwork.session import bucket_count

BLOCK = "_block"

_ROW_ID = "_number"

# Each partition's IDs start at a multiple of 2**33, so every partition starts a new block.
_BLOCK_BITS = 16


def with_block_ids(df: DataFrame) -> DataFrame:
    """Add row and block IDs. They are stable once materialized, bucketed by ``BLOCK``."""
    return df.withColumn(_ROW_ID, monotonically_increasing_id()).withColumn(
        BLOCK, _block()
    )


def join_by_block(
    bucketed_df: DataFrame, results_df: DataFrame, column: str
) -> DataFrame:
    """Add a column from ``results_df``, which must be derived one-to-one from ``bucketed_df``.

    Each block's values are collected into one array: with the row ID as a second join key, Spark
    would ignore the bucketing and shuffle both sides.
    """
    values_df = results_df.select(_block().alias(BLOCK), _ROW_ID, column)
    sorted_values = sort_array(collect_list(struct(_ROW_ID, column)))[column]
    arrays_df = (
        values_df.repartition(bucket_count(bucketed_df.sparkSession), BLOCK)
        .groupBy(BLOCK)
        .agg(sorted_values.alias(column))
    )
    # A sort-merge join would sort the wide rows. A hash join only buffers one bucket's arrays.
    joined_df = bucketed_df.join(arrays_df.hint("shuffle_hash"), BLOCK)
    row_value = col(column)[(col(_ROW_ID) % (1 << _BLOCK_BITS)).cast("int")]
    return joined_df.withColumn(column, row_value).drop(BLOCK, _ROW_ID)


def _block() -> Column:
    return shiftright(_ROW_ID, _BLOCK_BITS)
