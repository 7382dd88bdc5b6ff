"""Salted equi-joins that spread hot keys across tasks. Null join keys never match.

Adaptive query execution (AQE) isn't enough here. It measures skew by input bytes, so it misses a
key whose few thousand rows per side produce millions of matches. It also can't split a full outer
join, or a join to an aggregate.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from rillwork.frames import filter_not_null, row_hash, union_by_name
from rillwork.plans.hot_keys import (
    find_hot_values,
    is_key_in_hashes,
    key_hash,
    quantiles,
)
from rillwork.session import run_concurrently, task_count

_CELLS_PER_TASK = 4
_SALT_COLUMNS = ("_left_part", "_right_part")


class SaltGrid(NamedTuple):
    """The hot values of the first join key and the number of salts per side.

    Streaming state depends on this, so it must not change for the lifetime of a checkpoint.
    """

    hot: Sequence[int] = ()
    parts: int = 1


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a table with unique keys: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Rows with a hot key are salted, and the matching lookup row is replicated for each salt.
    Spark still broadcasts the lookup table if it is small enough.
    """
    _validate_join(
        rows, lookup_df, keys, how, ("inner", "left", "left_semi", "left_anti")
    )
    hot_hashes = find_hot_values(_key_quantiles(rows, keys))
    if not hot_hashes:
        return rows.join(lookup_df, list(keys), how)
    num_cells = _CELLS_PER_TASK * task_count(rows.sparkSession)
    salt_count = when(is_key_in_hashes(keys, hot_hashes), num_cells).otherwise(1)
    salted_df = rows.withColumn("_part", _assign_salt(salt_count, rows))
    replicated_df = lookup_df.withColumn("_part", _explode_salts(salt_count))
    return salted_df.join(replicated_df, [*keys, "_part"], how).drop("_part")


def pair_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a many-to-many join: ``inner``, ``left``, ``right`` or ``full``.

    Each hot key is spread over a salt grid. The skewed side is salted and the other side is
    replicated for each salt, so every match occurs in exactly one grid cell.
    """
    _validate_join(left, right, keys, how, ("inner", "left", "right", "full"))
    keys = list(keys)
    quantile_actions = [partial(_key_quantiles, side, keys) for side in (left, right)]
    left_quantiles, right_quantiles = run_concurrently(
        left.sparkSession, quantile_actions
    )
    hot_left = find_hot_values(left_quantiles)
    hot_right = find_hot_values(right_quantiles)
    # Output size is the product of both sides, so any key in both sets of quantiles is hot.
    hot_both = set(left_quantiles) & set(right_quantiles)

    num_cells = _CELLS_PER_TASK * task_count(left.sparkSession)
    grid_size = when(
        is_key_in_hashes(keys, hot_both), get_salt_grid_size(left.sparkSession)
    )
    salt_counts = [
        grid_size.when(is_key_in_hashes(keys, hashes), num_cells).otherwise(1)
        for hashes in (hot_left, hot_right)
    ]
    if how == "inner":
        return _salted_join(left, right, keys, *salt_counts)
    if not (hot_left or hot_right or hot_both):
        return _repartition_and_join(left, right, keys, how)

    # A row unmatched in one cell may match in another. Find unmatched hot rows with an anti join
    # to the few distinct hot keys instead, which Spark broadcasts once it knows their size.
    is_hot = is_key_in_hashes(keys, {*hot_left, *hot_right, *hot_both})
    hot_dfs = {"left": left.where(is_hot), "right": right.where(is_hot)}
    unmatched_dfs = [
        hot_dfs[side].join(hot_dfs[other_side].select(keys).distinct(), keys, "anti")
        for side, other_side in (("left", "right"), ("right", "left"))
        if how in (side, "full")
    ]
    return union_by_name(
        _repartition_and_join(left.where(~is_hot), right.where(~is_hot), keys, how),
        _salted_join(*hot_dfs.values(), keys, *salt_counts),
        *unmatched_dfs,
    )


def stream_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], grid: SaltGrid
) -> DataFrame:
    """Perform a native streaming inner join, salting the hot keys listed in ``grid``.

    If both inputs are batch DataFrames, hot keys are detected by sampling instead.
    """
    if not (left.isStreaming or right.isStreaming):
        return pair_join(left, right, keys, "inner")
    if not grid.hot:
        return left.join(right, list(keys))
    salt_count = when(col(keys[0]).isin(*grid.hot), grid.parts).otherwise(1)
    left, right = _salt_both_sides(left, right, keys, salt_count, salt_count)
    return left.join(right, [*keys, *_SALT_COLUMNS]).drop(*_SALT_COLUMNS)


def get_salt_grid_size(spark: SparkSession) -> int:
    """Return the number of salts per side needed to spread a key across all tasks."""
    return math.isqrt(_CELLS_PER_TASK * task_count(spark)) + 1


def _validate_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    supported: Sequence[str],
) -> None:
    if how not in supported:
        raise ValueError(f"The kind of join must be one of {supported}, not {how!r}.")
    # Hot keys are identified by their hash, which depends on the data type.
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"The keys {keys} must have the same types on both sides.")


def _salt_both_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_count: Column,
    right_salt_count: Column,
) -> tuple[DataFrame, DataFrame]:
    left = filter_not_null(left, *keys).withColumn(
        "_left_part", _assign_salt(left_salt_count, left)
    )
    right = filter_not_null(right, *keys).withColumn(
        "_right_part", _assign_salt(right_salt_count, right)
    )
    return (
        left.withColumn("_right_part", _explode_salts(right_salt_count)),
        right.withColumn("_left_part", _explode_salts(left_salt_count)),
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_salt_count: Column,
    right_salt_count: Column,
) -> DataFrame:
    salted_dfs = _salt_both_sides(left, right, keys, left_salt_count, right_salt_count)
    return _repartition_and_join(*salted_dfs, [*keys, *_SALT_COLUMNS], "inner").drop(
        *_SALT_COLUMNS
    )


def _repartition_and_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with a fixed partition count so small inputs with high fan-out are not coalesced."""
    num_partitions = task_count(left.sparkSession)
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys, how)


def _key_quantiles(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    return quantiles(rows, [key_hash(keys)])[0]


def _assign_salt(salt_count: Column, rows: DataFrame) -> Column:
    return pmod(row_hash(rows), salt_count)


def _explode_salts(salt_count: Column) -> Column:
    return explode(sequence(lit(0), salt_count - 1))
