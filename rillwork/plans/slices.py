"""Range-partition the rows of hot keys into ordered slices that can be processed in parallel."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros, when

from rillwork.plans.hot_keys import (
    find_hot_values,
    is_key_in_hashes,
    key_hash,
    quantiles,
)

SLICE = "_slice"

# A slice ID has one mixed-radix digit per order column, and four such digits fit in 64 bits.
_MAX_LEVELS = 4

# Boundaries are doubles. Beyond this, several integers map to one double, so it can't mark a tie.
_DOUBLE_PRECISION_LIMIT = 2**53


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for hot keys. Within a key, slice IDs are non-decreasing in sort order.

    The boundaries are constants, so slice assignment is deterministic across task retries. Poor
    boundaries affect load balance, never correctness. Cold keys are not split and use slice 0.

    Attributes:
        hot: The hashes of the keys to split.
        levels: The leading order columns, each with its quantile boundaries.
    """

    keys: Sequence[str]
    hot: Sequence[int]
    levels: Sequence[tuple[Column, list[int]]]

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SliceBoundaries:
        """Estimate boundaries by sampling. ``order_by`` names non-null integer or timestamp columns."""
        sort_keys = [position(df, column) for column in order_by[:_MAX_LEVELS]]
        hash_quantiles, *boundaries = quantiles(df, [key_hash(keys), *sort_keys])
        levels = []
        for level in zip(sort_keys, boundaries, strict=True):
            levels.append(level)
            if not _find_tied_boundaries(level[1]):
                break
        return cls(keys, find_hot_values(hash_quantiles), levels)

    @property
    def is_hot(self) -> Column:
        return is_key_in_hashes(self.keys, self.hot)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice ID. Large groups of ties in one order column are split by the next."""
        slice_id = lit(0)
        is_tied = lit(True)
        columns = df.columns
        for level, (sort_key, boundaries) in enumerate(self.levels if self.hot else []):
            splits = [-math.inf, *sorted(set(map(float, boundaries))), math.inf]
            bucketizer = Bucketizer(
                splits=splits, inputCol="_position", outputCol=f"_digit_{level}"
            )
            df = bucketizer.transform(df.withColumn("_position", sort_key))
            # A tied value is the lower bound of its bucket, so the bucket's other rows sort after it.
            digit = when(is_tied, col(f"_digit_{level}").cast("long")).otherwise(
                len(splits) - 1
            )
            slice_id = slice_id * len(splits) + digit
            is_tied &= sort_key.isin(_find_tied_boundaries(boundaries))
        return df.select(
            *columns, when(self.is_hot, slice_id).otherwise(0).alias(SLICE)
        )


def _find_tied_boundaries(boundaries: Sequence[int]) -> list[int]:
    return [
        value
        for value in find_hot_values(boundaries)
        if abs(value) < _DOUBLE_PRECISION_LIMIT
    ]


def position(df: DataFrame, column: str) -> Column:
    """Convert an integer or timestamp column to a 64-bit integer, preserving sort order."""
    data_type = dict(df.dtypes)[column]
    if data_type == "timestamp":
        return unix_micros(column)
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return col(column).cast("long")
    raise TypeError(
        f"Order column {column} must be an integer or a timestamp, not {data_type}."
    )
