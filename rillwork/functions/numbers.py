"""Deterministic random numbers and sums that support exact retraction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    isnan,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

_BITS_PER_TIER = 40
_NON_FINITE_TIER = -1


def deterministic_randint(low: int, high: int, seed: int, *key_columns: str) -> Column:
    """Return a uniform integer in ``[low, high)`` determined by the seed and key columns.

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    return (pmod(xxhash64(lit(seed), *key_columns), lit(high - low)) + low).cast("int")


@dataclass(frozen=True)
class ReversibleSum:
    """Splits doubles into decimal components so values can be retracted from a sum exactly.

    Adding 1e30 to a double total and then subtracting it loses the rest of the total to rounding.
    To avoid this, each value is summed only within its magnitude tier, and infinities and NaN are
    counted instead of summed. Only tiers present in the data get a column; typical data needs one.
    """

    tiers: frozenset[int]

    @classmethod
    def fitting(cls, rows: DataFrame, value: Column) -> ReversibleSum:
        """Create an instance by scanning for which of the 27 possible tiers the values use."""
        observed_tiers = rows.agg(collect_set(_magnitude_tier(value))).first()[0]
        return cls(frozenset([0, *observed_tiers]))

    def parts(self, value: Column) -> dict[str, Column]:
        """Return the component columns to sum in place of ``value``. Null is treated as zero."""
        value = coalesce(value, lit(0.0))
        components = {
            f"_tier_{tier}": when(
                _magnitude_tier(value) == tier, value / _tier_scale(tier)
            )
            .otherwise(0.0)
            .cast("decimal(38, 15)")
            for tier in sorted(self.tiers - {_NON_FINITE_TIER})
        }
        if _NON_FINITE_TIER in self.tiers:
            for name, infinity in (
                ("_above_all", float("inf")),
                ("_below_all", float("-inf")),
            ):
                components[name] = (isnan(value) | (value == infinity)).cast("long")
        return components

    def total(self, decimals: int) -> Column:
        """Combine the summed ``parts`` columns, referenced by name, into the rounded total."""
        total = F.round("_tier_0", decimals).cast("double")
        for tier in sorted(self.tiers - {0, _NON_FINITE_TIER}):
            total += col(f"_tier_{tier}").cast("double") * _tier_scale(tier)
        if _NON_FINITE_TIER in self.tiers:
            total += when(col("_above_all") > 0, float("inf")).otherwise(0.0)
            total += when(col("_below_all") > 0, float("-inf")).otherwise(0.0)
        return total


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def _magnitude_tier(value: Column) -> Column:
    magnitude = floor(log2(greatest(F.abs(value), lit(1.0))) / _BITS_PER_TIER)
    return when(~is_finite(value), _NON_FINITE_TIER).otherwise(magnitude)


def _tier_scale(tier: int) -> float:
    return 2.0 ** (_BITS_PER_TIER * tier)
