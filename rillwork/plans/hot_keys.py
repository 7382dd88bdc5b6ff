"""Skew detection: find hot keys with too many rows for a single task."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, percentile_approx

from rillwork.session import task_count

_QUANTILES_PER_TASK = 8
_MAX_QUANTILES = 16_384
_SAMPLES_PER_QUANTILE = 16

# A key that spans this many quantiles fills about half of an average partition, or more.
_HOT_QUANTILE_SPAN = _QUANTILES_PER_TASK // 2 + 1


def quantiles(rows: DataFrame, columns: Sequence[Column]) -> list[list[int]]:
    """Return approximate quantile boundaries for each integer column.

    They are estimated from a sample the size of one partition, which is enlarged if the input
    turns out to be small. They only affect partitioning, never results.
    """
    num_partitions = task_count(rows.sparkSession)
    num_quantiles = min(_QUANTILES_PER_TASK * num_partitions, _MAX_QUANTILES)
    probabilities = expr(
        f"array({', '.join(f'{n / num_quantiles}D' for n in range(1, num_quantiles))})"
    )
    quantile_exprs = [
        percentile_approx(column, probabilities, 4 * num_quantiles)
        for column in columns
    ]
    fraction = 1 / num_partitions
    min_samples = num_quantiles * _SAMPLES_PER_QUANTILE
    while True:
        sample_size, *boundaries = (
            rows.sample(fraction, seed=0)
            .agg(F.count("*"), *quantile_exprs)
            .collect()[0]
        )
        if sample_size >= min_samples or fraction == 1:
            return [values or [] for values in boundaries]
        fraction = min(1.0, fraction * 4 * min_samples / max(sample_size, 1))


def find_hot_values(boundaries: Sequence[int]) -> list[int]:
    """Return a column's heavy hitters, given its quantile boundaries."""
    return [
        value
        for value, count in Counter(boundaries).items()
        if count >= _HOT_QUANTILE_SPAN
    ]


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type. A collision only causes a cold key to be treated as hot."""
    return F.hash(*keys) if keys else lit(0)


def is_key_in_hashes(keys: Sequence[str], hashes: Collection[int]) -> Column:
    return key_hash(keys).isin(*hashes) if hashes else lit(False)


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample the input and return the hashes of keys that would dominate a partition."""
    (boundaries,) = quantiles(rows, [key_hash(keys)])
    return find_hot_values(boundaries)
