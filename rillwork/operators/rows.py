"""Operators that explode rows or route them to output channels."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
)

from rillwork.frames import row_hash, union_by_name
from rillwork.session import task_count

_NUMBERS_PER_CHUNK = 65_536

RoutingStrategy = Literal["key", "random", "none"]


def unnest(
    df: DataFrame,
    array_col: Column | str,
    pos_col: str,
    element_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    With ``keep_empty``, a null or empty array produces one row with position 0 and a null element.
    """
    explode = posexplode_outer if keep_empty else posexplode
    exploded = df.select("*", explode(array_col).alias(pos_col, element_col))
    return exploded.withColumn(pos_col, coalesce(col(pos_col) + 1, lit(0)))


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Emit one row per integer from ``first`` through ``last``. Empty ranges produce no rows.

    Long ranges are split into chunks and repartitioned across all tasks, so one row can't cause a
    straggler or exhaust memory. The input is read twice, once each for short and long ranges.
    """
    ranges = df.withColumns({"_first": first.cast("long"), "_last": last.cast("long")})
    length = col("_last") - col("_first") + 1
    chunk_starts = F.explode(sequence("_first", "_last", lit(_NUMBERS_PER_CHUNK)))
    chunks = (
        ranges.where(length > _NUMBERS_PER_CHUNK)
        .withColumn("_first", chunk_starts)
        .withColumn("_last", least("_last", col("_first") + (_NUMBERS_PER_CHUNK - 1)))
        .repartition(task_count(df.sparkSession))
    )
    short_ranges = union_by_name(
        ranges.where(length.between(1, _NUMBERS_PER_CHUNK)), chunks
    )
    return short_ranges.withColumn(
        output_col, F.explode(sequence("_first", "_last"))
    ).drop("_first", "_last")


def route(
    df: DataFrame, key: str, num_channels: int, strategy: RoutingStrategy = "key"
) -> DataFrame:
    """Add a ``channel`` column that assigns each row to an output channel.

    The ``key`` strategy sends equal keys to the same channel, ``random`` distributes rows evenly,
    and ``none`` assigns all rows to channel 0 without a shuffle. Channels too large for one task
    are split across several, so a hot key does not become a bottleneck.
    """
    if strategy == "none":
        return df.withColumn("channel", lit(0))
    channel = pmod(
        {"key": F.hash(key), "random": row_hash(df)}[strategy], lit(num_channels)
    )
    return df.withColumn("channel", channel).hint("rebalance", "channel")
