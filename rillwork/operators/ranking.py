"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

RANK = "rn"


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank: str = RANK,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. Tied rows get distinct ranks.

    Spark applies the limit in each task before the shuffle, so a group of any size shuffles at most
    ``n`` rows per task. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    return ranked.where(col(rank) <= n).withColumn(rank, col(rank).cast("long"))
