"""Small DataFrame helpers shared by all layers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, lit
from pyspark.sql.types import StructType

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], figures: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates in ``figures``."""
    return rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in figures.items())
    )


def sum_by(keys: Sequence[str], *columns: str) -> Transform:
    """Return a transform that sums the columns per group, preserving their names."""
    return lambda rows: aggregate(
        rows, keys, {column: F.sum(column) for column in columns}
    )


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union by column name, skipping ``None`` inputs and filling missing columns with null."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, int | None]
) -> DataFrame:
    """Create a single-row DataFrame with one long column per entry in ``values``."""
    columns = [lit(value).cast("long").alias(name) for name, value in values.items()]
    return spark.range(1, numPartitions=1).select(columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, pushes down to the scan."""
    return rows.where(reduce(and_, map(isnotnull, columns))) if columns else rows


def any_null(*columns: str) -> Column:
    return reduce(or_, map(isnull, columns))


def row_hash(rows: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. Skips unhashable map columns."""
    return F.hash(*(name for name, data_type in rows.dtypes if "map<" not in data_type))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters don't re-evaluate it.

    The optimizer inlines an expression into every filter it pushes down, but stops at a generator.
    """
    return explode(array(expr))


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every row for its side effects and discard the output."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
