"""Skew-tolerant running aggregates.

A plain window function sorts all rows of a key in one task. Here a hot key is range-partitioned
into slices by its order columns. Each slice is reduced to a partial aggregate, the partials are
accumulated, and each slice is seeded with a prefix row that aggregates all preceding slices.
The input rows are shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from rillwork.frames import union_by_name
from rillwork.plans.slices import SLICE, SliceBoundaries, position


@dataclass(frozen=True)
class Fold:
    """An associative aggregate whose partial results can be re-aggregated as inputs.

    Attributes:
        value: The input expression for each row. Nulls are ignored.
        reduce: Builds the grouped aggregate from the value and the row's sort key.
        accumulate: Builds the same aggregate over an ordered window frame.
    """

    value: Column
    reduce: Callable[[Column, Column], Column]
    accumulate: Callable[[Column, WindowSpec], Column]


def _commutative_fold(agg_func: Callable[[Column], Column], value: Column) -> Fold:
    return Fold(
        value, lambda v, _: agg_func(v), lambda v, frame: agg_func(v).over(frame)
    )


def count() -> Fold:
    return total(lit(1))


def total(value: Column) -> Fold:
    return _commutative_fold(F.sum, value)


def max_fold(value: Column) -> Fold:
    """Return a fold for the maximum. Pass a struct to retain extra fields and break ties by them."""
    return _commutative_fold(F.max, value)


def min_fold(value: Column) -> Fold:
    return _commutative_fold(F.min, value)


def last(value: Column) -> Fold:
    """Return a fold for the last non-null value."""
    return Fold(
        value,
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        lambda v, frame: F.last(v, ignorenulls=True).over(frame),
    )


def concat_fold(text: Column) -> Fold:
    """Return a fold that concatenates strings in order, without a separator."""

    def concat_sorted(value: Column, sort_key: Column) -> Column:
        entries = collect_list(struct(sort_key.alias("position"), value.alias("text")))
        return array_join(sort_array(entries)["text"], "")

    return Fold(
        text,
        concat_sorted,
        lambda v, frame: array_join(collect_list(v).over(frame), ""),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    *,
    seeds: DataFrame | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add a per-key running aggregate column for each named fold.

    The input is evaluated more than once, so it must be deterministic.

    Args:
        keys: The grouping columns; empty for a global aggregate. Null is a valid key.
        order_by: Non-null integer or timestamp columns that order the rows within a key.
        seeds: Initial aggregate values, one row per key, as returned by ``final``.
        include_current: Whether the window frame includes the current row.
    """
    slices = SliceBoundaries.plan(df, keys, order_by)
    inputs_df = _with_fold_inputs(df, folds).withColumn("_is_input", lit(True))
    if slices.hot:
        inputs_df = slices.assign(inputs_df)
        partition_cols = [*keys, SLICE]
        prefixes_df = _compute_slice_prefixes(inputs_df, slices, order_by, folds, seeds)
    else:
        partition_cols, prefixes_df = keys, seeds
    # Prefix rows have null order columns, so they sort first.
    frame = _cumulative_frame(
        Window.partitionBy(*partition_cols).orderBy(*order_by), include_current
    )
    result_df = _accumulate(union_by_name(inputs_df, prefixes_df), folds, frame)
    return result_df.where("_is_input").drop("_is_input", SLICE)


def final(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    *,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with the final value of each fold."""
    return _reduce(
        union_by_name(_with_fold_inputs(df, folds), seeds), keys, order_by, folds
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's value within each key, like ``lag``."""
    # Wrap the value in a struct so that nulls are not skipped.
    folds = {output_col: last(struct(value.alias("value")))}
    lagged_df = with_running_aggregates(
        df, keys, order_by, folds, include_current=False
    )
    return lagged_df.withColumn(output_col, col(output_col)["value"])


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the next row's value within each key, like ``lead``."""
    reverse_order = {
        f"_against_{column}": bitwise_not(position(df, column)) for column in order_by
    }
    lead_df = with_lag(
        df.withColumns(reverse_order), keys, list(reverse_order), value, output_col
    )
    return lead_df.drop(*reverse_order)


def _compute_slice_prefixes(
    sliced_df: DataFrame,
    slices: SliceBoundaries,
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    seeds: DataFrame | None,
) -> DataFrame:
    """Compute each slice's prefix: the aggregate of the seed and all preceding slices."""
    partials_df = _reduce(
        sliced_df.where(slices.is_hot), [*slices.keys, SLICE], order_by, folds
    )
    cold_seeds_df = None
    if seeds is not None:
        partials_df = union_by_name(
            partials_df, seeds.where(slices.is_hot).withColumn(SLICE, lit(-1))
        )
        cold_seeds_df = seeds.where(~slices.is_hot).withColumn(SLICE, lit(0))
    preceding_frame = _cumulative_frame(
        Window.partitionBy(*slices.keys).orderBy(SLICE), include_current=False
    )
    return union_by_name(
        _accumulate(partials_df, folds, preceding_frame), cold_seeds_df
    )


def _with_fold_inputs(df: DataFrame, folds: Mapping[str, Fold]) -> DataFrame:
    return df.withColumns({name: fold.value for name, fold in folds.items()})


def _reduce(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
) -> DataFrame:
    sort_key = struct(*order_by)
    agg_exprs = [
        fold.reduce(col(name), sort_key).alias(name) for name, fold in folds.items()
    ]
    return df.groupBy(*group_cols).agg(*agg_exprs)


def _accumulate(
    df: DataFrame, folds: Mapping[str, Fold], frame: WindowSpec
) -> DataFrame:
    window_exprs = {
        name: fold.accumulate(col(name), frame) for name, fold in folds.items()
    }
    return df.withColumns(window_exprs)


def _cumulative_frame(window: WindowSpec, include_current: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
