"""Count-based windows, which span a fixed number of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, desc, explode, lit, pmod

from rillwork.frames import aggregate, union_by_name
from rillwork.operators import running as fold
from rillwork.operators.ranking import RANK, top_n
from rillwork.operators.running import with_running_aggregates

ROW_NO = "row_no"


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    previous: DataFrame | None = None,
) -> DataFrame:
    """Add ``row_no`` per key, starting at 1 or continuing from the row numbers in ``previous``."""
    seeds = (
        None if previous is None else aggregate(previous, keys, {ROW_NO: F.max(ROW_NO)})
    )
    return with_running_aggregates(
        df, keys, order_cols, {ROW_NO: fold.count()}, seeds=seeds
    )


def aggregate_count_windows(
    numbered: DataFrame,
    keys: Sequence[str],
    size: int,
    slide: int,
    figures: Mapping[str, Column],
    previous: DataFrame | None = None,
) -> DataFrame:
    """Aggregate up to the last ``size`` rows of each key, once every ``slide`` rows.

    ``row_no`` in the result identifies the window's last row. Rows from ``previous`` are included
    in the aggregates, but only windows that end on a new row are emitted.
    """
    if size < 1 or slide < 1:
        raise ValueError("The size and the slide must be at least 1.")
    combined = union_by_name(numbered.withColumn("_is_new", lit(True)), previous)
    row_no = col(ROW_NO)
    first_end = row_no + pmod(-row_no, lit(slide))
    ends = array(*(first_end + offset for offset in range(0, size, slide)))
    windowed = combined.withColumn("_end", explode(ends)).where(
        col("_end") - row_no < size
    )
    is_complete = bool_or(col("_is_new") & (row_no == col("_end")))
    windows = aggregate(
        windowed, [*keys, "_end"], {"_complete": is_complete, **figures}
    )
    return windows.where("_complete").select(*keys, col("_end").alias(ROW_NO), *figures)


def get_trailing_rows(numbered: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the trailing rows of each key that later windows of this size may still need."""
    return top_n(numbered, keys, [desc(ROW_NO)], max(size - 1, 1)).drop(RANK)
