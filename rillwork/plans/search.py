"""Codegen-friendly binary search over an array column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit


def count_at_or_below(
    df: DataFrame, output_col: str, array_col: str, value: str, max_length: int
) -> DataFrame:
    """Add ``output_col``: the number of elements <= ``value`` in the ascending ``array_col``.

    Each search step is a separate projection, because a loop written with ``aggregate`` would
    be interpreted and would copy the array for every row. The final ``explode`` blocks predicate
    pushdown through the steps, which would double the predicate's size at each one.
    """
    df = df.withColumn("_found", lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        probe = f"get({array_col}, _found + {step - 1})"
        df = df.withColumn(
            "_found", expr(f"_found + IF({probe} <= {value}, {step}, 0)")
        )
    return df.withColumn(output_col, explode(array("_found"))).drop("_found")
