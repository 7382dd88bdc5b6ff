"""User-defined scalar, aggregate and table functions for use in SQL queries."""

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

# This SQL UDF is inlined into the calling query and runs entirely in the JVM.
SPLIT_PIECES_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION split_pieces(
    text STRING,
    delimiter STRING COMMENT 'A regular expression',
    pad BOOLEAN DEFAULT false COMMENT 'Yield one row, numbered 0, where there is no piece'
)
RETURNS TABLE (piece_no INT, piece STRING, piece_length INT)
COMMENT 'The non-empty pieces of a text, numbered from 1'
RETURN
    SELECT IF(col IS NULL, 0, pos + 1), col, char_length(col)
    FROM posexplode(
        CASE
            WHEN array_size(array_remove(split(text, delimiter), '')) > 0
                THEN array_remove(split(text, delimiter), '')
            WHEN pad THEN array(NULL)
        END
    )
"""


def upper_case(text: pd.Series) -> pd.Series:
    """Convert text to uppercase using full, locale-independent Unicode case mapping."""
    return text.str.upper()


def pooled_mean(totals: pd.Series, counts: pd.Series) -> float | None:
    """Compute the mean from partial sums and counts, or null if there are no values.

    Spark passes all rows of a group to a Python aggregate at once. Accepting partial sums lets a
    query pre-aggregate in the JVM. Pass individual values as partial sums with a count of 1.
    """
    count = counts[totals.notna()].sum()
    return totals.sum() / count if count else None


def register_functions(spark: SparkSession) -> None:
    """Register ``upper_case``, ``pooled_mean`` and ``split_pieces`` in this session."""
    spark.udf.register("upper_case", pandas_udf(upper_case, "string"))
    spark.udf.register("pooled_mean", pandas_udf(pooled_mean, "double"))
    spark.sql(SPLIT_PIECES_DDL)
