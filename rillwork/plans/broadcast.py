"""The size check that must pass before the library broadcasts a DataFrame."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def count_if_broadcastable(df: DataFrame) -> int | None:
    """Return the row count if the estimated size is within the broadcast threshold, else None."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return None
    # Estimate 8 bytes per value, plus the length of string, binary and nested values.
    row_bytes = lit(8 * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type.startswith(
            ("string", "binary", "array", "map", "struct", "variant")
        ):
            row_bytes += coalesce(octet_length(col(name).cast("string")), lit(0))
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return row_count if (total_bytes or 0) <= threshold else None
