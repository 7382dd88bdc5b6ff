"""Parsing of change data capture (CDC) events published to a log in a JSON envelope."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json, isnotnull, timestamp_millis


def from_change_events(
    records: DataFrame, schema: str, key: str, position: str
) -> DataFrame:
    """Parse log records into the CDC table schema, for use in ``Run.inputs``.

    Each event is ``{"op", "before", "after", "ts_ms", "source"}``. Tombstones that follow deletes
    are skipped. A malformed event fails the job, since dropping it would corrupt the replica.

    Args:
        schema: DDL schema of the source table, including ``key``.
        position: The integer field of ``source`` that defines commit order, such as ``lsn``.
    """
    row = f"struct<{schema}>"
    envelope = f"op string, before {row}, after {row}, ts_ms bigint, source struct<{position} long>"
    event = from_json("rec_value", envelope, {"mode": "FAILFAST"}).alias("event")
    events = records.where(isnotnull("rec_value")).select(event).select("event.*")
    return events.select(
        col("source")[position].alias("change_no"),
        timestamp_millis("ts_ms").alias("changed_at"),
        "op",
        coalesce(col("after")[key], col("before")[key]).alias(key),
        col("before").dropFields(key).alias("before_row"),
        col("after").dropFields(key).alias("after_row"),
    )
