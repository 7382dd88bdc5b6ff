"""Deduplication and distinct counts across micro-batches, backed by Spark's state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from rillwork.frames import aggregate, sum_by
from rillwork.sinks.tables import BatchHandler, KeyedTable
from rillwork.sources.logs import POSITION_COLUMNS
from rillwork.streaming.groups import merge_into
from rillwork.streaming.job import Job


def deduplicate_stream(df: DataFrame, keys: Sequence[str], *min_cols: str) -> DataFrame:
    """Emit each key once, with the minimum of each of ``min_cols`` in its first batch.

    Must run in update mode. ``dropDuplicates`` would shuffle every duplicate of a key to the same
    task, whereas an aggregation combines them map-side. A key is new if its first batch is also
    its latest.
    """
    # On a stream this is the micro-batch timestamp, which stays the same on replay.
    timestamped_df = df.withColumn("_batch", current_timestamp())
    agg_exprs = {
        "_is_new": F.min("_batch") == F.max("_batch"),
        **{c: F.min(c) for c in min_cols},
    }
    return aggregate(timestamped_df, keys, agg_exprs).where("_is_new").drop("_is_new")


def foreach_deduplicated_batch(
    job: Job, name: str, records_df: DataFrame, handler: BatchHandler
) -> None:
    """Apply ``Job.each_batch`` to a partitioned log, dropping redelivered records.

    Every log position is retained in state. ``handler`` must consume all rows of a batch, and
    should do so only once.
    """
    job.each_batch(name, records_df.dropDuplicates(list(POSITION_COLUMNS)), handler)


def maintain_distinct_counts(
    job: Job, name: str, df: DataFrame, keys: Sequence[str], of: str, count: str
) -> KeyedTable:
    """Maintain each group's exact distinct count of column ``of`` as ``count``, ignoring nulls."""
    table = job.keyed_table(name, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = aggregate(batch_df, keys, {count: F.count(of)})
        merge_into(table, increments_df, sum_by(keys, count), batch_id)

    job.each_batch(name, deduplicate_stream(df, [*keys, of]), process_batch, "update")
    return table
