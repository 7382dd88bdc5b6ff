"""Stateful streaming jobs keyed by user or session."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, isnull, lit, size

from rillwork.frames import filter_not_null, union_by_name
from rillwork.operators import running as fold
from rillwork.operators.expiry import with_unexpired_values
from rillwork.operators.upserts import DELETED
from rillwork.sources.tables import APP_EVENTS
from rillwork.streaming.groups import maintain_latest_by_key
from rillwork.streaming.job import Job, Run
from rillwork.streaming.ordered import (
    maintain_running_aggregates,
    process_with_ttl_state,
)
from rillwork.streaming.progress import BatchProgress


def user_running_duration(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """For each action, emit the user's running action count, total duration and mean duration."""
    job = Job(spark, source, run)
    events = job.stream(APP_EVENTS).select("seq", "guid", "duration_ms")
    actions = filter_not_null(events, "guid", "duration_ms")
    aggs = {"action_count": fold.count(), "total_ms": fold.total(col("duration_ms"))}

    def with_mean(df: DataFrame) -> DataFrame:
        mean = col("total_ms") / col("action_count")
        return df.select("seq", "guid", *aggs, mean.alias("avg_ms"))

    return job.result(
        maintain_running_aggregates(
            job, "durations", actions, ["guid"], ["seq"], aggs, with_mean
        )
    )


def session_event_history(
    spark: SparkSession, source: str, run: Run | None = None, *, key: str = "session_id"
) -> DataFrame:
    """For each event, emit the concatenated names of all events in its session so far.

    ``key`` can be any event column, such as a shard number. History is never truncated, so output
    size is quadratic in the events per key; ``session_recent_events`` is the bounded alternative.
    """
    job = Job(spark, source, run)
    events = filter_not_null(job.stream(APP_EVENTS), key, "event_name")
    items = events.select("seq", key, col("event_name").alias("item"))
    aggs = {"history": fold.concat_fold(col("item")), "item_count": fold.count()}
    histories = maintain_running_aggregates(
        job, "histories", items, [key], ["seq"], aggs, lambda df: df.drop("item")
    )
    return job.result(histories)


def session_recent_events(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    ttl: timedelta = timedelta(seconds=4),
) -> DataFrame:
    """For each event, emit its session's recent events, which expire individually after ``ttl``."""
    job = Job(spark, source, run)
    events = filter_not_null(job.stream(APP_EVENTS), "session_id", "event_name")

    def collect_recent_events(
        batch: DataFrame, previous_state: DataFrame | None, _: BatchProgress
    ) -> DataFrame:
        combined = union_by_name(batch.withColumn("is_new", lit(True)), previous_state)
        with_recent = with_unexpired_values(
            combined, ["session_id"], "arrived_at", "seq", "event_name", ttl, "live"
        )
        return with_recent.where("is_new").select(
            "seq",
            "session_id",
            array_join("live", "").alias("recent"),
            size("live").cast("long").alias("item_count"),
        )

    input_df = events.select("seq", "arrived_at", "session_id", "event_name")
    return job.result(
        process_with_ttl_state(
            job, "recent_events", input_df, "arrived_at", ttl, collect_recent_events
        )
    )


def user_latest_properties(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Upsert each user's attributes from event properties; a null value deletes the attribute."""
    job = Job(spark, source, run)
    entries = filter_not_null(job.stream(APP_EVENTS), "guid").select(
        "guid",
        explode("properties").alias("attr_name", "attr_value"),
        col("seq").alias("set_seq"),
    )
    changes = entries.withColumn(DELETED, isnull("attr_value"))
    return job.result(
        maintain_latest_by_key(
            job, "attributes", changes, ["guid", "attr_name"], ["set_seq"]
        )
    )
