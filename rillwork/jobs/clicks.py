"""Jobs that process the click log, a partitioned log of JSON app events."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_trunc, lit, when

from rillwork.frames import any_null, union_by_name, sum_by
from rillwork.functions import json
from rillwork.functions.times import from_epoch_ms, has_valid_window_bounds
from rillwork.jobs.events import (
    UNWINDOWED,
    filter_by_event_name,
    filter_timestamped_events,
)
from rillwork.operators.lateness import compute_combined_watermark
from rillwork.operators.windows import WINDOW_BOUND_COLUMNS, assign_windows
from rillwork.sinks.tables import AppendTable
from rillwork.sources import logs
from rillwork.sources.logs import POSITION_COLUMNS, Offsets, StartingOffsets
from rillwork.sources.tables import CLICK_LOG
from rillwork.streaming.distinct import (
    foreach_deduplicated_batch,
    maintain_distinct_counts,
)
from rillwork.streaming.groups import merge_groups
from rillwork.streaming.job import Job, Run
from rillwork.streaming.outputs import SplitOutputs
from rillwork.streaming.windows import merge_windows

CLICK_FIELDS = {
    "guid": json.integer("guid"),
    "session_id": json.text("sessionId"),
    "event_name": json.text("eventId"),
    "event_ts": json.integer("eventTs"),
    "page_id": json.source_text("properties.pageId", "rec_value"),
}


def decode_clicks(records: DataFrame) -> DataFrame:
    """Parse the event fields and add a ``status``: ``ok``, ``incomplete`` or ``malformed``."""
    checks = {
        "is_object": json.is_valid_document(),
        "has_properties": json.is_object("properties"),
    }
    decoded = json.decode(records, "rec_value", {**CLICK_FIELDS, **checks})
    has_missing_field = any_null("guid", "session_id", "event_name", "event_ts")
    status = (
        when(~col("is_object"), "malformed")
        .when(has_missing_field | ~col("has_properties"), "incomplete")
        .otherwise("ok")
    )
    return decoded.withColumn("status", status).drop(*checks)


def click_log_ingest(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    start: StartingOffsets = "earliest",
    strict: bool = False,
) -> DataFrame:
    """Ingest the log into the typed table ``click_events``, and return every record with its status.

    Malformed records go to ``rejected_records`` with their raw value; if ``strict``, so do
    incomplete ones. ``start`` is ``earliest``, ``latest`` or an offset per partition.
    """
    job = Job(spark, source, run)
    outputs = _declare_ingest_tables(job, start, strict)
    job.finish()
    return union_by_name(*(table.read() for table in outputs)).select(
        *POSITION_COLUMNS, "status", *CLICK_FIELDS
    )


def clickstream_dashboard(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    close_after: timedelta | None = None,
) -> DataFrame:
    """Maintain three metrics: distinct visitors, views per page, and cart adds per window.

    Records that aren't JSON objects go to ``rejected_records``, and cart adds whose window bounds
    are outside the timestamp range go to ``unwindowed``. Streaming runs can pass a watermark delay
    as ``close_after``, typically two seconds, to finalize the cart windows.
    """
    job = Job(spark, source, run)
    events, _ = _declare_ingest_tables(job, "earliest", strict=False)
    user_fields = {"guid": CLICK_FIELDS["guid"], "is_object": json.is_valid_document()}
    users = json.decode(job.stream(CLICK_LOG), "rec_value", user_fields).where(
        "is_object"
    )
    page_window_keys = ["page_id", *WINDOW_BOUND_COLUMNS]

    def to_unit_counts(df: DataFrame, event_name: str) -> DataFrame:
        return filter_by_event_name(df, event_name).withColumn("total", lit(1))

    def write_unwindowed(batch: DataFrame, batch_id: int) -> None:
        cart_adds = filter_by_event_name(batch, "addcart").select(
            *POSITION_COLUMNS, "event_ts"
        )
        unwindowed.write(
            cart_adds.where(~has_valid_window_bounds("event_ts", size, slide)), batch_id
        )

    unwindowed = job.append_table(UNWINDOWED)
    events.follow(write_unwindowed)
    metric_tables = {
        "visitors": maintain_distinct_counts(
            job, "visitors", users, [], of="guid", count="total"
        ),
        "page_views": merge_groups(
            job,
            "page_views",
            events,
            ["page_id"],
            merge=sum_by(["page_id"], "total"),
            summarize=lambda batch: to_unit_counts(batch, "pageload"),
        ),
        "cart_adds": merge_windows(
            job,
            "cart_adds",
            events,
            page_window_keys,
            merge=sum_by(page_window_keys, "total"),
            summarize=lambda batch: assign_windows(
                filter_timestamped_events(to_unit_counts(batch, "addcart")),
                "event_at",
                size,
                slide,
            ),
            time=from_epoch_ms("event_ts"),
            close_after=close_after,
        ),
    }
    job.finish()
    metric_dfs = [
        table.read().withColumn("metric", lit(name))
        for name, table in metric_tables.items()
    ]
    return union_by_name(*metric_dfs).select(
        "metric", "page_id", "window_start", "total"
    )


def click_log_backfill(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    start: datetime | Offsets = datetime(2025, 5, 12, 12, tzinfo=timezone.utc),
    stop: datetime | Offsets = datetime(2025, 5, 13, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Replay every partition from ``start`` (inclusive) to ``stop`` (exclusive).

    Each bound is an offset per partition, or a timestamp that resolves to the first offset at or
    after it. Filtering is by offset only, so a record within the offset range is returned even if
    its timestamp is wrong.
    """
    job = Job(spark, source, run)
    records = job.read(CLICK_LOG).select(
        *POSITION_COLUMNS, "rec_ts", "rec_key", "rec_value"
    )
    start, stop = (
        logs.offsets_for_time(records, bound) if isinstance(bound, datetime) else bound
        for bound in (start, stop)
    )
    return job.report(
        "records",
        logs.deduplicate_records(logs.filter_offset_range(records, start, stop)),
    )


def click_record_decode(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Decode each record's key, value and headers into columns. A malformed part doesn't affect the others."""
    job = Job(spark, source, run)
    key_fields = {name: json.integer(name, "int") for name in ("k1", "k2")}
    value_fields = {name: CLICK_FIELDS[name] for name in ("guid", "event_name")}
    headers = [logs.get_header(name).alias(name) for name in ("h1", "h2")]
    decoded = json.decode(
        json.decode(job.read(CLICK_LOG), "rec_key", key_fields),
        "rec_value",
        value_fields,
    )
    records = decoded.select(
        *POSITION_COLUMNS, "rec_ts", *key_fields, *value_fields, *headers
    )
    return job.report("records", logs.deduplicate_records(records))


def slowest_input_watermark(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Report the log's combined watermark and slowest partition for each minute."""
    job = Job(spark, source, run)
    records = json.decode(
        job.read(CLICK_LOG), "rec_value", {"event_ts": CLICK_FIELDS["event_ts"]}
    )
    by_minute = records.withColumn("minute_start", date_trunc("minute", "rec_ts"))
    watermarks = compute_combined_watermark(
        by_minute, "partition_no", "minute_start", "event_ts"
    )
    return job.report(
        "watermarks", watermarks.withColumnRenamed("slowest", "slowest_partition")
    )


def _declare_ingest_tables(
    job: Job, start: StartingOffsets, strict: bool
) -> list[AppendTable]:
    """Declare the output tables for accepted and rejected records."""
    records = job.stream(CLICK_LOG).select(*POSITION_COLUMNS, "rec_value")
    if start != "earliest":
        records = logs.filter_from_offsets(
            records, _get_initial_end_offsets(job) if start == "latest" else start
        )
    is_accepted = col("status").isin(["ok"] if strict else ["ok", "incomplete"])
    output_transforms = {
        "click_events": lambda df: df.where(is_accepted).drop("rec_value"),
        "rejected_records": lambda df: df.where(~is_accepted),
    }
    outputs = SplitOutputs(job, output_transforms)
    # Keep the raw value only for rejected records, to reduce shuffle size.
    decoded = decode_clicks(records).withColumn(
        "rec_value", when(~is_accepted, col("rec_value"))
    )
    foreach_deduplicated_batch(job, "ingest", decoded, outputs.write)
    return list(outputs.tables.values())


def _get_initial_end_offsets(job: Job) -> Offsets:
    """Return the log's end offsets as of the first run. They are persisted so a restart skips no records."""
    offset_log = job.state_log("start_offsets")
    if not offset_log.batch_ids():
        offset_log.write(logs.end_offsets(CLICK_LOG.read(job.spark, job.source)), 0)
    return dict(offset_log.read().collect())
