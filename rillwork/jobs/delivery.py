"""Jobs that write app events to archives, exports, logs and key-value stores."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    isnull,
    lit,
    map_keys,
    pmod,
    to_json,
    when,
)

from rillwork.frames import any_null, filter_not_null, union_by_name
from rillwork.functions import json
from rillwork.functions.text import build_composite_key
from rillwork.functions.times import hour_bucket
from rillwork.jobs.events import EVENT_FIELDS, event_json, filter_by_event_name
from rillwork.session import run_concurrently
from rillwork.sinks.files import (
    export_csv,
    export_text,
    pack_lines_into_blocks,
    read_csv,
)
from rillwork.sources.event_replay import FORMAT, register_event_replay
from rillwork.sources.tables import APP_EVENTS
from rillwork.storage import Folder
from rillwork.streaming.groups import maintain_latest_by_key
from rillwork.streaming.job import Job, Run
from rillwork.streaming.outputs import SplitOutputs

_BASE_COLUMNS = ["guid", "session_id", "event_name", "event_ts"]
_HOURLY_PARTITION_OPTIONS = {"partition_by": ["bucket"], "gather": True}


def event_archive_parquet(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Archive events as Parquet partitioned by arrival hour, and return a summary row per event.

    All event fields are required. Events with a null field are written to ``incomplete_events``.
    """
    job = Job(spark, source, run)
    events = job.stream(APP_EVENTS)
    required_cols = list(EVENT_FIELDS.values())
    job.archive("incomplete_events", events.where(any_null(*required_cols)))
    bucket = hour_bucket("arrived_at").alias("bucket")
    # These defaults are never written. Coalescing with them makes the Parquet columns non-nullable.
    defaults = {"bigint": lit(0), "string": lit(""), "map<string,string>": create_map()}
    dtypes = events.select(required_cols).dtypes
    fields = [
        coalesce(name, defaults[data_type]).alias(name) for name, data_type in dtypes
    ]
    valid_events = filter_not_null(events, *required_cols).select(
        "seq", *fields, bucket
    )
    archived = job.result(
        job.archive("events", valid_events, **_HOURLY_PARTITION_OPTIONS)
    )
    return archived.select("seq", "bucket", *_BASE_COLUMNS, _property_count())


def event_archive_json_lines(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    file_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Archive events as JSON Lines partitioned by arrival hour, and read them back.

    Files roll over at the run's interval and before they exceed ``file_bytes``.
    """
    job = Job(spark, source, run)
    events = job.stream(APP_EVENTS)
    fields = {"seq": "seq", **EVENT_FIELDS}
    lines = events.select(
        hour_bucket("arrived_at").alias("bucket"), json.encode(fields)
    )
    blocks, blocks_per_file = pack_lines_into_blocks(lines, file_bytes)
    archive = job.archive(
        "events",
        blocks,
        file_format="text",
        rows_per_file=blocks_per_file,
        **_HOURLY_PARTITION_OPTIONS,
    )
    schema = (
        events.select(*fields.values()).toDF(*fields).schema.add("bucket", "string")
    )
    json_archive = replace(archive, file_format="json", schema=schema)
    archived = job.result(json_archive).withColumnsRenamed(EVENT_FIELDS)
    return archived.select(
        "seq", "bucket", *_BASE_COLUMNS, col("properties")["note"].alias("note")
    )


def event_export_csv(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Export all events as CSV and as text lines, overwriting any previous export.

    Returns the exported CSV as a DataFrame. Nulls and empty strings remain distinct.
    """
    job = Job(spark, source, run)
    events = job.read(APP_EVENTS)
    records = events.select(
        "seq", *_BASE_COLUMNS, to_json("properties").alias("properties")
    )
    lines = events.select(json.encode({"seq": "seq", **EVENT_FIELDS}))
    export_tasks = [
        lambda: export_csv(records, job.output / "csv"),
        lambda: export_text(lines, job.output / "text"),
    ]
    run_concurrently(spark, export_tasks)
    note = from_json("properties", "map<string, string>")["note"]
    return read_csv(job.output / "csv", records.schema).select(
        "seq", *_BASE_COLUMNS, note.alias("note")
    )


def event_publish_log(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    topic: str = "event-log",
) -> DataFrame:
    """Publish each event as a JSON record, and return the records with their decoded fields.

    Records are appended to ``records``. Mirror that output to a ``KafkaTopic`` to publish to Kafka.
    """
    job = Job(spark, source, run)
    log_table = job.append_table("records")
    records = job.stream(APP_EVENTS).select(
        "seq", lit(topic).alias("topic"), event_json().alias("rec_value")
    )
    job.each_batch("records", records, log_table.write)
    schema = "guid bigint, sessionId string, eventId string, timeStamp bigint"
    decoded = job.result(log_table).withColumn("event", from_json("rec_value", schema))
    return decoded.select(*records.columns, "event.*").withColumnsRenamed(EVENT_FIELDS)


def hash_partitioner(key: Column, partitions: int) -> Column:
    """Return a deterministic partition number from the hash of the key."""
    return pmod(F.hash(key), lit(partitions))


def event_route_by_parity(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    odd_topic: str = "abcx",
    even_topic: str = "abcy",
    partitions: int = 3,
    partitioner: Callable[[Column, int], Column] = hash_partitioner,
) -> DataFrame:
    """Route events to one of two topics based on whether the user ID is odd or even.

    The output is partitioned by topic and partition number. ``partitioner`` maps keys to partitions.
    """
    job = Job(spark, source, run)
    key = concat(lit("user_id:"), col("guid").cast("string"))
    records = filter_not_null(job.stream(APP_EVENTS), "guid").select(
        "seq",
        when(col("guid") % 2 == 0, even_topic).otherwise(odd_topic).alias("topic"),
        partitioner(key, partitions).cast("int").alias("partition_no"),
        key.alias("rec_key"),
        col("event_name").alias("rec_value"),
    )
    log_table = job.append_table("records", partition_by=["topic", "partition_no"])
    job.each_batch("records", records, log_table.write)
    return job.result(log_table).select(records.columns)


def latest_event_upsert(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Upsert each user's latest event, by arrival order, into ``latest_events``.

    Batch writes are atomic and retried up to twice. Events with a null user ID are written to
    ``keyless_events``. Mirror ``latest_events`` to a ``DatabaseTable`` to keep a database in sync.
    """
    job = Job(spark, source, run)
    events = job.stream(APP_EVENTS)
    job.archive("keyless_events", events.where(isnull("guid")))
    columns = ["guid", "seq", "session_id", "event_name", "event_ts"]

    def serialize_properties(latest_events: DataFrame) -> DataFrame:
        return latest_events.select(*columns, to_json("properties").alias("event_info"))

    keyed_events = filter_not_null(events, "guid").select(*columns, "properties")
    return job.result(
        maintain_latest_by_key(
            job, "latest_events", keyed_events, ["guid"], ["seq"], serialize_properties
        )
    )


def event_key_value_cache(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    hash_name: str | Column = "event-logs",
    ttl_seconds: int | Column | None = None,
) -> DataFrame:
    """Cache the latest event per key, storing its JSON as the value and its name in a hash.

    The hash name and TTL can be literals or expressions over the event columns. Mirror
    ``cache`` to a ``KeyValueStore`` to populate an external store.
    """
    job = Job(spark, source, run)
    events = job.stream(APP_EVENTS).select(
        build_composite_key("-", "guid", "session_id", "event_ts").alias("cache_key"),
        "seq",
        *EVENT_FIELDS.values(),
        lit(hash_name).alias("hash_name"),
        lit(ttl_seconds).cast("long").alias("ttl_seconds"),
    )

    def to_cache_entries(latest_events: DataFrame) -> DataFrame:
        json_value = event_json().alias("json_value")
        hash_value = col("event_name").alias("hash_value")
        return latest_events.select(
            "cache_key", "seq", json_value, "hash_name", hash_value, "ttl_seconds"
        )

    cache_table = maintain_latest_by_key(
        job, "cache", events, ["cache_key"], ["seq"], to_cache_entries
    )
    return job.result(cache_table).drop("ttl_seconds")


def event_side_outputs(
    spark: SparkSession, source: str, run: Run | None = None, *, exclusive: bool = False
) -> DataFrame:
    """Write all events to ``main``, copying ``appLaunch`` to ``launch`` and ``putBack`` to ``back``.

    ``back`` stores JSON payloads. With ``exclusive``, ``main`` omits events sent to a side output.
    """
    job = Job(spark, source, run)
    events = job.stream(APP_EVENTS).select("seq", *EVENT_FIELDS.values())
    common_cols = ["seq", "guid", "event_name", "event_ts"]
    launch_event, back_event = "appLaunch", "putBack"
    has_side_output = col("event_name").isin(launch_event, back_event).eqNullSafe(True)
    transforms = {
        "main": lambda df: df.where(~has_side_output) if exclusive else df,
        "launch": lambda df: filter_by_event_name(df, launch_event),
        "back": lambda df: filter_by_event_name(df, back_event).select(
            *common_cols, event_json().alias("payload")
        ),
    }
    outputs = SplitOutputs(job, transforms)
    job.each_batch("side_outputs", events, outputs.write)
    job.finish()
    output_dfs = [
        outputs.tables[name].read().withColumn("output_name", lit(name))
        for name in transforms
    ]
    return union_by_name(*output_dfs).select("output_name", *common_cols, "payload")


def custom_source_replay(
    spark: SparkSession, source: str, run: Run | None = None, *, readers: int = 4
) -> DataFrame:
    """Read events through the ``event_replay`` data source, using at least ``readers`` readers."""
    job = Job(spark, source, run)
    register_event_replay(spark)
    read_schema = (
        APP_EVENTS.read(spark, job.source)
        .select("seq", *_BASE_COLUMNS, "properties")
        .schema
    )
    manifests_uri = (job.checkpoint / "manifests").uri
    reader = (
        job.python_source(FORMAT)
        .schema(read_schema)
        .options(readers=readers, manifests=manifests_uri)
    )
    events = reader.load(Folder(spark, APP_EVENTS.path(job.source)).uri)
    return job.result(
        job.archive("events", events.select("seq", *_BASE_COLUMNS, _property_count()))
    )


def _property_count() -> Column:
    return array_size(map_keys("properties")).alias("property_count")
