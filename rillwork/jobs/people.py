"""Jobs on the person log: JSON records keyed by person, where ``name`` is a string or an object."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, size, try_multiply

from rillwork.frames import aggregate, filter_not_null
from rillwork.functions import json
from rillwork.operators.upserts import DELETED
from rillwork.sources.logs import POSITION_COLUMNS, deduplicate_records
from rillwork.sources.tables import PERSON_LOG
from rillwork.storage import Folder
from rillwork.streaming.distinct import (
    foreach_deduplicated_batch,
    maintain_distinct_counts,
)
from rillwork.streaming.groups import maintain_latest_by_key, merge_into
from rillwork.streaming.job import Job, Run

PERSON_FIELDS = {
    "id": json.integer("id"),
    "name": f"IF({json.is_object('name')}, {json.text('name.formal')}, {json.text('name')})",
    "nick": f"IF({json.is_object('name')}, {json.text('name.nick')}, {json.text('nick')})",
    "age": json.integer("age", "int"),
    "gender": json.text("gender"),
}

_log = logging.getLogger(__name__)


def decode_people(records: DataFrame) -> DataFrame:
    """Add the parsed person fields and ``is_form``, which is true if the value is a JSON object."""
    return json.decode(
        records, "rec_value", {**PERSON_FIELDS, "is_form": json.is_valid_document()}
    )


def nickname_user_counts(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Count the distinct people per nickname, and publish changed counts to a JSON upsert log.

    The count is exact, so the state holds every (nickname, id) pair.
    """
    job = Job(spark, source, run)
    nicknames = filter_not_null(decode_people(job.stream(PERSON_LOG)), "nick").select(
        "nick", "id"
    )
    counts = maintain_distinct_counts(
        job, "counts", nicknames, ["nick"], of="id", count="user_cnt"
    )
    upsert_log = job.upsert_log(
        "nickname_counts", ["nick"], "nick string, user_cnt bigint", "json"
    )
    counts.follow(upsert_log.write)
    return job.result(upsert_log)


def gender_age_stats(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Maintain the average and maximum age per gender, using the ``person_forms`` temp view."""
    job = Job(spark, source, run)
    valid_records = decode_people(job.stream(PERSON_LOG)).where("is_form")
    valid_records.select(*POSITION_COLUMNS, *PERSON_FIELDS).createOrReplaceTempView(
        "person_forms"
    )
    increments = spark.sql("""
        SELECT partition_no, offset_no, gender, 1 AS record_count,
            int(age IS NOT NULL) AS age_count, age AS age_total, age AS max_age
        FROM person_forms
        """)
    stats_table = job.keyed_table("age_stats", ["gender"])
    aggregations = {
        "record_count": F.sum("record_count"),
        "avg_age": F.expr("sum(age_total) / nullifzero(sum(age_count))"),
        "whole_avg_age": F.expr("int(sum(age_total) div nullifzero(sum(age_count)))"),
        "max_age": F.max("max_age"),
        "age_count": F.sum("age_count"),
        "age_total": F.sum("age_total"),
    }

    def update_stats(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(
            stats_table,
            batch_df,
            lambda df: aggregate(df, ["gender"], aggregations),
            batch_id,
        )

    foreach_deduplicated_batch(job, "age_stats", increments, update_stats)
    return job.result(stats_table).drop("age_count", "age_total")


def person_upsert_snapshot(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Upsert the latest record per key. Null values are tombstones; malformed ones are ignored."""
    job = Job(spark, source, run)
    records = decode_people(filter_not_null(job.stream(PERSON_LOG), "rec_key"))
    is_tombstone = isnull("rec_value")
    changes = records.where(col("is_form") | is_tombstone).select(
        "rec_key",
        *POSITION_COLUMNS,
        "name",
        "nick",
        "age",
        "gender",
        is_tombstone.alias(DELETED),
    )
    people = maintain_latest_by_key(
        job, "people", changes, ["rec_key"], ["offset_no", "partition_no"]
    )
    return job.result(people).drop("partition_no")


def nested_name_fields(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Parse nested ``name`` objects both as typed fields and as a map of strings.

    The map preserves what typed parsing drops: non-numeric heights and unknown fields.
    """
    job = Job(spark, source, run)
    fields = {
        "id": PERSON_FIELDS["id"],
        "formal": json.text("name.formal"),
        "nick": json.text("name.nick"),
        "height": json.integer("name.height", "int"),
        "height_text": json.source_text("name.height", "rec_value"),
        "entries": json.value("name", "map<string, string>"),
    }
    nested_names = filter_not_null(
        json.decode(job.read(PERSON_LOG), "rec_value", fields), "entries"
    ).select(
        *POSITION_COLUMNS,
        "id",
        try_multiply("id", lit(10)).alias("big_id"),
        "formal",
        "nick",
        "height",
        "height_text",
        size("entries").alias("entry_count"),
    )
    return job.report("names", deduplicate_records(nested_names))


def person_catalog_table(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Register the person log in the catalog so that SQL users can query it by name.

    Creates ``person_records`` (the raw log), ``persons`` (decoded, with computed and metadata
    columns derived at read time) and the view ``person_ages``. No data is copied.
    The default database name is derived from a hash of the log's location.
    """
    job = Job(spark, source, run)
    location = Folder(spark, PERSON_LOG.path(job.source)).uri
    database = (
        database or f"people_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    )
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in PERSON_FIELDS.items())

    database_uri = (job.output / "database").uri
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{home}}", home=database_uri
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.person_records ({PERSON_LOG.schema}) "
        "USING parquet LOCATION {location}",
        location=location,
    )
    spark.sql(
        f"ALTER TABLE {database}.person_records SET LOCATION {{location}}",
        location=location,
    )
    spark.sql(f"""
        CREATE OR REPLACE VIEW {database}.persons AS
        SELECT *, id AS guid, bigint(age) + 10 AS big_age
        FROM (
            SELECT DISTINCT partition_no, offset_no AS offs, rec_ts AS ts, {select_list}
            FROM {database}.person_records
            LATERAL VIEW {json.parse_object("rec_value")} AS {json.DOCUMENT_COLUMN}
            WHERE {json.is_valid_document()}
        )
        """)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {database}.person_ages AS "
        f"SELECT id, name, age FROM {database}.persons"
    )
    for statement in (f"SHOW TABLES IN {database}", f"DESCRIBE {database}.persons"):
        _log.info("%s: %s", statement, spark.sql(statement).collect())
    return spark.table(f"{database}.persons")
