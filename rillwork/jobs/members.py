"""Member table jobs: exploding list columns, SQL with UDFs, and database export and import."""

import sqlite3
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.user_defined import register_functions
from rillwork.operators.rows import unnest
from rillwork.sinks.database import DatabaseTable
from rillwork.sources.database import scan_db_api, scan_jdbc
from rillwork.sources.tables import MEMBERS
from rillwork.storage import Folder
from rillwork.streaming.job import Job, Run

MEMBER_SCHEMA = "guid bigint, name string, age int, gender string"
MEMBER_COLUMNS = (
    ("guid", "BIGINT"),
    ("name", "TEXT"),
    ("age", "INTEGER"),
    ("gender", "TEXT"),
)


def member_tags(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    keep_untagged: bool = True,
) -> DataFrame:
    """Explode member tags into rows. By default, an untagged member gets one row, numbered 0."""
    job = Job(spark, source, run)
    tags = unnest(job.read(MEMBERS), "tags", "tag_no", "tag", keep_empty=keep_untagged)
    return job.report("tags", tags.select("guid", "tag_no", "name", "tag"))


def member_phone_numbers(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    delimiter: str = ",",
    keep_phoneless: bool = True,
) -> DataFrame:
    """Split each member's delimited phone numbers into rows using a UDTF."""
    job = Job(spark, source, run)
    register_functions(spark)
    phones = spark.sql(
        """
        SELECT guid, piece_no AS phone_no, name, piece AS phone, piece_length AS phone_length
        FROM {members}, LATERAL split_pieces(phone_numbers, {delimiter}, {pad})
        """,
        members=job.read(MEMBERS),
        delimiter=delimiter,
        pad=keep_phoneless,
    )
    return job.report("phones", phones)


def custom_sql_functions(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Compute the member count and average age per gender (case-insensitive) using UDFs.

    Members are pre-aggregated in the JVM, so only one row per raw gender value is sent to Python.
    """
    job = Job(spark, source, run)
    register_functions(spark)
    stats = spark.sql(
        """
        WITH spellings AS (
            SELECT upper_case(gender) AS gender_upper,
                count(*) AS members, sum(age) AS age_total, count(age) AS ages
            FROM {members}
            GROUP BY gender
        ), counted AS (
            SELECT *, sum(members) OVER (PARTITION BY gender_upper) AS member_count FROM spellings
        )
        SELECT gender_upper, member_count, pooled_mean(age_total, ages) AS avg_age
        FROM counted
        GROUP BY gender_upper, member_count
        """,
        members=job.read(MEMBERS),
    )
    return job.report("gender_stats", stats)


def member_database_import(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    connect: Callable[[], Any] | None = None,
    table: str = "members",
    placeholder: str = "?",
    connections: int = 8,
) -> DataFrame:
    """Overwrite a keyed database table with the members, then read it back with a parallel scan.

    With a JDBC ``url``, reads and writes stay in the JVM; create the table with its primary key
    beforehand. Otherwise ``connect`` opens a DB-API connection. The fallback is an SQLite file in
    the output folder. SQLite serializes writes, and the folder must be mounted on every executor.
    """
    job = Job(spark, source, run)
    members = job.read(MEMBERS).select(*dict(MEMBER_COLUMNS))
    if url is not None:
        writer = members.repartition(connections, "guid").write.option("truncate", True)
        writer.jdbc(url, table, "overwrite", dict(properties or {}))
        imported = scan_jdbc(
            spark, url, table, "guid", MEMBER_SCHEMA, connections, properties
        )
    else:
        connect = connect or _make_sqlite_connector(job.output)
        target = DatabaseTable(
            connect, table, MEMBER_COLUMNS, ("guid",), placeholder, connections
        )
        target.replace(members)
        imported = scan_db_api(
            spark, connect, table, "guid", MEMBER_SCHEMA, connections
        )
    return job.report("members", imported)


def _make_sqlite_connector(folder: Folder) -> Callable[[], sqlite3.Connection]:
    if folder.mounted_path is None:
        raise ValueError(
            f"{folder.path} can't hold an SQLite file; pass connect instead."
        )
    Path(folder.mounted_path).mkdir(parents=True, exist_ok=True)
    return partial(
        sqlite3.connect, f"{folder.mounted_path}/members.sqlite", timeout=3600
    )
