"""Tests for sinks: idempotent replays, failure handling and round-trip serialization."""

import itertools
import json
import sqlite3
import uuid
from contextlib import closing
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, udf

from rillwork import jobs, read_table
from rillwork.sinks.database import DatabaseTable
from rillwork.sinks.files import export_csv, read_csv
from rillwork.sinks.kafka import KafkaTopic
from rillwork.sinks.key_value import KeyValueStore
from rillwork.sinks.logs import UpsertLog
from rillwork.sinks.tables import AppendTable, KeyedTable
from rillwork.sources.tables import APP_EVENTS, SCORE_CHANGES
from rillwork.storage import Folder
from tests.support import (
    remove_last_commit,
    create_df,
    in_order,
    write_landing_file,
    collect_sorted_rows,
)

SPECIAL_STRINGS = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "#",
    "\t",
    "\0",
    "é",
    r"\N",
    "null",
]
TEXTS = [
    None,
    *sorted({"".join(parts) for parts in itertools.product(SPECIAL_STRINGS, repeat=3)}),
]


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "table")


def changes(spark, *rows: tuple):
    return create_df(spark, rows, "key string, value int, _deleted boolean").coalesce(1)


def create_flaky_df(spark, attempts_dir: Path, failures: int):
    """Return a DataFrame whose last row raises an error on the first `failures` attempts."""

    @udf("bigint", useArrow=False)
    def flaky(row_id: int) -> int:
        if row_id == 2:
            (attempts_dir / uuid.uuid4().hex).touch()
            if len(list(attempts_dir.iterdir())) <= failures:
                raise OSError("disk full")
        return row_id

    attempts_dir.mkdir()
    return spark.range(3, numPartitions=1).select(flaky("id").alias("id"))


def test_failed_write_is_retried_twice(spark, folder, tmp_path):
    table = AppendTable(folder)
    table.write(create_flaky_df(spark, tmp_path / "attempts", failures=2), 0)
    assert collect_sorted_rows(spark.read.parquet(folder.path), "id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_exhausted_retries_leave_no_partial_output(spark, folder, tmp_path):
    table = AppendTable(folder)
    table.write(spark.range(7, 8), 0)
    with pytest.raises(PythonException, match="disk full"):
        table.write(create_flaky_df(spark, tmp_path / "attempts", failures=3), 1)
    assert collect_sorted_rows(read_table(spark, folder.path)) == [(7,)]
    assert folder.glob("*") == ["batch=0"]


@pytest.mark.parametrize("compact_every", [2, 100])
def test_keyed_table_replaces_all_rows_per_key_and_retains_history(
    spark, folder, compact_every
):
    table = KeyedTable(folder, ["key"], compact_every=compact_every)
    batches = [
        [("a", 1, False), ("a", 2, False), (None, 3, False), ("b", 4, False)],
        [("a", 5, False), ("b", None, True)],
        [(None, None, True)],
        [("b", 6, False)],
        [("a", 7, False), ("a", 7, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(changes(spark, *rows), batch_id)
    table.write(changes(spark, ("replayed", 0, False)), 4)

    assert collect_sorted_rows(read_table(spark, folder.path)) == [
        ("a", 7),
        ("a", 7),
        ("b", 6),
    ]
    assert collect_sorted_rows(table.before(2)) == [(None, 3), ("a", 5)]
    assert collect_sorted_rows(table.before(3)) == [("a", 5)]


def test_compacted_tombstone_supersedes_older_version(spark, folder):
    table = KeyedTable(folder, ["key"], version=["value"], compact_every=2)
    for batch_id, row in enumerate([("a", 1, False), ("a", 3, True), ("a", 2, False)]):
        table.write(changes(spark, row), batch_id)
    assert read_table(spark, folder.path).isEmpty()


@pytest.mark.parametrize("encoding", ["csv", "json"])
def test_upsert_log_round_trips_special_strings_as_distinct_keys(
    spark, folder, encoding
):
    schema = "key string, value string"
    rows = list(zip(TEXTS, reversed(TEXTS), strict=True))
    log = UpsertLog(folder, ["key"], schema, encoding)
    log.write(create_df(spark, rows, schema), 0)
    assert collect_sorted_rows(log.read()) == in_order(rows)


def test_csv_export_overwrites_previous_export_and_round_trips_special_strings(
    spark, folder
):
    rows = list(zip(TEXTS, reversed(TEXTS), strict=True))
    df = create_df(spark, rows, "a string, b string")
    export_csv(df.limit(5), folder)
    export_csv(df, folder)
    assert collect_sorted_rows(read_csv(folder, df.schema)) == in_order(rows)


def run_query(connect, statement: str) -> list[tuple]:
    with closing(connect()) as connection, connection:
        return connection.execute(statement).fetchall()


def test_database_write_is_atomic_and_idempotent(spark, tmp_path):
    connect = partial(sqlite3.connect, tmp_path / "test.sqlite", timeout=60)
    columns = (("key", "TEXT"), ("value", "INTEGER"))
    table = DatabaseTable(connect, "pairs", columns, ("key",), connections=2)
    table.write(changes(spark, ("a", 1, False), ("b", 2, False)), 0)

    with pytest.raises(sqlite3.IntegrityError):
        table.write(
            changes(spark, ("a", None, True), ("c", 3, False), ("c", 4, False)), 1
        )
    assert run_query(connect, "SELECT * FROM pairs ORDER BY key") == [
        ("a", 1),
        ("b", 2),
    ]

    table.write(changes(spark, ("a", None, True), ("c", 5, False)), 1)
    table.write(changes(spark, ("replayed", 0, False)), 1)
    assert run_query(connect, "SELECT * FROM pairs ORDER BY key") == [
        ("b", 2),
        ("c", 5),
    ]


def test_leaderboard_database_mirror_stays_in_sync_after_crash(
    spark, source, run, tmp_path
):
    connect = partial(sqlite3.connect, tmp_path / "test.sqlite", timeout=60)
    columns = (("gender", "TEXT"), ("rn", "INTEGER"), ("name", "TEXT"))
    mirror = DatabaseTable(connect, "leaders", columns, ("gender", "rn"), connections=1)
    run = replace(run, mirrors={"leaderboard": mirror})

    def make_change(change_no: int, op: str, name: str, score: int) -> dict:
        row = {"name": name, "gender": "f", "score": score}
        return {"change_no": change_no, "op": op, "score_id": score, "after_row": row}

    write_landing_file(
        source,
        SCORE_CHANGES,
        [make_change(1, "r", "A", 90), make_change(2, "r", "B", 80)],
    )
    jobs.score_leaderboard_sync(spark, source, run)
    assert run_query(connect, "SELECT rn, name FROM leaders ORDER BY rn") == [
        (1, "A"),
        (2, "B"),
    ]

    remove_last_commit(run.checkpoint)
    write_landing_file(source, SCORE_CHANGES, [make_change(3, "d", "A", 90)])
    jobs.score_leaderboard_sync(spark, source, run)
    assert run_query(connect, "SELECT rn, name FROM leaders") == [(1, "B")]


def test_key_value_store_uses_per_row_hash_name_and_ttl(spark, source, run, tmp_path):
    class RecordingClient:
        """Fake key-value client that records each pipeline's commands to a file."""

        def __init__(self):
            self.queued = []

        def __getattr__(self, command):
            return lambda *args, **kwargs: self.queued.append(
                [command, *args, *kwargs.values()]
            )

        def pipeline(self, transaction):
            return self

        def execute(self):
            (tmp_path / f"{uuid.uuid4().hex}.sent").write_text(json.dumps(self.queued))

    events = [
        {"seq": 1, "event_name": "old"},
        {"seq": 2, "event_name": "new", "duration_ms": 60},
    ]
    write_landing_file(
        source, APP_EVENTS, [event | {"guid": 5, "page_id": "home"} for event in events]
    )
    run = replace(run, mirrors={"cache": KeyValueStore(RecordingClient)})

    jobs.event_key_value_cache(
        spark, source, run, hash_name=col("page_id"), ttl_seconds=col("duration_ms")
    )

    (commands_file,) = tmp_path.glob("*.sent")
    assert json.loads(commands_file.read_text()) == [
        ["set", "5-null-null", '{"guid":5,"eventId":"new"}', 60],
        ["hset", "home", "5-null-null", "new"],
        ["expire", "home", 60],
    ]


def test_records_match_kafka_writer_schema(spark):
    schema = "seq int, topic string, partition_no int, rec_key string, rec_value string"
    df = create_df(spark, [(1, "own", 2, "k", None)], schema)
    routed_record = KafkaTopic("broker.invalid:9092").records(df).first().asDict()
    assert routed_record == {"topic": "own", "partition": 2, "key": "k", "value": None}
    fixed_topic_df = KafkaTopic("broker.invalid:9092", "fixed").records(
        df.select("rec_value")
    )
    assert fixed_topic_df.first().asDict() == {"topic": "fixed", "value": None}
