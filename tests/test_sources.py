"""Tests for sources: each row is read exactly once, regardless of partitioning or batching."""

import json
import os
import sqlite3
from contextlib import closing
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from rillwork import jobs
from rillwork.sources.captured import from_change_events
from rillwork.sources.database import scan_db_api, scan_jdbc
from rillwork.sources.event_replay import (
    FORMAT,
    EventReplaySource,
    register_event_replay,
)
from rillwork.sources.kafka import KafkaLog, as_records
from rillwork.sources.logs import get_header
from rillwork.sources.tables import APP_EVENTS, CLICK_LOG, MEMBERS, PERSON_LOG
from tests.support import write_landing_file, output, collect_sorted_rows, second

CLUSTERED_KEYS = [-(2**63), *range(98), 2**63 - 1]
PEOPLE = [(key, None if key % 7 == 0 else f"é '{key}' ", "") for key in CLUSTERED_KEYS]
PEOPLE_SCHEMA = "guid bigint, name string, gender string"


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("connections", [1, 4, 150])
def test_database_scan_is_complete_and_balanced_with_skewed_keys(
    spark, tmp_path, connections
):
    connect = partial(sqlite3.connect, tmp_path / "test.sqlite")
    with closing(connect()) as connection, connection:
        connection.execute(
            "CREATE TABLE people (guid BIGINT PRIMARY KEY, name TEXT, gender TEXT)"
        )
        connection.executemany("INSERT INTO people VALUES (?, ?, ?)", PEOPLE)

    people_df = scan_db_api(
        spark, connect, "people", "guid", PEOPLE_SCHEMA, connections
    )

    assert collect_sorted_rows(people_df) == PEOPLE
    assert set(count_rows_per_partition(people_df)) == {
        max(len(PEOPLE) // connections, 1)
    }


def test_jdbc_scan_can_be_used_as_lookup_table(spark, source, run, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:people;create=true"
    spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA.upper()).write.jdbc(url, "people")

    people_df = scan_jdbc(spark, url, "people", "guid", PEOPLE_SCHEMA, connections=4)

    assert collect_sorted_rows(people_df) == PEOPLE
    assert count_rows_per_partition(people_df) == [25] * 4
    write_landing_file(
        source, APP_EVENTS, [{"seq": 1, "guid": 3}, {"seq": 2, "guid": 500}]
    )
    run = replace(run, inputs={"members": people_df})
    assert collect_sorted_rows(
        jobs.event_member_lookup(spark, source, run), "seq", "name"
    ) == [(1, "é '3' ")]


def test_replay_source_assigns_disjoint_partitions_to_readers(spark, data, tmp_path):
    file = tmp_path / "events.parquet"
    pq.write_table(
        pq.read_table(APP_EVENTS.path(data / "sf0.001")), file, row_group_size=100
    )
    register_event_replay(spark)

    replayed_df = spark.read.format(FORMAT).load(str(file), readers=3)

    assert len(count_rows_per_partition(replayed_df)) == 3
    assert (
        replayed_df.orderBy("seq").collect()
        == spark.read.parquet(str(file)).orderBy("seq").collect()
    )


def test_replay_source_reads_each_file_once_regardless_of_mtime(spark, source, run):
    write_landing_file(source, APP_EVENTS, [{"seq": 1}])
    jobs.custom_source_replay(spark, source, run)
    for seq in (2, 3):
        write_landing_file(source, APP_EVENTS, [{"seq": seq}])
    processed_file, backdated_file, _ = sorted(Path(APP_EVENTS.path(source)).iterdir())
    os.utime(processed_file, (2**32, 2**32))
    os.utime(backdated_file, (5, 5))

    replayed_df = jobs.custom_source_replay(
        spark, source, replace(run, files_per_batch=1)
    )
    assert collect_sorted_rows(replayed_df, "seq") == [(1,), (2,), (3,)]
    assert len(list(Path(run.checkpoint).glob("progress/events/commits/[0-9]"))) == 3


@pytest.mark.parametrize("url", [None, "jdbc:derby:memory:members;create=true"])
def test_database_import_excludes_deleted_members(spark, run, tmp_path, url):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    if url is not None:
        columns = "guid BIGINT PRIMARY KEY, name CLOB, age INT, gender CLOB"
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(url)
        ) as connection:
            connection.createStatement().execute(f"CREATE TABLE members ({columns})")
    for day, guids in enumerate([[1, 2], [2]]):
        write_landing_file(
            tmp_path / f"day-{day}",
            MEMBERS,
            [{"guid": guid, "age": day} for guid in guids],
        )
        imported_df = jobs.member_database_import(
            spark, tmp_path / f"day-{day}", run, url=url
        )
    assert collect_sorted_rows(imported_df) == [(2, None, 1, None)]


def test_rescan_handles_special_characters_in_file_names(spark, source, run):
    names = sorted(["log[1].txt", "log1.txt", "{a,b} *?%20+.txt"])
    source.mkdir()
    for name in names:
        (source / name).write_text(name)
    assert collect_sorted_rows(jobs.rescan_changed_files(spark, source, run)) == [
        (0, n, n) for n in names
    ]


def test_invalid_header_bytes_are_replaced(spark):
    payloads = [
        b"",
        b"a\xffb",
        b"\xe2\x82",
        b"\xf0\x9f\x98x",
        b"\xc0\xaf",
        "😀".encode(),
    ]
    records = [
        {"headers": [("h1", b"earlier"), ("h1", raw), ("H1", b"")]} for raw in payloads
    ]
    decoded_df = spark.createDataFrame(records, CLICK_LOG.schema).select(
        get_header("h1")
    )
    assert [text for (text,) in decoded_df.collect()] == [
        p.decode(errors="replace") for p in payloads
    ]


def test_kafka_rows_are_converted_to_log_records(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, headers array<struct<key: string, value: binary>>"
    )
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "t", 1, 5, second(0), [("h1", b"x")])], schema
    )
    records_df = as_records(kafka_df)
    assert records_df.dtypes == spark.createDataFrame([], CLICK_LOG.schema).dtypes
    assert tuple(
        records_df.select("offset_no", "rec_value", get_header("h1")).first()
    ) == (5, "{}", "x")


def test_kafka_ending_offset_defaults_to_latest():
    options = KafkaLog("broker.invalid:9092", "clicks").reader_options(
        {0: 5, 1: 0}, {0: 9}
    )
    assert json.loads(options["assign"]) == {"clicks": [0, 1]}
    assert json.loads(options["startingOffsets"]) == {"clicks": {"0": 5, "1": 0}}
    assert json.loads(options["endingOffsets"]) == {"clicks": {"0": 9, "1": -1}}


def test_text_lines_are_numbered_in_order_and_feed_downstream_jobs(
    spark, source, run, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2k")
    input_rows = []
    for minute, (feed, count) in enumerate(
        [("codes", 3000), ("chat", 2), ("codes", 5)]
    ):
        lines = [f"line {minute}-{n}" for n in range(count)]
        file = source / f"feed={feed}" / f"{9 - minute} +.txt"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines))
        os.utime(file, (60 * minute, 60 * minute))
        input_rows += [
            (second(60 * minute), feed, x, file.name, n) for n, x in enumerate(lines, 1)
        ]
        if minute > 0:
            ingested_df = jobs.receive_text_files(spark, source, run)

    expected = [(seq, *row) for seq, row in enumerate(input_rows, start=1)]
    assert collect_sorted_rows(output(spark, run, "text_lines.parquet")) == expected
    assert collect_sorted_rows(ingested_df)[2999:3001] == [
        (3000, "9 +.txt", 3000, "line 0-2999"),
        (3001, "8 +.txt", 1, "line 1-0"),
    ]
    word_counts_df = jobs.word_count_stream(spark, run.output)
    assert collect_sorted_rows(word_counts_df) == [("1-0", 1), ("1-1", 1), ("LINE", 2)]


def test_cdc_events_from_log_can_override_input_table(spark, source, run):
    def make_row(score_id: int, score: float) -> dict:
        return {"score_id": score_id, "name": "A", "gender": "f", "score": score}

    events = [
        {"op": "u", "after": make_row(1, 9.5), "source": {"lsn": 3}},
        {"op": "r", "after": make_row(1, 5.0), "source": {"lsn": 1}},
        {"op": "c", "after": make_row(2, 7.0), "source": {"lsn": 2}},
        {"op": "d", "before": make_row(2, 7.0), "source": {"lsn": 4}},
    ]
    write_landing_file(
        source,
        PERSON_LOG,
        [{"rec_value": text} for text in [*map(json.dumps, events), None]],
    )
    schema = "score_id bigint, name string, gender string, score double"
    records_df = PERSON_LOG.stream(spark, source)
    changes_df = from_change_events(records_df, schema, "score_id", "lsn")

    snapshot_df = jobs.score_snapshot(
        spark, source, replace(run, inputs={"score_changes": changes_df})
    )

    assert collect_sorted_rows(snapshot_df) == [(1, 3, "A", "f", 9.5)]


@pytest.mark.skipif(
    not Path("/proc/self/fd").exists(), reason="needs a list of open files"
)
def test_cancelled_replay_reader_closes_its_file(spark, source):
    def list_open_input_files() -> list[str]:
        targets = map(os.path.realpath, Path("/proc/self/fd").iterdir())
        return [target for target in targets if target.startswith(str(source))]

    write_landing_file(source, APP_EVENTS, [{"seq": 1}])
    replay_source = EventReplaySource({"path": APP_EVENTS.path(source)})
    reader = replay_source.reader(StructType.fromDDL(replay_source.schema()))
    batches = reader.read(reader.partitions()[0])
    next(batches)
    assert list_open_input_files()
    batches.close()
    assert not list_open_input_files()


def test_missing_source_table_raises_analysis_exception(spark, source):
    with pytest.raises(AnalysisException, match="app_events"):
        jobs.user_sessions(spark, source)
