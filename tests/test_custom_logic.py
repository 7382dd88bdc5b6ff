"""Test user-defined row, group and keyed processors."""

import uuid
from contextlib import contextmanager
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, when

from rillwork import jobs
from rillwork.operators.custom import (
    GroupProcessor,
    RowProcessor,
    process_rows,
    reduce_groups,
)
from rillwork.operators.keyed_logic import KeyedProcessor, run_by_key
from rillwork.sources.tables import APP_EVENTS, EVENT_COUNTS, TEXT_LINES, USER_UPDATES
from rillwork.streaming.keyed_logic import process_by_key
from tests.support import (
    wait_until,
    create_df,
    write_landing_file,
    collect_sorted_rows,
    second,
)


def test_row_processor_emits_zero_or_more_rows_and_reports_metrics(spark, source):
    @contextmanager
    def split_words():
        yield lambda row: ({"line": word} for word in (row["line"] or "").split())

    write_landing_file(
        source,
        TEXT_LINES,
        [{"line": "a bb ccc"}, {"line": ""}, {"line": None}, {"line": "d e"}],
    )
    metrics_df = jobs.metered_upper_lines(
        spark, source, logic=RowProcessor(split_words, "line string")
    )
    assert collect_sorted_rows(metrics_df) == [(4, 5, 8)]


def test_row_processor_runs_teardown_on_failure(spark, tmp_path):
    @contextmanager
    def open_failing_processor():
        try:
            yield lambda row: [{"share": 1 / row["id"]}]
        finally:
            (tmp_path / "closed").touch()

    with pytest.raises(PythonException, match="ZeroDivisionError"):
        process_rows(
            spark.range(1, numPartitions=1),
            RowProcessor(open_failing_processor, "share double"),
        ).collect()
    assert (tmp_path / "closed").exists()


def test_window_processor_receives_key_bounds_and_rows(spark, source):
    def describe_window(key: dict, rows: pa.Table) -> pa.Table:
        window_seconds = (key["window_end"] - key["window_start"]).seconds
        return pa.table(
            {"note": [f"{key['guid']}: {rows.num_rows} in {window_seconds} s"]}
        )

    guid = 2**63 - 1
    events = [
        {"guid": guid, "event_name": "a", "event_ts": ms} for ms in (0, 29_999, 30_000)
    ]
    write_landing_file(source, APP_EVENTS, events)
    result_df = jobs.user_window_trails(
        spark, source, logic=GroupProcessor(describe_window, "note string")
    )
    assert collect_sorted_rows(result_df, "guid", "window_start", "note") == [
        (guid, second(0), f"{guid}: 2 in 30 s"),
        (guid, second(30), f"{guid}: 1 in 30 s"),
    ]


def test_cogroup_processor_receives_both_groups_when_one_is_empty(spark, source):
    def count_group_rows(_: dict, counts: pa.Table, updates: pa.Table) -> pa.Table:
        return pa.table({"counts": [counts.num_rows], "updates": [updates.num_rows]})

    for table, guids in ((EVENT_COUNTS, [1, 1, None]), (USER_UPDATES, [1, 2])):
        write_landing_file(
            source, table, [{"guid": guid, "arrived_at": second(3)} for guid in guids]
        )
    processor = GroupProcessor(count_group_rows, "counts int, updates int")
    result_df = jobs.arrival_window_cogroup(spark, source, logic=processor)
    assert collect_sorted_rows(result_df, "guid", "counts", "updates") == [
        (None, 1, 0),
        (1, 2, 1),
        (2, 0, 1),
    ]


def test_multi_row_aggregate_does_not_load_entire_group(spark):
    def select_min_max_rows(rows: pa.Table) -> pa.Table:
        if rows.num_rows > 25_000:
            raise MemoryError
        bounds = pc.min_max(rows["id"]).as_py()
        return rows.filter(pc.is_in(rows["id"], pa.array(bounds.values())))

    df = spark.range(200_000, numPartitions=2).withColumn("key", when(col("id") > 9, 1))
    assert collect_sorted_rows(
        reduce_groups(df, ["key"], select_min_max_rows), "id"
    ) == [(0,), (9,), (10,), (199_999,)]


def test_keyed_processor_retains_state_and_fires_timer_without_input(
    spark, source, run
):
    class ReminderProcessor(KeyedProcessor):
        state_schema = "trail string"
        output_schema = "guid bigint, trail string"

        def on_row(self, row, context):
            is_payment = row.event_name == "pay"
            context.state = (
                None if is_payment else ((context.state or [""])[0] + row.event_name,)
            )
            context.timers.cancel_all()
            if not is_payment:
                context.timers.set(context.now + 500_000)
            return ()

        def on_timer(self, context):
            yield *context.key, *context.state

    def write_events(*events: tuple) -> None:
        write_landing_file(
            source,
            APP_EVENTS,
            [dict(zip(("seq", "guid", "event_name"), row)) for row in events],
        )

    write_events((2, 1, "b"), (1, 1, "a"), (3, 2, "a"), (4, 2, "pay"))
    events_df = APP_EVENTS.stream(spark, source).select("seq", "guid", "event_name")
    reminders_df = process_by_key(
        events_df, ["guid"], ["seq"], ReminderProcessor(), timedelta(hours=1)
    )
    query_name = f"reminders_{uuid.uuid4().hex}"
    writer = reminders_df.writeStream.format("memory").queryName(query_name)
    query = writer.start(checkpointLocation=run.checkpoint)
    try:
        wait_until(lambda: collect_sorted_rows(spark.table(query_name)) == [(1, "ab")])
        write_events((5, 1, "c"))
        wait_until(
            lambda: collect_sorted_rows(spark.table(query_name))
            == [(1, "ab"), (1, "abc")]
        )
    finally:
        query.stop()


def test_keyed_processor_sets_and_cancels_multiple_timers_in_batch_mode(spark):
    class AlarmProcessor(KeyedProcessor):
        state_schema = "rows int"
        output_schema = "key string, at timestamp, rows int"

        def on_row(self, row, context):
            context.state = ((context.state or [0])[0] + 1,)
            (context.timers.set if row.alarm > 0 else context.timers.cancel)(
                abs(row.alarm) * 10**6
            )
            return ()

        def on_timer(self, context):
            yield *context.key, context.now, *context.state
            if context.now == 9 * 10**6:
                context.timers.set(20 * 10**6)

    alarms = [
        ("a", 0, 9),
        ("a", 0, 5),
        ("a", 1, 7),
        ("a", 5, -7),
        (None, 0, 2),
        (None, 1, 2),
    ]
    rows = [
        (key, second(time), seq, alarm) for seq, (key, time, alarm) in enumerate(alarms)
    ]
    df = create_df(
        spark, reversed(rows), "key string, time timestamp, seq int, alarm int"
    )
    assert collect_sorted_rows(
        run_by_key(df, ["key"], "time", "seq", AlarmProcessor())
    ) == [
        (None, second(2), 2),
        ("a", second(5), 3),
        ("a", second(9), 4),
        ("a", second(20), 4),
    ]
