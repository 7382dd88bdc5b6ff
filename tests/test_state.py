"""Tests for state persisted between batches: correctness, size and lookup cost."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring, xxhash64

from rillwork import Job, Run, jobs
from rillwork.sinks.database import DatabaseTable
from rillwork.sinks.tables import KeyedTable, StateLog
from rillwork.sources.tables import (
    APP_EVENTS,
    CLICK_LOG,
    EVENT_COUNTS,
    FX_ORDERS,
    PERSON_LOG,
    RATE_CHANGES,
    SCORE_CHANGES,
    TEXT_LINES,
    USER_UPDATES,
)
from rillwork.storage import Folder
from tests.support import (
    remove_last_commit,
    create_df,
    write_landing_file,
    collect_sorted_rows,
    second,
    state,
)


def score(change_no: int, score_id: int, points: float | None, name: str = "A") -> dict:
    row = {"name": name, "gender": "f", "score": points}
    op = "d" if points is None else "u"
    return {"change_no": change_no, "op": op, "score_id": score_id, "after_row": row}


def make_arrival_record(seq: int, time: float, guid: int = 1, **fields) -> dict:
    return {"seq": seq, "arrived_at": second(time), "guid": guid, **fields}


def read_output_batch(spark, run: Run, name: str, batch_id: int):
    return spark.read.parquet(f"{run.output}/{name}/batch={batch_id}")


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        n for n in map(leaves.apply, range(leaves.size())) if "parquet" in n.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_batch_mode_rejects_streaming_input_and_second_batch(spark, source, run):
    write_landing_file(source, APP_EVENTS, [])
    with pytest.raises(ValueError, match="none of its inputs can be a stream"):
        replace(
            run, as_batch=True, inputs={"app_events": APP_EVENTS.stream(spark, source)}
        )
    with pytest.raises(RuntimeError, match="second batch"):
        Job(spark, source).is_last(1)


def test_database_mirror_ignores_stale_changes(spark, source, run, tmp_path):
    connect = partial(sqlite3.connect, tmp_path / "test.sqlite", timeout=60)
    columns = (("score_id", "INTEGER"), ("score", "REAL"))
    run = replace(
        run,
        mirrors={"scores": DatabaseTable(connect, "scores", columns, ("score_id",))},
    )
    batches = [
        [score(9, 1, None), score(8, 2, 80)],
        [score(3, 1, 5), score(2, 2, 5), score(7, 3, 70)],
        [score(1, 3, 10), score(10, 4, 40), score(9, 1, None)],
    ]
    for changes in batches:
        write_landing_file(source, SCORE_CHANGES, changes)
        snapshot = collect_sorted_rows(
            jobs.score_snapshot(spark, source, run), "score_id", "score"
        )
        remove_last_commit(run.checkpoint)
    with closing(connect()) as connection:
        mirrored_rows = connection.execute("SELECT * FROM scores ORDER BY 1").fetchall()
    assert mirrored_rows == snapshot == [(2, 80), (3, 70), (4, 40)]


@pytest.mark.parametrize(
    ("name", "mirrored"),
    [
        ("event_key_value_cache", "cache"),
        ("latest_event_upsert", "latest_events"),
        ("person_upsert_snapshot", "people"),
        ("user_latest_properties", "attributes"),
    ],
)
def test_mirror_receives_only_newer_versions(together, name, mirrored):
    def check(spark, folder: Path, name: str, mirrored: str) -> None:
        class RowCountSink(list):
            def write(self, df, batch_id: int) -> None:
                self.append(df.count())

        source = folder / "source"
        row_counts = RowCountSink()
        for version in (5, 3, 6):
            write_landing_file(
                source,
                APP_EVENTS,
                [make_arrival_record(version, 0, properties={"a": "b"})],
            )
            record = {
                "partition_no": 0,
                "offset_no": version,
                "rec_key": "1",
                "rec_value": "{}",
            }
            write_landing_file(source, PERSON_LOG, [record])
        run = Run(
            f"{folder}/out",
            f"{folder}/saved",
            files_per_batch=1,
            mirrors={mirrored: row_counts},
        )
        getattr(jobs, name)(spark, source, run)
        assert row_counts == [1, 0, 1]

    together(check)


@pytest.mark.parametrize(
    "job", [jobs.event_user_enrichment, jobs.counts_left_join_changelog]
)
def test_out_of_order_updates_across_batches_fail_job(spark, source, run, job):
    for table in (APP_EVENTS, EVENT_COUNTS):
        write_landing_file(source, table, [make_arrival_record(1, 50)])
    write_landing_file(source, USER_UPDATES, [make_arrival_record(2, 100, guid=2)])
    write_landing_file(source, USER_UPDATES, [make_arrival_record(1, 10)])
    with pytest.raises(StreamingQueryException, match="out of order"):
        job(spark, source, replace(run, files_per_batch=1))


def test_obsolete_profile_versions_are_evicted_from_state(spark, source, run):
    write_landing_file(
        source,
        USER_UPDATES,
        [make_arrival_record(seq, 10 * seq) for seq in (1, 2, 3, 4)],
    )
    write_landing_file(source, APP_EVENTS, [make_arrival_record(1, 25)])
    jobs.event_user_enrichment(spark, source, run)
    assert collect_sorted_rows(state(spark, run, "enriched_events.updates"), "seq") == [
        (2,),
        (3,),
        (4,),
    ]
    write_landing_file(
        source, APP_EVENTS, [make_arrival_record(2, 25), make_arrival_record(3, 35)]
    )
    enriched_df = jobs.event_user_enrichment(spark, source, run)
    assert collect_sorted_rows(enriched_df, "seq", "update_seq") == [
        (1, 2),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted_rows(state(spark, run, "enriched_events.updates"), "seq") == [
        (3,),
        (4,),
    ]


def test_backdated_rate_rewrites_only_hours_in_its_validity_interval(
    spark, source, run
):
    def make_rate_change(change_no: int, hour: int) -> dict:
        version = {
            "change_no": change_no,
            "rate": change_no,
            "update_time": hour * 3_600_000,
        }
        return {"op": "u", "currency": "EUR", **version}

    orders = [
        {"order_id": n, "currency": "EUR", "order_time": n * 3_600_000}
        for n in range(6)
    ]
    write_landing_file(source, FX_ORDERS, orders)
    write_landing_file(
        source, RATE_CHANGES, [make_rate_change(1, 0), make_rate_change(2, 4)]
    )
    jobs.orders_with_rate_as_of(spark, source, run)
    write_landing_file(source, RATE_CHANGES, [make_rate_change(3, 2)])
    rated_orders_df = jobs.orders_with_rate_as_of(spark, source, run)
    assert collect_sorted_rows(rated_orders_df, "order_id", "rate") == list(
        enumerate([1, 1, 3, 3, 2, 2])
    )
    assert collect_sorted_rows(
        read_output_batch(spark, run, "rated_orders", 1), "order_id"
    ) == [(2,), (3,)]


def test_large_batch_of_backdated_rates_updates_affected_orders(spark, source, run):
    times = [hour * 3_600_000 for hour in range(150)]
    write_landing_file(
        source, FX_ORDERS, [{"currency": "EUR", "order_time": time} for time in times]
    )
    write_landing_file(source, RATE_CHANGES, [])
    jobs.orders_with_rate_as_of(spark, source, run)
    versions = [
        {"change_no": time, "rate": time, "update_time": time} for time in times[1:]
    ]
    write_landing_file(
        source,
        RATE_CHANGES,
        [{"op": "u", "currency": "EUR", **version} for version in versions],
    )
    actual = collect_sorted_rows(
        jobs.orders_with_rate_as_of(spark, source, run), "order_time", "rate"
    )
    assert actual == [(time, time or None) for time in times]


def test_score_change_reranks_only_affected_shard(spark, source, run):
    write_landing_file(
        source, SCORE_CHANGES, [score(n, n, n, f"student {n}") for n in range(60)]
    )
    jobs.score_leaderboard_sync(spark, source, run, shards=5)
    write_landing_file(source, SCORE_CHANGES, [score(60, 59, None)])
    leaderboard_df = jobs.score_leaderboard_sync(spark, source, run, shards=7)
    assert collect_sorted_rows(leaderboard_df, "rn", "score_amt") == [(1, 58), (2, 57)]
    assert (
        read_output_batch(spark, run, "shard_leaders", 1)
        .select("shard")
        .distinct()
        .count()
        == 1
    )


@pytest.mark.parametrize("job", [jobs.ad_window_join, jobs.ad_click_interval_join])
def test_hot_key_join_is_distributed_across_tasks(spark, source, run, job):
    event_names = ["adShow", "adClick"]
    burst = [
        make_arrival_record(n, 0, event_name=event_names[n % 2], event_ts=500)
        for n in range(200)
    ]
    write_landing_file(source, APP_EVENTS, burst[:100])
    job(spark, source, run)
    write_landing_file(
        source,
        APP_EVENTS,
        burst[100:] + [make_arrival_record(n, 0, guid=n) for n in range(200, 9000)],
    )
    joined_df = job(spark, source, run)

    expected = [
        (show, click) for show in range(0, 200, 2) for click in range(1, 200, 2)
    ]
    assert collect_sorted_rows(joined_df, "show_seq", "click_seq") == expected
    counts_by_task_df = joined_df.groupBy(
        substring("_metadata.file_name", 1, 10)
    ).count()
    assert max(count for _, count in counts_by_task_df.collect()) < len(expected) / 3


@pytest.mark.parametrize("size", [20_000, 200_000])
def test_lookup_scan_is_bounded_regardless_of_table_size(
    spark, tmp_path, setting, size
):
    setting("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(Folder(spark, tmp_path / "table"), ["key"], lookup_by=["key"])
    table.write(spark.range(size, numPartitions=1).withColumn("key", xxhash64("id")), 0)
    matched_df = table.before(
        1, among=spark.range(20).select(xxhash64("id").alias("key"))
    )
    assert collect_sorted_rows(matched_df, "id") == [(n,) for n in range(20)]
    assert 20 <= count_scanned_rows(matched_df) <= 20 * 200


def test_state_log_compacts_in_tiers_and_deletes_merged_batches(spark, tmp_path):
    folder = Folder(spark, tmp_path / "log")
    log = StateLog(folder, compact_every=2, expires=True, lookup_by=["id"])
    for batch_id in range(7):
        log.write(spark.range(batch_id, batch_id + 1), batch_id)

    assert folder.glob("*") == ["batch=6"]
    resumed_log = StateLog(folder, compact_every=2, expires=True, lookup_by=["id"])
    assert collect_sorted_rows(resumed_log.before(6)) == [(n,) for n in range(6)]
    for batch_id in range(6, 9):
        resumed_log.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(resumed_log.read()) == [(n,) for n in range(9)]
    assert folder.glob("*") == ["batch=6", "batch=8"]


@pytest.mark.parametrize(
    ("keys", "left"), [([], ["batch=3", "batch=4"]), (["key"], ["batch=4"])]
)
def test_cleanup_retains_only_state_needed_to_replay_last_batch(
    spark, tmp_path, keys, left
):
    folder = Folder(spark, tmp_path / "state")
    table = KeyedTable(folder, keys, compact_every=2, expires=True)
    for batch_id in range(5):
        table.write(
            create_df(spark, [("a", batch_id)], "key string, value int"), batch_id
        )
    assert folder.glob("batch*") == left
    assert collect_sorted_rows(KeyedTable(folder, keys).before(4)) == [("a", 3)]


def test_numerically_equal_page_ids_remain_distinct(spark, source):
    pages = ["1.1", "1.10", "7", "7.0"]
    views = [
        f'{{"eventId": "pageload", "properties": {{"pageId": {page}}}}}'
        for page in pages
    ]
    write_landing_file(
        source,
        CLICK_LOG,
        [{"offset_no": n, "rec_value": view} for n, view in enumerate(views)],
    )
    page_views_df = jobs.clickstream_dashboard(spark, source).where(
        "metric = 'page_views'"
    )
    assert collect_sorted_rows(page_views_df, "page_id", "total") == [
        (page, 1) for page in pages
    ]


def test_recovery_job_requires_injected_failure_and_committed_state(
    spark, source, monkeypatch
):
    write_landing_file(
        source,
        TEXT_LINES,
        [{"seq": n, "feed": "codes", "line": x} for n, x in enumerate("pqr")],
    )
    expected = [(":P", 1), ("p:Q", 1), ("q:R", 1)]
    assert collect_sorted_rows(jobs.exactly_once_line_pairs(spark, source)) == expected

    with monkeypatch.context() as patch:
        patch.setattr(Job, "commit", lambda *_: None)
        assert (
            collect_sorted_rows(jobs.exactly_once_line_pairs(spark, source)) != expected
        )
    monkeypatch.setattr(jobs.recovery.FailingSink, "write", lambda *_: None)
    with pytest.raises(RuntimeError, match="crash didn't happen"):
        jobs.exactly_once_line_pairs(spark, source)
