"""Tests for streaming jobs: output timing, state retention, and input and config validation."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from rillwork import Run, jobs
from rillwork.sinks.console import ConsoleSink
from rillwork.sources.tables import (
    APP_EVENTS,
    BIDS,
    FX_ORDERS,
    MEMBERS,
    RATE_CHANGES,
    USER_UPDATES,
)
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    wait_until,
    remove_last_commit,
    write_landing_file,
    output,
    collect_sorted_rows,
    second,
    state,
    get_reference_sql,
)

ONE_SECOND = timedelta(seconds=1)


def event(seq: int, time: float, name: str = "search", guid: int = 1) -> dict:
    timestamps = {"arrived_at": second(time), "event_ts": int(time * 1000)}
    return {
        "seq": seq,
        "guid": guid,
        "session_id": "s",
        "event_name": name,
        **timestamps,
    }


@contextmanager
def running_live(spark, job, source, run, **options):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, source, replace(run, every=ONE_SECOND), **options
        )
        try:
            wait_until(lambda: spark.streams.active)
            yield
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()


@pytest.mark.parametrize(
    "job",
    [
        jobs.bid_turnover_tumbling,
        jobs.top_suppliers_per_window,
        jobs.top_bids_per_window,
    ],
)
def test_closed_window_drops_late_bids(spark, source, run, job):
    for bid_time, price in [
        ("00:00:10", 1),
        ("00:01:00", 1),
        ("00:00:20", 2),
        ("00:01:01", 1),
    ]:
        write_landing_file(
            source, BIDS, [{"bidtime": f"1970-01-01 {bid_time}", "price": price}]
        )
    options = {"size": timedelta(minutes=1), "close_after": ONE_SECOND}
    initial_rows = collect_sorted_rows(
        job(spark, source, replace(run, files_per_batch=1), **options)
    )
    assert (
        initial_rows
        == collect_sorted_rows(job(spark, source, size=options["size"]))[
            : len(initial_rows)
        ]
        != []
    )

    write_landing_file(source, BIDS, [{"bidtime": "1970-01-01 00:00:30", "price": 99}])
    assert collect_sorted_rows(job(spark, source, run, **options)) == initial_rows


JOBS_WITH_CLOSE_AFTER = [
    name
    for name in jobs.__all__
    if "close_after" in (getattr(jobs, name).__kwdefaults__ or {})
]


@pytest.mark.parametrize("name", JOBS_WITH_CLOSE_AFTER)
def test_close_after_keeps_rows_within_allowed_lateness(together, name):
    def check(spark, folder, name: str) -> None:
        job = getattr(jobs, name)
        source = folder / "source"
        for table, rows in awkward_tables.generate_tables(seed=3, start=10**6).items():
            write_landing_file(source, table, rows[: len(rows) // 2])
            write_landing_file(source, table, rows[len(rows) // 2 :])
        run = Run(
            f"{folder}/output",
            f"{folder}/checkpoint",
            end_of_input=True,
            files_per_batch=1,
        )
        result_df = job(spark, source, run, close_after=timedelta(hours=2))
        assert_matches_sql(result_df, source, get_reference_sql(job))

    together(check)


def test_closed_sessions_are_emitted_and_evicted_from_state(spark, source, run):
    write_landing_file(
        source, APP_EVENTS, [event(1, 0), event(2, 30), event(3, 61, guid=2)]
    )
    closed_sessions_df = jobs.user_sessions(spark, source, run, close_after=ONE_SECOND)
    assert collect_sorted_rows(
        closed_sessions_df, "guid", "window_end", "event_count"
    ) == [(1, second(60), 2)]
    assert collect_sorted_rows(state(spark, run, "sessions"), "guid") == [(2,)]


def test_late_event_merges_two_sessions(spark, source, run):
    write_landing_file(source, APP_EVENTS, [event(1, 0), event(2, 60)])
    assert jobs.user_sessions(spark, source, run).count() == 2
    write_landing_file(source, APP_EVENTS, [event(3, 30)])
    assert collect_sorted_rows(
        jobs.user_sessions(spark, source, run), "window_end"
    ) == [(second(90),)]


def test_late_click_retracts_unclicked_impression(spark, source, run):
    write_landing_file(
        source, APP_EVENTS, [event(1, 0, "adShow"), event(2, 500, "adShow")]
    )
    assert jobs.ads_unclicked_in_window(spark, source, run).count() == 2
    write_landing_file(source, APP_EVENTS, [event(3, 1, "adClick")])
    assert collect_sorted_rows(
        jobs.ads_unclicked_in_window(spark, source, run), "seq"
    ) == [(2,)]


def test_window_fires_on_time_and_again_for_late_event(spark, source, run):
    def ingest_and_get_firings(*events: dict) -> list[tuple]:
        write_landing_file(source, APP_EVENTS, events)
        return collect_sorted_rows(
            jobs.late_window_firings(spark, source, run), "event_count", "kind"
        )

    assert ingest_and_get_firings(event(1, 1), event(2, 10)) == [(1, "on_time")]
    assert ingest_and_get_firings(event(3, 2), event(4, 12), event(5, 3)) == [
        (1, "on_time"),
        (2, "late"),
    ]
    assert collect_sorted_rows(output(spark, run, "late_events"), "seq") == [(5,)]
    assert collect_sorted_rows(state(spark, run, "open_windows"), "window_start") == [
        (second(10),)
    ]


def test_alert_fires_when_other_users_advance_watermark(spark, source, run):
    write_landing_file(
        source, APP_EVENTS, [event(1, 0, "submitOrder"), event(2, 29.9, guid=2)]
    )
    assert jobs.unpaid_order_alerts(spark, source, run).isEmpty()
    write_landing_file(source, APP_EVENTS, [event(3, 30, guid=2)])
    assert collect_sorted_rows(jobs.unpaid_order_alerts(spark, source, run), "seq") == [
        (1,)
    ]


def test_live_job_emits_alert_while_stream_is_idle(spark, source, run):
    now = datetime.now(timezone.utc).timestamp()
    write_landing_file(source, APP_EVENTS, [event(1, now, "submitOrder")])
    options = {"timeout": 5 * ONE_SECOND, "max_delay": ONE_SECOND}
    with running_live(spark, jobs.unpaid_order_alerts, source, run, **options):
        wait_until(
            lambda: collect_sorted_rows(output(spark, run, "alerts"), "seq") == [(1,)]
        )


def test_expired_events_are_evicted_from_state(spark, source, run):
    write_landing_file(source, APP_EVENTS, [event(1, 0), event(2, 0.001), event(3, 4)])
    jobs.session_recent_events(spark, source, run)
    assert collect_sorted_rows(state(spark, run, "recent_events"), "seq") == [
        (2,),
        (3,),
    ]


def test_events_are_buffered_for_profile_updates_up_to_max_wait(spark, source, run):
    write_landing_file(
        source, USER_UPDATES, [{"seq": 1, "arrived_at": second(10), "guid": 1}]
    )
    write_landing_file(
        source, APP_EVENTS, [event(1, 9), event(2, 10), event(3, 11), event(4, 70)]
    )
    enriched_df = jobs.event_user_enrichment(
        spark, source, run, max_wait=60 * ONE_SECOND
    )
    assert collect_sorted_rows(enriched_df, "seq", "update_seq") == [(1, None), (2, 1)]


def test_orders_are_buffered_until_rate_watermark_passes_or_input_ends(
    spark, source, run
):
    base_change = {"op": "u", "currency": "EUR"}
    rates = [
        base_change | {"change_no": n, "rate": n, "update_time": n * 1000}
        for n in (1, 5)
    ]
    write_landing_file(source, RATE_CHANGES, rates)
    write_landing_file(
        source,
        FX_ORDERS,
        [{"currency": "EUR", "order_time": ms} for ms in (3999, 4000, 9000)],
    )

    def get_rated_orders(run: Run) -> list[tuple]:
        orders_df = jobs.orders_with_rate_as_of(spark, source, run, settle=ONE_SECOND)
        return collect_sorted_rows(orders_df, "order_time", "rate")

    assert get_rated_orders(run) == [(3999, 1.0)]
    assert get_rated_orders(replace(run, end_of_input=True)) == [
        (3999, 1.0),
        (4000, 1.0),
        (9000, 5.0),
    ]


def test_lookup_table_update_affects_only_later_events(spark, source, run):
    write_landing_file(source, MEMBERS, [{"guid": 2, "name": "other"}])
    write_landing_file(source, APP_EVENTS, [event(1, 0)])
    with running_live(spark, jobs.event_member_lookup, source, run):
        wait_until(lambda: output(spark, run, "member_events").isEmpty())
        write_landing_file(source, MEMBERS, [{"guid": 1, "name": "joined"}])
        write_landing_file(source, APP_EVENTS, [event(2, 1)])
        wait_until(lambda: not output(spark, run, "member_events").isEmpty())
    assert collect_sorted_rows(output(spark, run, "member_events"), "seq", "name") == [
        (2, "joined")
    ]


def test_wall_clock_windows_keep_original_processing_time_on_replay(spark, source, run):
    write_landing_file(
        source, APP_EVENTS, [event(1, 0), event(2, 0), event(3, 0, guid=None)]
    )
    started_at = datetime.now(timezone.utc)
    windows = collect_sorted_rows(jobs.wall_clock_windows(spark, source, run))
    finished_at = datetime.now(timezone.utc)

    window_types = ["session", "sliding", "sliding", "sliding", "tumbling"]
    expected = [
        (window_type, *scope)
        for window_type in window_types
        for scope in (("all", 3), ("user", 2))
    ]
    assert [
        (window_type, scope, count) for window_type, scope, *_, count in windows
    ] == sorted(expected)
    assert all(
        start <= finished_at and end > started_at for *_, start, end, _ in windows
    )
    remove_last_commit(run.checkpoint)
    assert collect_sorted_rows(jobs.wall_clock_windows(spark, source, run)) == windows


def test_watched_file_is_rescanned_only_when_modified(spark, run, tmp_path):
    file = tmp_path / "my notes.txt"
    file.write_text("a\nb\n")
    jobs.rescan_changed_files(spark, file, run)
    jobs.rescan_changed_files(spark, file, run)
    file.write_text("a\nB\nc\n")
    lines = collect_sorted_rows(
        jobs.rescan_changed_files(spark, file, run), "scan_no", "line"
    )
    assert lines == [(0, "a"), (0, "b"), (2, "B"), (2, "a"), (2, "c")]


def test_crash_during_first_file_scan_produces_no_duplicates(spark, run, tmp_path):
    file = tmp_path / "notes.txt"
    file.write_text("a\n")
    jobs.rescan_changed_files(spark, file, run)
    remove_last_commit(run.checkpoint)
    assert collect_sorted_rows(jobs.rescan_changed_files(spark, file, run), "line") == [
        ("a",)
    ]


def test_out_of_order_batch_is_rejected_unless_allowed(spark, source, run):
    write_landing_file(source, APP_EVENTS, [event(5, 0)])
    write_landing_file(source, APP_EVENTS, [event(4, 0, guid=2)])
    run = replace(run, files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="out of order"):
        jobs.visitors_over_time(spark, source, run)
    visitors_df = jobs.visitors_over_time(
        spark, source, replace(run, allow_disorder=True)
    )
    assert collect_sorted_rows(visitors_df) == [(4, 2), (5, 1)]


def test_end_of_input_is_idempotent_and_rejects_new_data(spark, source, run):
    run = replace(run, end_of_input=True)
    write_landing_file(source, APP_EVENTS, [event(1, 0, "submitOrder")])
    for _ in range(2):
        assert jobs.unpaid_order_alerts(spark, source, run).count() == 1
    write_landing_file(source, APP_EVENTS, [event(2, 1, "payOrder")])
    with pytest.raises(StreamingQueryException, match="declared its end"):
        jobs.unpaid_order_alerts(spark, source, run)


def test_empty_landing_directory_returns_empty_result(spark, source, run):
    (source / "app_events.parquet").mkdir(parents=True)
    assert jobs.user_sessions(spark, source, run).isEmpty()
    write_landing_file(source, APP_EVENTS, [event(1, 0)])
    assert jobs.user_sessions(spark, source, run).count() == 1


def test_output_and_checkpoint_must_belong_to_same_streaming_run(
    spark, source, run, tmp_path
):
    write_landing_file(source, APP_EVENTS, [event(1, 0)])
    jobs.event_publish_log(spark, source, run)
    other_path = str(tmp_path / "other")
    for overrides in (
        {"checkpoint": other_path},
        {"output": f"{other_path}-output"},
        {"as_batch": True},
    ):
        with pytest.raises(ValueError, match="don't belong to one streaming run"):
            jobs.event_publish_log(spark, source, replace(run, **overrides))


def test_invalid_run_settings_are_rejected(spark, data, run):
    with pytest.raises(ValueError, match="keeps running"):
        replace(run, every=ONE_SECOND, end_of_input=True)
    with pytest.raises(ValueError, match="can't keep running"):
        jobs.member_tags(spark, data / "sf0.001", replace(run, every=ONE_SECOND))
    with pytest.raises(ValueError, match="misspelt"):
        jobs.user_sessions(
            spark, data / "sf0.001", replace(run, mirrors={"misspelt": ConsoleSink("")})
        )
