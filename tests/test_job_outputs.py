"""Tests for job side outputs, job options and columns the reference SQL can't express."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from rillwork import jobs
from rillwork.cli import main
from rillwork.jobs.visitors_sql import EXACT_PAGE_VISITORS
from rillwork.sinks.logs import UpsertLog
from rillwork.sources import tables
from rillwork.storage import Folder
from tests import awkward_tables
from tests.support import (
    write_landing_file,
    output,
    collect_sorted_rows,
    run_sql,
    second,
)

ROWS = awkward_tables.generate_tables(seed=4)
EVENTS_BY_SEQ = {event["seq"]: event for event in ROWS[tables.APP_EVENTS]}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> Path:
    source = tmp_path_factory.mktemp("awkward")
    for table, rows in ROWS.items():
        write_landing_file(source, table, rows)
    return source


def files(spark, run, name: str):
    return spark.read.parquet(f"{run.output}/{name}")


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (jobs.event_publish_log, "rec_value"),
        (jobs.event_key_value_cache, "json_value"),
        (jobs.event_side_outputs, "payload"),
    ],
)
def test_json_payload_matches_source_event(spark, awkward, job, column):
    payloads = collect_sorted_rows(
        job(spark, awkward).where(isnotnull(column)), "seq", column
    )
    json_fields = ["guid", "sessionId", "eventId", "timeStamp", "eventInfo"]
    columns = ["guid", "session_id", "event_name", "event_ts", "properties"]
    assert payloads
    for seq, payload in payloads:
        assert list(map(json.loads(payload).get, json_fields)) == list(
            map(EVENTS_BY_SEQ[seq].get, columns)
        )


def test_latest_event_upsert_preserves_properties_and_quarantines_null_keys(
    spark, awkward, run
):
    for seq, event_info in collect_sorted_rows(
        jobs.latest_event_upsert(spark, awkward, run), "seq", "event_info"
    ):
        assert (event_info and json.loads(event_info)) == EVENTS_BY_SEQ[seq][
            "properties"
        ]
    null_key_seqs = [
        (seq,) for seq, event in EVENTS_BY_SEQ.items() if event["guid"] is None
    ]
    assert (
        collect_sorted_rows(files(spark, run, "keyless_events"), "seq") == null_key_seqs
    )


def test_archived_and_incomplete_events_reconcile_with_input(spark, awkward, run):
    archived = collect_sorted_rows(
        jobs.event_archive_parquet(spark, awkward, run), "seq"
    )
    incomplete = collect_sorted_rows(files(spark, run, "incomplete_events"), "seq")
    assert sorted(archived + incomplete) == list(zip(EVENTS_BY_SEQ))
    schema = pq.read_schema(
        next(Path(run.output).glob("events/bucket=1970-01-01--00/*.parquet"))
    )
    assert not any(
        schema.field(name).nullable for name in ("guid", "event_name", "properties")
    )


@pytest.mark.parametrize("limit", [50_000, 2 * 2**20])
def test_json_files_roll_at_size_limit_with_variable_row_sizes(
    spark, source, run, limit
):
    notes = [{"note": "é" * (10_000 if seq % 4 == 0 else 5)} for seq in range(1000)]
    events = [
        {"seq": n, "arrived_at": second(0), "properties": props}
        for n, props in enumerate(notes)
    ]
    write_landing_file(source, tables.APP_EVENTS, events)
    archived_df = jobs.event_archive_json_lines(spark, source, run, file_bytes=limit)
    assert collect_sorted_rows(archived_df, "seq", "note") == [
        (n, props["note"]) for n, props in enumerate(notes)
    ]
    _, *rolled_sizes = sorted(
        file.stat().st_size for file in Path(run.output).glob("events/*/part-*")
    )
    assert 0.75 * limit < rolled_sizes[0] <= rolled_sizes[-1] <= limit


def test_csv_export_is_idempotent(spark, awkward, run):
    for _ in range(2):
        assert jobs.event_export_csv(spark, awkward, run).count() == len(EVENTS_BY_SEQ)
    assert spark.read.text(f"{run.output}/text").count() == len(EVENTS_BY_SEQ)


def test_routing_partitions_by_key_and_supports_custom_partitioner(spark, awkward, run):
    assignments = collect_sorted_rows(
        jobs.event_route_by_parity(spark, awkward), "rec_key", "partition_no"
    )
    assert len(set(assignments)) == len(dict(assignments)) and set(
        dict(assignments).values()
    ) <= {0, 1, 2}
    jobs.event_route_by_parity(
        spark, awkward, run, partitioner=lambda key, count: lit(count - 1)
    )
    partition_dirs = {
        "/".join(path.parts[-2:]) for path in Path(run.output).glob("records/*/*/*")
    }
    assert partition_dirs == {"topic=abcx/partition_no=2", "topic=abcy/partition_no=2"}


def test_exclusive_side_outputs_emit_each_event_once(spark, awkward):
    routed_df = jobs.event_side_outputs(spark, awkward, exclusive=True)
    assert collect_sorted_rows(routed_df, "seq") == list(zip(EVENTS_BY_SEQ))


def test_events_with_key_and_timestamp_are_either_late_or_accepted(spark, awkward, run):
    late = collect_sorted_rows(jobs.late_event_diversion(spark, awkward, run), "seq")
    accepted = collect_sorted_rows(output(spark, run, "accepted_events"), "seq")
    expected = [
        (seq,)
        for seq, row in EVENTS_BY_SEQ.items()
        if None not in (row["guid"], row["event_ts"])
    ]
    assert sorted(late + accepted) == expected


@pytest.mark.parametrize(
    ("spread", "channels"), [("key", 1), ("random", 4), ("none", 1)]
)
def test_prefix_routing_channel_count_by_partitioning_strategy(
    spark, source, run, spread, channels
):
    write_landing_file(
        source,
        tables.TEXT_LINES,
        [{"seq": n, "feed": "codes", "line": "Bx"} for n in range(99)],
    )
    assert jobs.code_prefix_routing(spark, source, run, spread=spread).count() == 99
    assert len(list(Path(run.output).glob("codes/channel=*"))) == channels


def test_random_draws_are_uniform_and_deterministic_and_select_best_copy(
    spark, source, run
):
    profiles = [
        {"seq": n, "arrived_at": second(0), "guid": n, "gender": "fm"[n]}
        for n in (0, 1)
    ]
    write_landing_file(source, tables.USER_UPDATES, profiles)
    counts = [(0, 90_000), (1, 5), (2, 3)]
    write_landing_file(
        source,
        tables.EVENT_COUNTS,
        [
            {"seq": guid, "arrived_at": second(3600), "guid": guid, "cnt": n}
            for guid, n in counts
        ],
    )

    result_df = jobs.enrich_and_rank_events(
        spark, source, replace(run, end_of_input=True)
    )

    copies = collect_sorted_rows(result_df, "seq", "copy_no", "draw", "is_best")
    assert [row[:2] for row in copies] == [
        (seq, n + 1) for seq, cnt in counts for n in range(cnt)
    ]
    draw_counts = Counter(draw for _, _, draw, _ in copies)
    assert set(draw_counts) == set(range(10, 100)) and all(
        850 < n < 1150 for n in draw_counts.values()
    )
    best_copies = [
        max((c for c in copies if c[0] == seq), key=lambda c: (c[2], -c[1]))
        for seq in (0, 1)
    ]
    assert [copy for copy in copies if copy[3]] == best_copies
    best_by_user_df = output(spark, run, "best_by_user")
    assert collect_sorted_rows(best_by_user_df, "guid", "copy_no") == [
        copy[:2] for copy in best_copies
    ]
    assert list(Path(run.output).glob("unmatched/*/bucket=1970-01-01--01/*.parquet"))
    assert collect_sorted_rows(
        jobs.enrich_and_rank_events(spark, source)
    ) == collect_sorted_rows(result_df)


def test_visitor_estimates_are_within_tolerance_and_view_counts_are_exact(
    spark, source
):
    visitor_counts = {f"page {size}": size for size in (1, 10, 300, 2_000, 40_000)}
    views = [
        (page, user << 33)
        for page, size in visitor_counts.items()
        for user in range(size)
    ]
    views = views + views[::3] + [(None, None)]
    rows = [
        {"event_name": "pageload", "page_id": page, "guid": guid}
        for page, guid in views
    ]
    write_landing_file(source, tables.APP_EVENTS, rows)

    estimates = collect_sorted_rows(jobs.page_visitors_estimate(spark, source))

    exact = collect_sorted_rows(run_sql(source, EXACT_PAGE_VISITORS))
    assert estimates == [
        (page, count, pytest.approx(n, rel=0.04)) for page, count, n in exact
    ]


def test_strict_ingest_also_rejects_incomplete_records(spark, awkward, run):
    status_counts = Counter(
        collect_sorted_rows(
            jobs.click_log_ingest(spark, awkward, run, strict=True), "status"
        )
    )
    assert (
        collect_sorted_rows(output(spark, run, "click_events"), "status")
        == [("ok",)] * status_counts["ok",]
    )
    raw_records = {
        (r["partition_no"], r["offset_no"], r["rec_value"])
        for r in ROWS[tables.CLICK_LOG]
    }
    rejected_df = output(spark, run, "rejected_records")
    assert (
        set(collect_sorted_rows(rejected_df, "partition_no", "offset_no", "rec_value"))
        < raw_records
    )
    assert set(collect_sorted_rows(rejected_df, "status")) == {
        ("incomplete",),
        ("malformed",),
    }


@pytest.mark.parametrize(
    ("start", "expected"),
    [("latest", [(0, 2), (2, 0)]), ({0: 1}, [(0, 1), (0, 2), (1, 0), (2, 0)])],
)
def test_ingest_respects_starting_offsets(spark, source, run, start, expected):
    for offsets in ([(0, 0), (0, 1), (1, 0)], [(0, 2), (2, 0)]):
        write_landing_file(
            source,
            tables.CLICK_LOG,
            [{"partition_no": p, "offset_no": n} for p, n in offsets],
        )
        records_df = jobs.click_log_ingest(spark, source, run, start=start)
    assert collect_sorted_rows(records_df, "partition_no", "offset_no") == expected


def test_backfill_reads_offset_range(spark, awkward):
    records_df = jobs.click_log_backfill(
        spark, awkward, start={0: 1, 1: 116}, stop={0: 6, 2: 50}
    )
    assert collect_sorted_rows(records_df, "partition_no", "offset_no") == [
        (0, 2),
        (0, 4),
        (1, 116),
        (1, 118),
    ]


@pytest.mark.parametrize(
    ("job", "table", "feed", "good_line"),
    [
        (jobs.action_lines_ingest, tables.TEXT_LINES, "actions", "1,a,2,p,3"),
        (jobs.hourly_orders_commit, tables.TEXT_LINES, "orders", "u,1,2025-05-12,08"),
        (jobs.quoted_csv_load, tables.TEXT_LINES, "people", "1,|a|,2"),
        (jobs.friend_stats_by_gender, tables.FRIEND_LINES, None, '{"friends": []}'),
    ],
)
def test_rejected_lines_are_stored_unmodified(
    spark, source, run, job, table, feed, good_line
):
    lines = [good_line, f" {good_line},"]
    rows = [{"seq": seq, "line": line} for seq, line in enumerate(lines)]
    write_landing_file(
        source, table, [row | {"feed": feed, "arrived_at": second(0)} for row in rows]
    )
    job(spark, source, run)
    assert collect_sorted_rows(files(spark, run, "rejected_lines"), "seq", "line") == [
        (1, lines[1])
    ]


def test_accepted_and_rejected_bid_counts_reconcile_with_input(spark, awkward, run):
    accepted_count = (
        jobs.bid_turnover_tumbling(spark, awkward, run).agg(F.sum("bid_cnt")).first()[0]
    )
    assert accepted_count + files(spark, run, "rejected_bids").count() == len(
        ROWS[tables.BIDS]
    )


def test_partition_is_committed_only_after_delay_is_exceeded(spark, source, run):
    success_marker = Path(run.output, "orders/dt=2025-05-12/hour=08/_SUCCESS")
    order = "u,1,2025-05-12,08"
    for lines, is_committed in [
        ({0: order, 3600: order}, False),
        ({3600.001: "bad"}, True),
    ]:
        rows = [
            {"feed": "orders", "arrived_at": second(t), "line": lines[t]} for t in lines
        ]
        write_landing_file(source, tables.TEXT_LINES, rows)
        summary_df = jobs.hourly_orders_commit(spark, source, run)
        assert collect_sorted_rows(summary_df, "order_count", "committed") == [
            (2, is_committed)
        ]
        assert success_marker.exists() == is_committed


def test_filtered_out_rank_emits_tombstone(spark, source, run):
    for seq, age in enumerate([31, 40]):
        write_landing_file(
            source, tables.USER_UPDATES, [{"seq": seq, "gender": "f", "age": age}]
        )
    jobs.oldest_users_odd_age_max(spark, source, replace(run, files_per_batch=1))
    records = collect_sorted_rows(
        files(spark, run, "odd_age_log"), "batch", "rec_key", "rec_value"
    )
    assert records == [
        (0, "f,1", "f,1,0,,,31"),
        (1, "f,1", None),
        (1, "f,2", "f,2,0,,,31"),
    ]


def test_leaderboard_changelog_retracts_deleted_leader(spark, source, run):
    for change_no, (op, name, score) in enumerate(
        [("c", "A", 5), ("c", "B", 9), ("d", "B", 9)]
    ):
        change = {"change_no": change_no, "op": op, "score_id": score}
        row = {"name": name, "gender": "f", "score": score}
        write_landing_file(source, tables.SCORE_CHANGES, [change | {"after_row": row}])
    jobs.score_leaderboard_sync(
        spark, source, replace(run, files_per_batch=2), changelog=True
    )
    assert collect_sorted_rows(
        files(spark, run, "leaderboard_changes"), "batch", "rn", "kind", "name"
    ) == [
        (0, 1, "+I", "B"),
        (0, 2, "+I", "A"),
        (1, 1, "+U", "A"),
        (1, 1, "-U", "B"),
        (1, 2, "-D", "A"),
    ]


def test_joined_users_upsert_log_matches_table(spark, awkward, run):
    users_df = jobs.user_name_join_sync(spark, awkward, run)
    log = UpsertLog(
        Folder(spark, f"{run.output}/users_log"),
        ["guid"],
        users_df.schema.toDDL(),
        "csv",
    )
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(users_df)


def test_cogroup_writes_matched_pairs_to_side_output(spark, awkward, run):
    matched_df = jobs.arrival_window_cogroup(spark, awkward, run).where(
        isnotnull("update_seq")
    )
    assert (
        collect_sorted_rows(files(spark, run, "pairs"), *matched_df.columns)
        == collect_sorted_rows(matched_df)
        != []
    )


def test_person_log_is_registered_in_catalog(spark, awkward, run):
    for _ in range(2):
        persons_df = jobs.person_catalog_table(spark, awkward, run, database="forms")
    table_names = {
        table.name
        for table in spark.catalog.listTables("forms")
        if not table.isTemporary
    }
    assert table_names == {"person_records", "persons", "person_ages"}
    assert collect_sorted_rows(spark.table("forms.person_ages")) == collect_sorted_rows(
        persons_df, "id", "name", "age"
    )


def test_event_history_supports_custom_key_column(spark, source):
    rows = [
        {"seq": n, "guid": n % 2, "event_name": name} for n, name in enumerate("abc")
    ]
    write_landing_file(source, tables.APP_EVENTS, rows)
    history_df = jobs.session_event_history(spark, source, key="guid")
    assert collect_sorted_rows(history_df) == [
        (0, 0, "a", 1),
        (1, 1, "b", 1),
        (2, 0, "ac", 2),
    ]


def test_cli_runs_job_with_options(spark, source, run, capsys):
    write_landing_file(
        source, tables.TEXT_LINES, [{"feed": "chat", "line": "to be TO"}]
    )
    path_args = [
        "--source",
        str(source),
        "--output",
        run.output,
        "--checkpoint",
        run.checkpoint,
    ]
    main(
        [
            "word_count_stream",
            *path_args,
            "--as-batch",
            "--preview",
            "words",
            "--show",
            "5",
        ]
    )
    stdout = capsys.readouterr().out
    assert "words> batch 0" in stdout and "|  TO|  2|" in stdout


def test_cli_prints_help_for_every_job(capsys):
    for args in [[], *zip(jobs.__all__)]:
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    assert "--close-after" in capsys.readouterr().out
