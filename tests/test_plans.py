"""Tests for query plan properties that determine performance at scale."""

import pytest

from rillwork import jobs
from rillwork.sinks.tables import AppendTable
from rillwork.sources.tables import APP_EVENTS
from tests.support import (
    assert_matches_sql,
    write_landing_file,
    get_query_plan,
    get_reference_sql,
)


@pytest.fixture
def plan(spark, data, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")
    return lambda job: get_query_plan(job(spark, data / "sf0.001"))


@pytest.fixture
def batch_plan(spark, data, monkeypatch):
    """Provide a function that verifies a streaming job's output and returns its only batch's plan."""
    plans, original_write = [], AppendTable.write

    def capture_plan_and_write(table, df, batch_id):
        plans.append(get_query_plan(df))
        original_write(table, df, batch_id)

    def get_batch_plan(job, source=data / "sf0.001"):
        assert_matches_sql(job(spark, source), source, get_reference_sql(job))
        (captured_plan,) = plans
        return captured_plan

    monkeypatch.setattr(AppendTable, "write", capture_plan_and_write)
    return get_batch_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    (scan,) = [
        line for line in plan(jobs.event_hour_grid).splitlines() if "FileScan" in line
    ]
    assert "In(event_name" in scan.partition("PushedFilters")[2]
    assert "ReadSchema: struct<event_name:string,event_ts:bigint>" in scan


def test_audience_event_filter_is_pushed_down(plan):
    assert "Or(EqualTo(event_name,addcart)" in plan(jobs.audience_membership)


@pytest.mark.parametrize("job", [jobs.friend_pairs, jobs.person_catalog_table])
def test_json_is_parsed_once_for_multiple_fields(plan, job):
    assert plan(job).count("parseJson") == 1


def test_orders_are_partially_aggregated_before_shuffle(plan):
    fact_plan = plan(jobs.converted_revenue_by_hour).partition("BroadcastExchange")[0]
    assert "Exchange" not in fact_plan.partition("partial_sum")[2]


def test_table_function_avoids_python_execution_and_shuffle(plan):
    assert not any(
        node in plan(jobs.member_phone_numbers) for node in ("Python", "Exchange")
    )


def test_page_events_are_preaggregated_before_first_shuffle_and_windowed_after_last(
    batch_plan,
):
    post_shuffle, *_, pre_shuffle = batch_plan(jobs.page_top_events_sliding).split(
        "Exchange"
    )
    assert "partial_sum" in pre_shuffle and "Generate" not in pre_shuffle
    assert "Generate" in post_shuffle and "row_number" in post_shuffle


def test_eviction_shuffles_low_volume_windows_once(batch_plan, source):
    write_landing_file(
        source, APP_EVENTS, ({"guid": n % 50, "event_ts": n * 100} for n in range(2000))
    )
    assert batch_plan(jobs.evicted_window_counts, source).count("Exchange") == 1


def test_eviction_preaggregates_hot_window_before_shuffle(batch_plan, source):
    event_names = ["search", "e0x", None]
    baseline_events = [
        {"guid": n % 50, "event_ts": n * 100, "duration_ms": n} for n in range(2000)
    ]
    burst_events = [
        {
            "guid": 7,
            "event_ts": n % 20 * 1000,
            "event_name": event_names[n % 3],
            "duration_ms": n,
        }
        for n in range(500)
    ]
    write_landing_file(
        source,
        APP_EVENTS,
        [*baseline_events, *burst_events, {"guid": 7}, {"event_ts": 0}],
    )
    plan = batch_plan(jobs.evicted_window_counts, source)
    assert "Union" in plan and "partial_sum" in plan.rpartition("Exchange")[2]
