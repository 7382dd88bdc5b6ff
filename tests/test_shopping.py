"""Tests for ad click attribution with TTL refresh on read, and timer-based cart reminders."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import input_file_name

from rillwork import jobs
from rillwork.jobs.shopping import CartReminder
from rillwork.sources.tables import APP_EVENTS
from tests.support import (
    remove_last_commit,
    write_landing_file,
    collect_sorted_rows,
    second,
    state,
)


def event(
    seq: int, time: float, event_name: str | None = None, session: str = "s"
) -> dict:
    payload = {
        "event_name": event_name,
        "properties": {"adId": f"ad {seq}", "itemId": f"item {seq}"},
    }
    return {"seq": seq, "arrived_at": second(time), "session_id": session, **payload}


@pytest.mark.parametrize(("prolong", "third"), [(True, "ad 1"), (False, None)])
def test_read_refreshes_click_ttl_unless_expired(spark, source, run, prolong, third):
    write_landing_file(source, APP_EVENTS, [event(1, 0, "adClick"), event(2, 3.999)])
    jobs.ad_click_attribution(spark, source, run, prolong=prolong)
    assert state(spark, run, "clicks").count() == 1
    write_landing_file(source, APP_EVENTS, [event(3, 7), event(4, 11), event(5, 11)])
    attributed_df = jobs.ad_click_attribution(spark, source, run, prolong=prolong)
    assert collect_sorted_rows(attributed_df, "seq", "ad_id") == [
        (2, "ad 1"),
        (3, third),
        (4, None),
        (5, None),
    ]
    assert state(spark, run, "clicks").isEmpty()


def test_item_timers_survive_restarts_and_fire_when_other_sessions_advance_time(
    spark, source, run
):
    def run_and_collect_reminders(*events: dict, **run_overrides) -> list[tuple]:
        write_landing_file(source, APP_EVENTS, events)
        return collect_sorted_rows(
            jobs.cart_reminders(spark, source, replace(run, **run_overrides))
        )

    cart_events = [
        event(1, 0, "addcart"),
        event(2, 0, "addcart"),
        event(3, 10, "addcart"),
    ]
    assert run_and_collect_reminders(*cart_events) == []
    remove_last_commit(run.checkpoint)
    fired_reminders = [(seq, "s", f"item {seq}", second(30), 3) for seq in (1, 2)]
    assert run_and_collect_reminders(event(4, 30, session="other")) == fired_reminders
    assert run_and_collect_reminders(event(5, 39.999, "submitOrder")) == fired_reminders
    assert state(spark, run, "reminders").isEmpty()
    last_reminder = (6, "s", "item 6", second(80), 1)
    assert run_and_collect_reminders(event(6, 50, "addcart"), end_of_input=True) == [
        *fired_reminders,
        last_reminder,
    ]


def test_hot_session_reminders_are_distributed_across_tasks(spark, source, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_landing_file(
        source, APP_EVENTS, [event(n, n, "addcart") for n in range(4000)]
    )
    reminders_df = jobs.cart_reminders(spark, source)
    assert collect_sorted_rows(reminders_df, "seq", "cart_size") == [
        (n, min(n + 30, 4000)) for n in range(4000)
    ]
    counts_by_file_df = (
        reminders_df.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(collect_sorted_rows(counts_by_file_df, "count")) < (2000,)


@pytest.mark.parametrize("seconds", [0, 30])
def test_micro_batch_reminders_match_row_by_row_processing(spark, source, run, seconds):
    rng = random.Random(0)
    delay = timedelta(seconds=seconds)
    event_names = ["addcart"] * 12 + ["submitOrder", "search"]
    events = [
        event(n, n // 3 * 5, rng.choice(event_names), rng.choice("aabc"))
        for n in range(300)
    ]
    for start in range(0, 300, 100):
        write_landing_file(source, APP_EVENTS, events[start : start + 100])
    expected = collect_sorted_rows(
        jobs.cart_reminders(spark, source, logic=CartReminder(delay))
    )
    micro_batch_run = replace(run, files_per_batch=1, end_of_input=True)
    assert (
        expected
        and collect_sorted_rows(
            jobs.cart_reminders(spark, source, micro_batch_run, wait=delay)
        )
        == expected
    )
