"""Test that events count if their window fits the timestamp range and are quarantined otherwise."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import unix_millis

from rillwork import Run, jobs
from rillwork.sources.tables import (
    APP_EVENTS,
    CLICK_LOG,
    FX_ORDERS,
    RATE_CHANGES,
    USER_UPDATES,
)
from tests.support import write_landing_file, output, collect_sorted_rows, second

MAX_TIMESTAMP_MS = 2**63 // 1000
DISTANT_TIMES_MS = [-91 * 10**14, 91 * 10**14]
BOUNDARY_TIMES_MS = [-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS - 500]
OUT_OF_RANGE_TIMES_MS = [-(2**63), 1747 * 10**15, 2**63 - 501]

WINDOW_JOBS = [
    "ad_click_through",
    "ad_window_full_join",
    "ad_window_join",
    "ads_clicked_in_window",
    "ads_unclicked_in_window",
    "cart_windows_on_time",
    "city_top_pages",
    "evicted_window_counts",
    "late_event_diversion",
    "late_window_firings",
    "longest_actions_sliding",
    "marker_window_firings",
    "page_top_events_sliding",
    "site_busy_periods",
    "user_activity_sliding",
    "user_sessions",
    "user_window_trails",
]


def write_events(
    source: Path, times: list[int], event_offsets_ms: dict[str, int]
) -> None:
    """Write one event per base time and event name, adding that name's offset in milliseconds."""
    common_fields = {
        "arrived_at": second(0),
        "guid": 1,
        "page_id": "p",
        "duration_ms": 1,
    }
    events = [
        common_fields
        | {
            "event_name": name,
            "event_ts": time + offset_ms,
            "properties": {"adId": "x"},
        }
        for time in times
        for name, offset_ms in event_offsets_ms.items()
    ]
    write_landing_file(
        source, APP_EVENTS, [event | {"seq": seq} for seq, event in enumerate(events)]
    )


def test_interval_join_matches_clicks_to_impressions_at_extreme_times(spark, source):
    times = sorted([*DISTANT_TIMES_MS, *BOUNDARY_TIMES_MS, *OUT_OF_RANGE_TIMES_MS])
    write_events(source, times, {"adShow": 0, "adClick": 500})
    joined_df = jobs.ad_click_interval_join(spark, source)
    assert collect_sorted_rows(joined_df, "show_ts", "delay_ms") == [
        (time, 500) for time in times
    ]


def test_computes_hour_of_day_for_extreme_times(spark, source):
    write_events(
        source, [-(2**63), -1, 91 * 10**14, 1747 * 10**15, 2**63 - 1], {"addcart": 0}
    )
    hourly_counts_df = jobs.event_hour_grid(spark, source).where("event_count > 0")
    assert collect_sorted_rows(hourly_counts_df, "hour_of_day", "event_count") == [
        (1, 1),
        (7, 1),
        (9, 1),
        (16, 1),
        (23, 1),
    ]


def test_event_near_max_timestamp_is_counted_in_representable_windows(
    spark, source, run
):
    last_window_start = MAX_TIMESTAMP_MS // 10_000 * 10_000 - 30_000
    write_events(
        source,
        [last_window_start + 9999, last_window_start + 10_000, 2**63 - 1],
        {"search": 0},
    )
    windows_df = jobs.user_activity_sliding(spark, source, run)
    counts_df = windows_df.select(
        (unix_millis("window_start") - last_window_start), "event_count"
    )
    assert collect_sorted_rows(counts_df) == [(-20_000, 1), (-10_000, 2), (0, 2)]
    quarantined_df = spark.read.parquet(f"{run.output}/unwindowed")
    assert collect_sorted_rows(quarantined_df) == [
        (1, last_window_start + 10_000),
        (2, 2**63 - 1),
    ]


@pytest.mark.parametrize("as_batch", [True, False])
@pytest.mark.parametrize("name", WINDOW_JOBS)
def test_quarantines_only_events_with_out_of_range_windows(together, name, as_batch):
    def check(spark, folder: Path, name: str, as_batch: bool) -> None:
        source = folder / "source"
        event_offsets_ms = {"adShow": 0, "adClick": 0, "addcart": 0, "pageload": 0}
        write_events(
            source,
            [
                *DISTANT_TIMES_MS,
                *BOUNDARY_TIMES_MS,
                *OUT_OF_RANGE_TIMES_MS,
                *DISTANT_TIMES_MS,
            ],
            event_offsets_ms,
        )
        write_landing_file(source, USER_UPDATES, [])
        run = Run(
            f"{folder}/output",
            f"{folder}/checkpoint",
            end_of_input=True,
            as_batch=as_batch,
        )
        result = getattr(jobs, name)(spark, source, run).toArrow()
        assert (result.num_rows > 0) == (name != "ads_unclicked_in_window")
        quarantined_rows = collect_sorted_rows(
            spark.read.parquet(f"{run.output}/unwindowed"), "event_ts"
        )
        assert {time for (time,) in quarantined_rows} - set(BOUNDARY_TIMES_MS) == set(
            OUT_OF_RANGE_TIMES_MS
        )

    together(check)


def test_quarantines_cart_adds_and_orders_with_out_of_range_windows(
    spark, source, run, tmp_path
):
    times = [DISTANT_TIMES_MS[1], OUT_OF_RANGE_TIMES_MS[1]]
    cart_events = [f'{{"eventId": "addcart", "eventTs": {time}}}' for time in times]
    write_landing_file(
        source,
        CLICK_LOG,
        [{"offset_no": n, "rec_value": event} for n, event in enumerate(cart_events)],
    )
    assert (
        jobs.clickstream_dashboard(spark, source, run)
        .where("metric = 'cart_adds'")
        .count()
        == 2
    )
    assert collect_sorted_rows(
        output(spark, run, "unwindowed"), "offset_no", "event_ts"
    ) == [(1, OUT_OF_RANGE_TIMES_MS[1])]

    write_landing_file(
        source, FX_ORDERS, [{"price": 1.0, "order_time": time} for time in times]
    )
    write_landing_file(source, RATE_CHANGES, [])
    report_run = Run(f"{tmp_path}/report", f"{tmp_path}/unused")
    assert collect_sorted_rows(
        jobs.converted_revenue_by_hour(spark, source, report_run), "order_count"
    ) == [(1,)]
    quarantined_df = spark.read.parquet(f"{report_run.output}/unwindowed")
    assert collect_sorted_rows(quarantined_df, "order_time") == [
        (OUT_OF_RANGE_TIMES_MS[1],)
    ]


def test_as_of_join_buffers_orders_beyond_max_timestamp(spark, source, run):
    write_landing_file(
        source,
        RATE_CHANGES,
        [{"change_no": 1, "op": "c", "currency": "EUR", "update_time": 0}],
    )
    write_landing_file(
        source,
        FX_ORDERS,
        [{"currency": "EUR", "order_time": time} for time in OUT_OF_RANGE_TIMES_MS],
    )
    enriched_df = jobs.orders_with_rate_as_of(
        spark, source, run, settle=timedelta(seconds=1)
    )
    assert collect_sorted_rows(enriched_df, "order_time") == [
        (OUT_OF_RANGE_TIMES_MS[0],)
    ]
