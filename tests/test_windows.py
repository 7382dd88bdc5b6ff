"""Tests for time window, session and expiry operators using hand-computed cases."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    session_window,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from rillwork.frames import sum_by
from rillwork.operators.expiry import with_unexpired_values, find_timed_out_requests
from rillwork.operators.sessions import sessions
from rillwork.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    SPAN,
    assign_windows_by_panes,
    cumulate,
    aggregate_with_eviction,
    window_aggregate,
    assign_windows,
)
from rillwork.plans.hot_keys import key_hash
from tests.support import create_df, collect_sorted_rows, second


def seconds(count: float) -> timedelta:
    return timedelta(seconds=count)


def create_readings_df(spark, *rows: tuple):
    numbered_rows = [(n, second(time), value) for n, (time, value) in enumerate(rows)]
    return create_df(spark, numbered_rows, "seq int, time timestamp, value bigint")


def test_sliding_windows_are_start_inclusive_and_end_exclusive(spark):
    df = create_readings_df(spark, (-0.001, 1), (0, 10), (10, 100))
    totals_df = window_aggregate(
        df, [], "time", {"sum": F.sum("value")}, seconds(20), seconds(10)
    )
    expected = [(-20, 1), (-10, 11), (0, 110), (10, 100)]
    assert collect_sorted_rows(totals_df, "window_start", "sum") == [
        (second(t), total) for t, total in expected
    ]


@pytest.mark.parametrize(("size", "slide"), [(30, 5), (45, 10)])
def test_pane_aggregation_matches_per_row_window_assignment(spark, size, slide):
    df = create_readings_df(spark, *((time * 0.7, time) for time in range(-60, 60)))
    aggregate = sum_by(WINDOW_BOUND_COLUMNS, "value")
    window_args = ("time", seconds(size), seconds(slide))
    expected = collect_sorted_rows(aggregate(assign_windows(df, *window_args)))
    assert (
        collect_sorted_rows(
            aggregate(assign_windows_by_panes(df, *window_args, aggregate))
        )
        == expected
    )


@pytest.mark.parametrize(("size", "slide"), [(30, 10), (45, 10), (10, 10)])
def test_pane_partitioning_keeps_each_window_in_one_span(spark, size, slide):
    # Cover null keys, timestamps and values, duplicate rows, and several spans on either side of the epoch.
    rows = [
        (key, second(time), None if time % 5 == 0 else time)
        for key in (None, "", "a", "a")
        for time in range(-3000, 3000, 7)
    ]
    df = create_df(
        spark, [*rows, ("a", None, 1)], "key string, time timestamp, value bigint"
    )
    aggregate = sum_by(["key", *WINDOW_BOUND_COLUMNS], "value")
    window_args = ("time", seconds(size), seconds(slide))
    partitioned_df = assign_windows_by_panes(
        df, *window_args, aggregate, gather_by=["key"]
    )
    span_totals_df = sum_by(["key", *WINDOW_BOUND_COLUMNS, SPAN], "value")(
        partitioned_df
    )
    assert collect_sorted_rows(span_totals_df.drop(SPAN)) == collect_sorted_rows(
        aggregate(assign_windows(df, *window_args))
    )


def test_pane_partitioning_distributes_hot_key_and_preaggregates_bursts(spark):
    time = timestamp_seconds(when(col("id") % 2 == 0, 0).otherwise(col("id")))
    df = spark.range(100_000).select(lit("a").alias("key"), time.alias("time"), "id")
    aggregate = sum_by(["key", *WINDOW_BOUND_COLUMNS], "id")
    partitioned_df = assign_windows_by_panes(
        df, "time", seconds(30), seconds(10), aggregate, gather_by=["key"]
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            partitioned_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        sum(partition_sizes) == 3 * 10_000
        and max(partition_sizes) < sum(partition_sizes) / 8
    )


def test_cumulate_fills_empty_steps_and_resets_each_period(spark):
    df = create_readings_df(spark, (10, 1), (35, 2), (40, 4))
    steps_df = window_aggregate(df, [], "time", {"value": F.sum("value")}, seconds(10))
    totals_df = cumulate(steps_df, [], ["value"], seconds(10), seconds(40))
    expected = [(0, 20, 1), (0, 30, 1), (0, 40, 3)] + [
        (40, end, 4) for end in (50, 60, 70, 80)
    ]
    assert collect_sorted_rows(totals_df) == [
        (second(start), second(end), total) for start, end, total in expected
    ]
    with pytest.raises(ValueError, match="whole number of steps"):
        cumulate(steps_df, [], ["value"], seconds(10), seconds(45))


def test_sessions_match_spark_session_window(spark):
    rng = random.Random(3)
    df = create_readings_df(
        spark, *((rng.randrange(-300, 300), n % 3) for n in range(400))
    )
    actual_df = sessions(df, ["value"], "time", seconds(5), {"count": lit(1)})
    expected_df = df.groupBy("value", session_window("time", "5 seconds")).count()
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.select("value", "session_window.*", "count")
    )


def test_row_evicted_by_predicate_still_sets_cutoff(spark):
    df = assign_windows(
        create_readings_df(spark, (5, 1), (5.001, 2), (15, -1)), "time", seconds(30)
    )
    result_df = aggregate_with_eviction(
        df, [], "time", seconds(10), col("value") < 0, {"sum": col("value")}
    )
    assert collect_sorted_rows(result_df, "kept_count", "evicted_count", "sum") == [
        (1, 2, 2)
    ]


@pytest.mark.parametrize("hot_count", [None, 0, 1, 3])
def test_eviction_result_is_independent_of_hot_keys(spark, hot_count):
    rows_with_duplicates = [
        (1, 1),
        (1, 1),
        (12, 2),
        (12, 2),
        (12, None),
        (12, -1),
        (20, -1),
    ]
    df = create_readings_df(
        spark, *rows_with_duplicates, (31, None), (31, None), (65, -1)
    )
    df = assign_windows(
        df.withColumn("key", lit(None).cast("long")), "time", seconds(30)
    )
    hashes = collect_sorted_rows(
        df.select(key_hash(["key", *WINDOW_BOUND_COLUMNS])).distinct()
    )
    hot_hashes = (
        None if hot_count is None else [value for (value,) in hashes[:hot_count]]
    )
    eviction_args = (
        "time",
        seconds(10),
        col("value") < 0,
        {"sum": col("value")},
        hot_hashes,
    )
    assert collect_sorted_rows(
        aggregate_with_eviction(df, ["key"], *eviction_args)
    ) == [
        (None, second(0), second(30), 3, 4, 4),
        (None, second(30), second(60), 2, 0, None),
        (None, second(60), second(90), 0, 1, None),
    ]
    assert (
        collect_sorted_rows(
            aggregate_with_eviction(df.limit(0), ["key"], *eviction_args)
        )
        == []
    )


def test_values_expire_individually_across_bucket_boundaries(spark):
    df = create_readings_df(
        spark, (60, 1), (63.5, 2), (64, 3), (64, 4), (67.499, 5), (200, 6)
    )
    unexpired_df = with_unexpired_values(
        df, [], "time", "seq", "value", seconds(4), "live"
    )
    expected = [[1], [1, 2], [2, 3], [2, 3, 4], [2, 3, 4, 5], [6]]
    assert collect_sorted_rows(unexpired_df, "seq", "live") == list(enumerate(expected))


def test_response_matches_only_latest_request_before_timeout(spark):
    request, response = 0, 1
    df = create_readings_df(
        spark,
        (0, response),
        (1, request),
        (2, request),
        (2, response),
        (3, response),
        (9, request),
    )
    df = df.union(create_readings_df(spark, (39, response)))
    timed_out_df = find_timed_out_requests(
        df, [], "time", "seq", col("value") == response, seconds(30)
    )
    assert collect_sorted_rows(timed_out_df, "seq", "deadline") == [
        (1, second(31)),
        (5, second(39)),
    ]
