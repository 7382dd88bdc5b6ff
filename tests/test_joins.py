"""Check time-based, as-of and salted joins against naive reference implementations."""

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from rillwork.operators.as_of import as_of_join
from rillwork.operators.joins import (
    flag_followed_within,
    interval_join,
    not_in_window,
    window_join,
)
from rillwork.plans.broadcast import get_broadcast_threshold, count_if_broadcastable
from rillwork.plans.salting import lookup_join, pair_join
from rillwork.sources.tables import APP_EVENTS
from tests.support import (
    create_df,
    in_order,
    write_landing_file,
    get_query_plan,
    collect_sorted_rows,
    second,
)

TIME_COLUMNS = ("left_time", "right_time")
TEN_SECONDS = timedelta(seconds=10)


def sample(num_rows: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, rng.choice([1, 1, 2, None]), rng.randrange(-40, 40))
        for n in range(num_rows)
    ]


def create_join_input(spark, prefix: str, rows: list[tuple]):
    timestamped_rows = [
        (n, key, None if time is None else second(time)) for n, key, time in rows
    ]
    return create_df(
        spark, timestamped_rows, f"{prefix}_id int, key int, {prefix}_time timestamp"
    )


@pytest.mark.parametrize(
    ("lower", "upper"), [(0, 2), (-3, 3), (2, 7), (-5, -1), (0, 0)]
)
def test_interval_join_bounds_are_inclusive(spark, lower, upper):
    left, right = sample(60, 1), sample(60, 2)
    bounds = timedelta(seconds=lower), timedelta(seconds=upper)
    input_dfs = create_join_input(spark, "left", left), create_join_input(
        spark, "right", right
    )
    assert collect_sorted_rows(
        interval_join(*input_dfs, ["key"], TIME_COLUMNS, *bounds), "left_id", "right_id"
    ) == [
        (left_id, right_id)
        for left_id, left_key, left_time in left
        for right_id, right_key, right_time in right
        if left_key is not None
        and left_key == right_key
        and lower <= right_time - left_time <= upper
    ]


def test_flag_followed_within_matches_pairwise_reference(spark):
    left, right = sample(150, 3), sample(30, 4)
    input_dfs = create_join_input(spark, "left", left), create_join_input(
        spark, "right", right
    )
    flagged_df = flag_followed_within(
        *input_dfs, ["key"], TIME_COLUMNS, timedelta(seconds=3), "followed"
    )
    assert collect_sorted_rows(flagged_df, "left_id", "followed") == [
        (
            n,
            key is not None
            and any(k == key and 0 <= t - time <= 3 for _, k, t in right),
        )
        for n, key, time in left
    ]


@pytest.mark.parametrize(
    ("how", "keys"),
    [
        ("inner", [1, 1]),
        ("left", [None, 1, 1, 2]),
        ("right", [None, 1, 1, 2]),
        ("full", [None, None, 1, 1, 2, 2]),
        ("left_semi", [1]),
        ("left_anti", [None, 2]),
    ],
)
def test_window_join_does_not_match_across_window_boundaries(spark, how, keys):
    left_df = create_join_input(spark, "left", [(0, 1, 0), (1, 2, 9.999), (2, None, 5)])
    right_df = create_join_input(
        spark, "right", [(0, 1, 9), (1, 1, 3), (2, 2, 10), (3, None, 5)]
    )
    joined_df = window_join(left_df, right_df, ["key"], TIME_COLUMNS, TEN_SECONDS, how)
    assert collect_sorted_rows(joined_df, "key") == list(zip(keys))


@pytest.mark.parametrize(
    ("join", "expected"),
    [
        (partial(interval_join, lower=timedelta(0), upper=TEN_SECONDS), [(0, 1)]),
        (
            partial(window_join, size=TEN_SECONDS, how="full"),
            [(None, 3), (0, 1), (2, None)],
        ),
    ],
    ids=["interval", "full window"],
)
def test_watermarked_stream_join_emits_results_and_evicts_state(
    spark, setting, source, run, join, expected
):
    setting("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true")
    for batch in (
        [(0, 1, 101), (1, 1, 102), (2, 2, 103), (3, 3, 104)],
        [(4, 1, 999), (5, 2, 999)],
    ):
        rows = [
            {"seq": n, "guid": key, "arrived_at": second(time)}
            for n, key, time in batch
        ]
        write_landing_file(source, APP_EVENTS, rows)
    events_df = APP_EVENTS.stream(spark, source, maxFilesPerTrigger=1)
    input_dfs = [
        events_df.where(col("seq") % 2 == parity)
        .selectExpr(f"seq {prefix}_id", "guid key", f"arrived_at {prefix}_time")
        .withWatermark(f"{prefix}_time", "1 second")
        for parity, prefix in enumerate(["left", "right"])
    ]

    writer = join(*input_dfs, ["key"], TIME_COLUMNS).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(run.output, checkpointLocation=run.checkpoint)
    query.awaitTermination()

    assert (
        collect_sorted_rows(spark.read.parquet(run.output), "left_id", "right_id")
        == expected
    )
    initial_size, peak_size, final_size = (
        batch.stateOperators[0].numRowsTotal for batch in query.recentProgress
    )
    assert final_size == peak_size - initial_size


def test_not_in_window_follows_sql_null_semantics(spark):
    empty_window = 1
    non_null_window = 11
    null_key_window = 21
    left = [(0, None, empty_window), (1, 1, non_null_window), (2, 2, non_null_window)]
    left += [(3, None, non_null_window), (4, 2, null_key_window)]
    right = [(0, 1, non_null_window), (1, None, null_key_window)]
    input_dfs = create_join_input(spark, "left", left), create_join_input(
        spark, "right", right
    )
    unmatched_df = not_in_window(*input_dfs, "key", TIME_COLUMNS, TEN_SECONDS)
    assert collect_sorted_rows(unmatched_df, "left_id") == [(0,), (2,)]


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("10m", True), ("1k", False), ("-1", False)]
)
def test_as_of_join_matches_reference_with_and_without_broadcast(
    spark, setting, limit, is_broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", limit)
    facts = sample(200, 5) + [(0, 1, None), (1, 3, 0)] + [(2, 1, 7)] * 150
    versions = sample(90, 6) + [(90, 1, None)]
    input_dfs = create_join_input(spark, "left", facts), create_join_input(
        spark, "right", versions
    )
    even_id_col = when(col("right_id") % 2 == 0, col("right_id")).alias("value")

    joined_df = as_of_join(*input_dfs, ["key"], TIME_COLUMNS, "right_id", [even_id_col])

    def get_value_as_of(key, time):
        key_versions = [
            (t, n) for n, k, t in versions if None not in (key, time, t) and k == key
        ]
        _, latest_id = max(
            [version for version in key_versions if version[0] <= time], default=(0, 1)
        )
        return None if latest_id % 2 else latest_id

    assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast
    expected = in_order((n, get_value_as_of(key, time)) for n, key, time in facts)
    assert collect_sorted_rows(joined_df, "left_id", "value") == expected


def test_few_large_rows_exceed_broadcast_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "2MB")
    assert get_broadcast_threshold(spark) == 2 * 2**20
    assert (
        count_if_broadcastable(
            spark.range(3).selectExpr("struct(repeat('x', 1000)) text")
        )
        == 3
    )
    assert (
        count_if_broadcastable(
            spark.range(3).selectExpr("struct(repeat('x', 1000000)) text")
        )
        is None
    )


def create_skewed_df(spark, id_column: str, hot_key_counts: dict[int | None, int]):
    """Create 1,800 rows where hot keys have the given counts and all other keys are unique."""
    keys = [key for key, count in hot_key_counts.items() for _ in range(count)]
    keys += range(len(keys), 1800)
    return create_df(spark, enumerate(keys), f"{id_column} int, key int")


def get_max_partition_share(df, key: int) -> float:
    counts_df = df.groupBy(spark_partition_id()).agg(count_if(col("key") == key))
    partition_counts = [count for _, count in counts_df.collect()]
    return max(partition_counts) / sum(partition_counts)


@pytest.mark.parametrize("how", ["inner", "full"])
@pytest.mark.parametrize(("hot_left", "hot_right"), [(200, 200), (600, 4), (4, 600)])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, hot_left, hot_right, how
):
    left_df = create_skewed_df(spark, "a", {-1: hot_left})
    right_df = create_skewed_df(spark, "b", {-1: hot_right})
    assert (
        get_max_partition_share(pair_join(left_df, right_df, ["key"], how), -1) < 1 / 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_equals_plain_join_including_unmatched_hot_keys(spark, how):
    left_df = create_skewed_df(
        spark, "a", {-1: 150, -2: 300, -3: 300, -4: 2, None: 300}
    )
    right_df = create_skewed_df(
        spark, "b", {-1: 150, -2: 2, -4: 300, -5: 300, None: 300}
    )
    assert collect_sorted_rows(
        pair_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key_and_equals_plain_join(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts_df = create_skewed_df(spark, "a", {-1: 500, -2: 500, None: 300})
    lookup_df = create_skewed_df(spark, "b", {-1: 1})
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )
    assert get_max_partition_share(joined_df, -2 if how == "left_anti" else -1) < 1 / 3


def test_mismatched_join_key_types_raise_type_error(spark):
    with pytest.raises(TypeError, match="same types"):
        pair_join(
            spark.range(1), spark.range(1).selectExpr("int(id) id"), ["id"], "inner"
        )
