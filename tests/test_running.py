"""Tests for running aggregates and the hot-key slicing they use to handle skew."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rillwork.operators import running as fold
from rillwork.operators.count_windows import aggregate_count_windows, number_rows
from rillwork.operators.running import final, with_running_aggregates
from rillwork.plans.slices import SLICE, SliceBoundaries
from tests.support import create_df, in_order, collect_sorted_rows

SCHEMA = "key string, time bigint, tie int, value int"
ORDER = ["time", "tie"]


def build_aggregations() -> dict:
    value = col("value")
    return {
        "rows": fold.count(),
        "total": fold.total(value),
        "high": fold.max_fold(value),
        "low": fold.min_fold(value),
        "last": fold.last(value),
        "trail": fold.concat_fold(value.cast("string")),
    }


def sample(times: list[int]) -> list[tuple]:
    rng = random.Random(5)
    keys = ["hot"] * 20 + [None] * 10 + [f"cold {n}" for n in range(30)]
    return [
        (
            rng.choice(keys),
            rng.choice(times),
            tiebreaker,
            rng.choice([None, *range(-3, 9)]),
        )
        for tiebreaker in rng.sample(range(-400, 400), 800)
    ]


def compute_reference_aggregates(rows: list[tuple], keyed: bool) -> list[tuple]:
    history_by_key, results = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row[1:3]):
        history = history_by_key[row[0] if keyed else None]
        history.append(row[3])
        non_null = [value for value in history if value is not None]
        aggregates = (
            (sum(non_null), max(non_null), min(non_null), non_null[-1])
            if non_null
            else (None,) * 4
        )
        results.append((*row, len(history), *aggregates, "".join(map(str, non_null))))
    return in_order(results)


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
@pytest.mark.parametrize(
    "times",
    [
        list(range(-500, 500)),
        [3] * 500 + list(range(-100, 100)),
        [-(2**63), 2**63 - 1, *range(2**62, 2**62 + 6)],
    ],
    ids=["spread", "mostly tied", "beyond doubles"],
)
def test_running_aggregates_match_reference(spark, keys, times):
    rows = sample(times)
    result_df = with_running_aggregates(
        create_df(spark, rows, SCHEMA), keys, ORDER, build_aggregations()
    )
    assert collect_sorted_rows(result_df) == compute_reference_aggregates(
        rows, bool(keys)
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "global"])
def test_running_aggregates_resume_from_initial_state(spark, keys):
    rows = sample(list(range(100)))
    df = create_df(spark, rows, SCHEMA)
    state_df = final(df.where("time < 50"), keys, ORDER, build_aggregations())
    result_df = with_running_aggregates(
        df.where("time >= 50"), keys, ORDER, build_aggregations(), seeds=state_df
    )
    assert collect_sorted_rows(result_df) == [
        row for row in compute_reference_aggregates(rows, bool(keys)) if row[1] >= 50
    ]


@pytest.mark.parametrize("tasks", ["1", "61"])
def test_results_are_independent_of_shuffle_partition_count(spark, setting, tasks):
    setting("spark.sql.shuffle.partitions", tasks)
    rows = sample(list(range(100)))
    result_df = with_running_aggregates(
        create_df(spark, rows, SCHEMA), ["key"], ORDER, build_aggregations()
    )
    assert collect_sorted_rows(result_df) == compute_reference_aggregates(
        rows, keyed=True
    )


@pytest.mark.parametrize(
    "time", ["id", "id * id * id", "0L"], ids=["even", "uneven", "all tied"]
)
def test_hot_key_is_split_into_small_slices(spark, time):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) key", f"{time} time", "id tie"
    )
    slice_sizes_df = (
        SliceBoundaries.plan(df, ["key"], ORDER)
        .assign(df)
        .groupBy("key", SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1_000
    assert slice_sizes_df.where(f"key != -1 AND {SLICE} != 0").isEmpty()


def test_string_order_column_raises_type_error(spark):
    with pytest.raises(TypeError, match="integer or a timestamp"):
        with_running_aggregates(
            create_df(spark, [], SCHEMA), [], ["key"], build_aggregations()
        )


@pytest.mark.parametrize(("size", "slide"), [(1, 1), (5, 5), (5, 2), (2, 5)])
def test_count_windows_with_varying_size_and_slide(spark, size, slide):
    values = list(range(10, 33))
    numbered_df = number_rows(create_df(spark, zip(values), "value int"), [], ["value"])
    windows_df = aggregate_count_windows(
        numbered_df, [], size, slide, {"total": F.sum("value")}
    )
    window_ends = range(slide, len(values) + 1, slide)
    assert collect_sorted_rows(windows_df) == [
        (end, sum(values[max(end - size, 0) : end])) for end in window_ends
    ]
