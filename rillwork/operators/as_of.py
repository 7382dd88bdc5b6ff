"""As-of joins: match each fact to the version of its key that was valid at the fact's time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    struct,
    when,
)

from rillwork.frames import filter_not_null, row_hash, union_by_name
from rillwork.operators import running as fold
from rillwork.operators.running import with_running_aggregates, with_lead
from rillwork.operators.upserts import latest
from rillwork.plans.broadcast import count_if_broadcastable
from rillwork.plans.search import count_at_or_below
from rillwork.plans.slices import position


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    tie_break: str,
    payload: Sequence[Column | str],
) -> DataFrame:
    """Add the payload of the latest version at or before each fact's time.

    Returns exactly one row per fact. The payload is null if no version matches or the fact's key
    or time is null. Nulls in a version are never forward-filled from older versions.

    If the versions fit within the broadcast limit, they are broadcast and binary searched without
    shuffling the facts. Otherwise both sides are merged in time order, with hot keys split into
    slices.

    Args:
        times: The fact and version time columns, which must have the same type.
        tie_break: An integer column. Among versions with equal time, the highest value wins.
    """
    fact_time, version_time = times
    history = filter_not_null(versions, *keys, version_time).select(
        *keys,
        position(versions, version_time).alias("_time"),
        position(versions, tie_break).alias("_tie"),
        struct(*payload).alias("_version"),
    )
    facts_with_time = facts.withColumn("_time", position(facts, fact_time))
    version_count = count_if_broadcastable(history)
    if version_count is None:
        joined = _as_of_by_merge(facts_with_time, history, keys)
    else:
        joined = _as_of_by_binary_search(facts_with_time, history, keys, version_count)
    return joined.select(*facts.columns, "_version.*")


def with_validity_intervals(
    versions: DataFrame, keys: Sequence[str], time: str, tie_break: str, until: str
) -> DataFrame:
    """Deduplicate versions by key and time, and add the end time ``until`` (null if current)."""
    deduplicated = latest(
        filter_not_null(versions, *keys, time), [*keys, time], [tie_break]
    )
    return with_lead(deduplicated, keys, [time], col(time), until)


def _as_of_by_binary_search(
    facts: DataFrame, history: DataFrame, keys: Sequence[str], version_count: int
) -> DataFrame:
    def compare_entries(a: Column, b: Column) -> Column:
        return (a["place"] > b["place"]).cast("int") - (a["place"] < b["place"]).cast(
            "int"
        )

    entries = collect_list(struct(struct("_time", "_tie").alias("place"), "_version"))
    timeline = array_sort(entries, compare_entries)
    timelines = history.groupBy(*keys).agg(
        timeline["place"]["_time"].alias("_times"),
        timeline["_version"].alias("_versions"),
    )
    joined = facts.join(broadcast(timelines), list(keys), "left")
    with_counts = count_at_or_below(
        joined, "_started", "_times", "_time", version_count
    )
    return with_counts.withColumn("_version", get("_versions", col("_started") - 1))


def _as_of_by_merge(
    facts: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # At equal times, facts sort after versions. Facts with a null time sort first.
    # Order among tied facts doesn't matter, so a hash tie-breaker lets large ties be sliced too.
    facts_with_sort_keys = facts.withColumns(
        {
            "_time": coalesce("_time", lit(-(2**63))),
            "_side": when(isnull("_time"), -1).otherwise(1),
            "_tie": row_hash(facts).cast("long"),
        }
    )
    merged = union_by_name(facts_with_sort_keys, history.withColumn("_side", lit(0)))
    aggregations = {"_version": fold.last(col("_version"))}
    return with_running_aggregates(
        merged, keys, ["_time", "_side", "_tie"], aggregations
    ).where("_side != 0")
