"""Exact counts over sets of user ids."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rillwork.frames import aggregate, filter_not_null, union_by_name
from rillwork.operators import running as fold
from rillwork.operators.rows import explode_range
from rillwork.operators.running import with_running_aggregates
from rillwork.session import materialize


def with_running_distinct_count(
    df: DataFrame, first_seen: DataFrame, order_col: str, output_col: str
) -> DataFrame:
    """Add a running count of first occurrences, up to and including each row.

    First occurrences are unioned with the rows and counted, so no member set is held in memory.
    """
    merged = union_by_name(
        first_seen.select(order_col, lit(0).alias("_is_row")),
        df.withColumn("_is_row", lit(1)),
    )
    with_counts = with_running_aggregates(
        merged, [], [order_col, "_is_row"], {output_col: fold.total(1 - col("_is_row"))}
    )
    return with_counts.where("_is_row = 1").drop("_is_row")


def with_membership(
    users: DataFrame,
    events: DataFrame,
    member_col: str,
    audiences: Mapping[str, Column],
) -> DataFrame:
    """Add a flag per audience indicating whether any of the user's events meets its condition."""
    matching_events = events.where(reduce(or_, audiences.values()))
    flags = aggregate(
        matching_events,
        [member_col],
        {name: bool_or(condition) for name, condition in audiences.items()},
    )
    null_safe_flags = {name: col(name).eqNullSafe(True) for name in audiences}
    return users.join(flags, member_col, "left").withColumns(null_safe_flags)


def overlaps(df: DataFrame, audience_col: str, member_col: str) -> DataFrame:
    """Compute the intersection and union sizes for every pair of audiences.

    To avoid a self-join on members, they are grouped and counted by the set of audiences they
    belong to. Only audience names are paired, which the output requires anyway.

    Returns:
        ``first`` and ``second`` in ascending order, ``size_a``, ``size_b``, ``intersection_size``
        and ``union_size``. Pairs of disjoint audiences are included.
    """
    aggregations = {"names": sort_array(collect_set(audience_col))}
    memberships = aggregate(
        filter_not_null(df, audience_col, member_col), [member_col], aggregations
    )
    segments = materialize(aggregate(memberships, ["names"], {"members": count("*")}))

    exploded = segments.select("*", posexplode("names").alias("index", "first"))
    later_names = F.slice("names", col("index") + 2, size("names"))
    overlapping_pairs = exploded.withColumn("second", explode(later_names))
    overlapping_pairs = aggregate(
        overlapping_pairs, ["first", "second"], {"shared": F.sum("members")}
    )

    sizes = aggregate(
        exploded, [col("first").alias("name")], {"size": F.sum("members")}
    )
    intersection = coalesce("shared", lit(0))
    return (
        _build_report_rows(sizes)
        .join(overlapping_pairs, ["first", "second"], "left")
        .withColumn("intersection_size", intersection)
        .withColumn("union_size", col("size_a") + col("size_b") - intersection)
        .drop("shared")
    )


def _build_report_rows(sizes: DataFrame) -> DataFrame:
    """Build all audience pairs by joining each audience to those with a lower row number."""
    hashed = sizes.withColumns({"_high": xxhash64("name"), "_low": F.hash("name")})
    numbered = with_running_aggregates(
        hashed, [], ["_high", "_low"], {"number": fold.count()}
    )
    numbered = materialize(
        numbered.select("number", struct("name", "size").alias("own"))
    )
    right = numbered.toDF("partner_number", "partner")
    left = explode_range(numbered, "partner_number", lit(1), col("number") - 1)
    first = least("own", "partner")
    second = greatest("own", "partner")
    return left.join(right, "partner_number").select(
        first["name"].alias("first"),
        second["name"].alias("second"),
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
    )
