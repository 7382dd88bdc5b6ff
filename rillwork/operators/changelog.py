"""Changelogs that record every change to a result, so that a consumer can rebuild it.

``+I`` inserts a row and ``-D`` deletes one. An update is ``-U`` with the old row followed by
``+U`` with the new one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bitwise_not,
    col,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from rillwork.frames import filter_not_null, union_by_name
from rillwork.functions.numbers import ReversibleSum
from rillwork.operators import running as fold
from rillwork.operators.ranking import RANK, top_n
from rillwork.operators.running import with_running_aggregates, with_lead, with_lag
from rillwork.operators.upserts import DELETED
from rillwork.plans.slices import SLICE, SliceBoundaries
from rillwork.session import materialize

INSERT = "+I"
DELETE = "-D"
RETRACT = "-U"
UPDATE = "+U"


def to_changelog_rows(df: DataFrame, old: Column, new: Column) -> DataFrame:
    """Convert ``old`` and ``new`` structs into changelog rows with ``kind`` and ``image`` columns.

    A null struct means the row is absent. Each input row produces zero, one or two rows.
    """
    events = array(
        struct(
            when(new.isNull(), DELETE).otherwise(RETRACT).alias("kind"),
            old.alias("image"),
        ),
        struct(
            when(old.isNull(), INSERT).otherwise(UPDATE).alias("kind"),
            new.alias("image"),
        ),
    )
    return filter_not_null(
        df.where(~old.eqNullSafe(new)).select("*", inline(events)), "image"
    )


def totals_changelog(
    changes: DataFrame,
    keys: Sequence[str],
    version_col: str,
    group_cols: Sequence[str],
    value_col: str,
    decimals: int,
) -> DataFrame:
    """Return the changelog of each group's row count and sum as a keyed table changes.

    Args:
        changes: Upserts and tombstones, sequenced by ``version_col``. Duplicates are ignored.
        group_cols: The columns to group by. A change may move a row from one group to another.

    Returns:
        The version and grouping columns, ``kind``, ``row_count`` and ``total``.
    """
    effects = _compute_group_effects(changes, keys, version_col, group_cols, value_col)
    sums, deltas = _compute_deltas(effects)
    totals = with_running_aggregates(
        effects,
        group_cols,
        [version_col],
        {n: fold.total(d) for n, d in deltas.items()},
    )

    aggregates = struct("row_count", sums.total(decimals).alias("total"))
    image = when(col("row_count") > 0, aggregates)
    previous = {name: col(name) - delta for name, delta in deltas.items()}
    images = (
        totals.withColumn("after", image)
        .withColumns(previous)
        .withColumn("before", image)
    )
    changelog = to_changelog_rows(images, col("before"), col("after"))
    return changelog.select(version_col, *group_cols, "kind", "image.*")


def totals_history(
    changes: DataFrame,
    keys: Sequence[str],
    version_col: str,
    group_cols: Sequence[str],
    value_col: str,
    decimals: int,
) -> DataFrame:
    """Return the history of each group's ``total``, valid from version ``since`` to ``until``.

    Takes the same arguments as ``totals_changelog``. ``total`` is null for a group with only null
    values, and ``until`` is null for the current total.
    """
    effects = _compute_group_effects(changes, keys, version_col, group_cols, value_col)
    sums, deltas = _compute_deltas(effects)
    deltas["_values"] = isnotnull("added").cast("int") - isnotnull("removed").cast(
        "int"
    )
    totals = with_running_aggregates(
        effects,
        group_cols,
        [version_col],
        {n: fold.total(d) for n, d in deltas.items()},
    )
    total = when(col("_values") > 0, sums.total(decimals)).alias("total")
    history = materialize(
        totals.select(*group_cols, col(version_col).alias("since"), "row_count", total)
    )
    intervals = with_lead(history, group_cols, ["since"], col("since"), "until")
    return intervals.where("row_count > 0").drop("row_count")


def _compute_group_effects(
    changes: DataFrame,
    keys: Sequence[str],
    version_col: str,
    group_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return the row count delta and the added and removed values per change and affected group."""
    image = when(
        ~col(DELETED), struct(struct(*group_cols).alias("group"), col(value_col))
    )
    deduplicated = materialize(
        changes.select(*keys, version_col, image.alias("new")).distinct()
    )
    transitions = with_lag(deduplicated, keys, [version_col], col("new"), "old")
    old, new = col("old"), col("new")
    affected_groups = array_distinct(array_compact(array(old["group"], new["group"])))
    is_old_group, is_new_group = (
        side["group"].eqNullSafe(col("touched")) for side in (old, new)
    )
    return materialize(
        transitions.withColumn("touched", explode(affected_groups)).select(
            version_col,
            "touched.*",
            (is_new_group.cast("long") - is_old_group.cast("long")).alias("growth"),
            when(is_new_group, new[value_col]).alias("added"),
            when(is_old_group, old[value_col]).alias("removed"),
        )
    )


def _compute_deltas(effects: DataFrame) -> tuple[ReversibleSum, dict[str, Column]]:
    sums = ReversibleSum.fitting(effects, col("added"))
    added = sums.parts(col("added"))
    removed = sums.parts(col("removed"))
    return sums, {
        "row_count": col("growth"),
        **{n: added[n] - removed[n] for n in added},
    }


def top_n_changelog(
    df: DataFrame, keys: Sequence[str], order_col: str, score_col: str, n: int
) -> DataFrame:
    """Return the changelog of each group's top ``n`` scores as rows arrive. Earlier rows win ties.

    Skewed groups are split into slices. Only a slice's top ``n`` rows can affect later slices, so
    those candidates are ranked separately to compute each slice's initial ranking.

    Returns:
        The keys, ``cause`` (the arriving row's ``order_col``), ``rn``, ``kind`` and ``holder``, a
        struct of the row that gains or loses the rank.
    """
    other_cols = [column for column in df.columns if column not in (*keys, score_col)]
    entry = struct(score_col, bitwise_not(order_col).alias("_seniority"), *other_cols)
    slices = SliceBoundaries.plan(df, keys, [order_col])
    entries = slices.assign(
        df.select(*keys, order_col, score_col, entry.alias("entry"))
    )

    slice_keys = [*keys, SLICE]
    candidates = top_n(entries, slice_keys, [desc(score_col), order_col], n).drop(RANK)
    first_candidates = top_n(
        _with_rank_snapshots(candidates, keys, order_col, n), slice_keys, [order_col], 1
    )
    seeds = filter_not_null(
        first_candidates.select(*slice_keys, explode("before").alias("entry")), "entry"
    )

    ranked = _with_rank_snapshots(
        union_by_name(entries.drop(score_col), seeds), slice_keys, order_col, n
    )
    new_top_entries = filter_not_null(ranked, order_col).where(
        ~col("displaced").eqNullSafe(col("entry"))
    )
    ranks = new_top_entries.withColumn(RANK, explode(sequence(lit(1), lit(n))))
    old, new = (
        element_at(snapshot_col, col(RANK)) for snapshot_col in ("before", "after")
    )
    return to_changelog_rows(ranks, old, new).select(
        *keys,
        col(order_col).alias("cause"),
        col(RANK).cast("long"),
        "kind",
        col("image").dropFields("_seniority").alias("holder"),
    )


def _with_rank_snapshots(
    entries: DataFrame, keys: Sequence[str], order_col: str, n: int
) -> DataFrame:
    """Add the top ``n`` ``before`` and ``after`` each entry, and the entry ``displaced`` from it.

    At each rank, the greater of the incoming and current entries stays and the lesser moves on to
    the next rank. Each rank can therefore be computed as a running maximum.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entries = entries.withColumn("displaced", col("entry"))
    for rank in range(n):
        pair = ("displaced", f"_before_{rank}")
        entries = entries.withColumn(
            f"_before_{rank}", F.max("displaced").over(preceding)
        )
        entries = entries.withColumns(
            {f"_after_{rank}": greatest(*pair), "displaced": _displaced_entry(*pair)}
        )
    rank_cols = {
        side: [f"_{side}_{rank}" for rank in range(n)] for side in ("before", "after")
    }
    snapshots = {side: array(*columns) for side, columns in rank_cols.items()}
    return entries.withColumns(snapshots).drop(
        *rank_cols["before"], *rank_cols["after"]
    )


def _displaced_entry(new_col: str, current_col: str) -> Column:
    return when(
        isnotnull(new_col) & isnotnull(current_col), least(new_col, current_col)
    )
