"""Exam score jobs over a change data capture (CDC) feed with duplicate or out-of-order events.

Per-gender results are pre-aggregated by shard, so a change recomputes only its shard rather than
the whole gender. The number of ``shards`` is fixed on a job's first run.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    isnotnull,
    lit,
    pmod,
    when,
)

from rillwork.frames import Transform, aggregate, filter_not_null, union_by_name
from rillwork.operators.changelog import (
    to_changelog_rows,
    totals_changelog,
    totals_history,
)
from rillwork.operators.custom import reduce_groups
from rillwork.operators.leaders import rank_changes
from rillwork.operators.ranking import RANK, top_n
from rillwork.operators.running import with_lag
from rillwork.operators.upserts import DELETED, diff_tables, from_cdc, latest, live
from rillwork.session import materialize
from rillwork.sinks.tables import KeyedTable
from rillwork.sources.tables import SCORE_CHANGES
from rillwork.streaming.groups import (
    derive_groups,
    maintain_changelog,
    maintain_latest_by_key,
    maintain_value_counts,
)
from rillwork.streaming.job import Job, Run

# Round totals so that floating-point summation order can't affect tie-breaking.
_DECIMALS = 6
_STUDENT_KEYS = ["gender", "name"]

NUM_SHARDS = 256
_SHARD_KEYS = ["shard", "gender"]


def to_score_upserts(changes: DataFrame) -> DataFrame:
    return from_cdc(changes, ["score_id"], "change_no", "after_row")


def score_snapshot(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Replicate the scores table from its initial snapshot and subsequent CDC events."""
    job = Job(spark, source, run)
    return job.result(_maintain_score_snapshot(job))


def score_stats_by_gender(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Maintain the count, sum, mean and maximum of scores per gender under updates and deletes."""
    job = Job(spark, source, run)
    with_shard = _make_shard_transform(job, "score", shards)
    counts = maintain_value_counts(
        job,
        "score_counts",
        _maintain_score_snapshot(job),
        [*_SHARD_KEYS, "score"],
        with_shard,
    )
    partial_aggs = {
        "row_count": F.sum("row_count"),
        "scored_count": F.sum(when(isnotnull("score"), col("row_count"))),
        "score_sum": _sum_of_scores(),
        "max_score": F.max("score"),
    }
    final_aggs = {
        "row_count": F.sum("row_count"),
        "score_sum": F.sum("score_sum"),
        "avg_score": F.sum("score_sum") / F.sum("scored_count"),
        "max_score": F.max("max_score"),
    }

    def maintain_stats(
        name: str, upstream: KeyedTable, keys: list[str], aggs: dict
    ) -> KeyedTable:
        compute = partial(aggregate, keys=keys, figures=aggs)
        return derive_groups(job, name, upstream, keys, compute, keys)

    shard_stats = maintain_stats("shard_stats", counts, _SHARD_KEYS, partial_aggs)
    return job.result(maintain_stats("stats", shard_stats, ["gender"], final_aggs))


def score_leaderboard_sync(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    n: int = 2,
    changelog: bool = False,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Keep a table of the top ``n`` score totals per gender in sync with the database.

    State holds all scores, not just the top ``n``, so the next student can move up when a leader's
    score is lowered, reassigned or deleted. With ``changelog``, each batch's rank changes are also
    appended to ``leaderboard_changes``.
    """
    job = Job(spark, source, run)
    with_shard = _make_shard_transform(job, "name", shards)
    student_keys = [*_SHARD_KEYS, "name"]
    counts = maintain_value_counts(
        job,
        "score_counts",
        _maintain_score_snapshot(job),
        [*student_keys, "score"],
        with_shard,
    )

    def rank_within_shard(rows: DataFrame) -> DataFrame:
        total = F.round(_sum_of_scores(), _DECIMALS)
        totals = aggregate(
            filter_not_null(rows, "gender"), student_keys, {"score_amt": total}
        )
        return top_n(totals, _SHARD_KEYS, _leaderboard_order(), n)

    def rank_across_shards(rows: DataFrame) -> DataFrame:
        return top_n(rows, ["gender"], _leaderboard_order(), n).select(
            "gender", RANK, "name", "score_amt"
        )

    shard_leaders = derive_groups(
        job,
        "shard_leaders",
        counts,
        _SHARD_KEYS,
        rank_within_shard,
        [*_SHARD_KEYS, RANK],
    )
    leaderboard = derive_groups(
        job,
        "leaderboard",
        shard_leaders,
        ["gender"],
        rank_across_shards,
        ["gender", RANK],
    )
    if changelog:
        maintain_changelog(job, "leaderboard_changes", leaderboard)
    return job.result(leaderboard)


def score_leaderboard_changelog(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    n: int = 2,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Emit the inserts, updates and deletes of each gender's top ``n`` totals for every CDC event.

    Applying the rows in change_no order, retractions first, reproduces the leaderboard. In-order
    events only append rows. An out-of-order event also corrects the rows it invalidates, so the
    changelog always reflects the events received so far in change_no order.
    """
    job = Job(spark, source, run)
    student_keys = [*_SHARD_KEYS, "name"]

    def find_shard_candidates(rows: DataFrame) -> DataFrame:
        """Return the totals that were ever in their shard's top N; only these can rank overall."""
        changes = rows.withColumnRenamed("has_left", DELETED)
        keys = ["shard", "score_id"]
        totals = totals_history(
            changes, keys, "change_no", student_keys, "score", _DECIMALS
        )
        score_totals = materialize(totals.withColumnRenamed("total", "score_amt"))
        rank_updates = rank_changes(score_totals, _SHARD_KEYS, _leaderboard_order(), n)
        return filter_not_null(rank_updates, "new").select("new.*").distinct()

    def build_rank_changelog(candidates: DataFrame) -> DataFrame:
        rank_updates = rank_changes(candidates, ["gender"], _leaderboard_order(), n)
        old, new = (
            col(image_col).dropFields("shard", "since", "until")
            for image_col in ("old", "new")
        )
        return to_changelog_rows(
            rank_updates.withColumnRenamed("at", "change_no"), old, new
        ).select(
            "change_no", "image.gender", RANK, "kind", "image.name", "image.score_amt"
        )

    shard_changes = _maintain_shard_changelog(
        job, _make_shard_transform(job, "name", shards)
    )
    shard_leaders = derive_groups(
        job,
        "shard_leaders",
        shard_changes,
        ["shard"],
        find_shard_candidates,
        [*student_keys, "since"],
    )
    changelog_keys = ["gender", "change_no", RANK, "kind"]
    return job.result(
        derive_groups(
            job,
            "changelog",
            shard_leaders,
            ["gender"],
            build_rank_changelog,
            changelog_keys,
        )
    )


def score_totals_changelog(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Emit the inserts, retractions and deletes of each student's total for every CDC event."""
    job = Job(spark, source, run)
    changes = to_score_upserts(job.read(SCORE_CHANGES))
    changelog = totals_changelog(
        changes, ["score_id"], "change_no", _STUDENT_KEYS, "score", _DECIMALS
    )
    return job.report("changelog", changelog.withColumnRenamed("total", "score_amt"))


def best_scores(rows: pa.Table, n: int = 2) -> pa.Table:
    """Return the top ``n`` scores with their ranks, breaking ties by lowest ``change_no``."""
    # Sort NaN first so it ranks above every number, matching Spark.
    sort_keys = [("score", "descending"), ("change_no", "ascending")]
    top_scores = rows.sort_by(sort_keys, null_placement="at_start").slice(0, n)
    return top_scores.set_column(
        rows.column_names.index(RANK), RANK, pa.arange(1, top_scores.num_rows + 1)
    )


def top_two_scores(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    reduce_fn: Callable[[pa.Table], pa.Table] = best_scores,
) -> DataFrame:
    """Return the top two current scores per gender, using a multi-row aggregate.

    ``reduce_fn`` can be any function that selects a subset of a group's rows and sets their ``rn``.
    """
    job = Job(spark, source, run)
    current_scores = live(
        latest(to_score_upserts(job.read(SCORE_CHANGES)), ["score_id"], ["change_no"])
    )
    unranked = filter_not_null(current_scores, "score").withColumn(
        RANK, lit(None).cast("long")
    )
    top_scores = reduce_groups(unranked, ["gender"], reduce_fn)
    return job.report(
        "best_scores", top_scores.select("gender", RANK, "score_id", "name", "score")
    )


def _maintain_score_snapshot(job: Job) -> KeyedTable:
    changes = to_score_upserts(job.stream(SCORE_CHANGES))
    return maintain_latest_by_key(job, "scores", changes, ["score_id"], ["change_no"])


def _make_shard_transform(job: Job, column: str, shards: int) -> Transform:
    num_shards = job.decide_once("shards", lambda: shards)
    return lambda rows: rows.withColumn("shard", pmod(F.hash(column), lit(num_shards)))


def _maintain_shard_changelog(job: Job, with_shard: Transform) -> KeyedTable:
    """Maintain a per-shard changelog of the scores upserted into or removed from each shard."""
    table = job.keyed_table("shard_changes", ["shard", "score_id", "change_no"])
    history = job.state_log("changes", ["score_id"])

    def route_to_shards(changes: DataFrame) -> DataFrame:
        current_shard = when(~col(DELETED) & isnotnull("gender"), col("shard"))
        sharded = with_shard(changes.distinct()).withColumn("home", current_shard)
        with_previous_shard = with_lag(
            sharded, ["score_id"], ["change_no"], col("home"), "former"
        )
        affected_shards = array_distinct(array_compact(array("home", "former")))
        is_removed = ~col("shard").eqNullSafe(col("home"))
        return with_previous_shard.withColumn("shard", explode(affected_shards)).select(
            *table.keys, *_STUDENT_KEYS, "score", is_removed.alias("has_left")
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        prior_changes = history.before(batch_id, among=changes.select("score_id"))
        old = None if prior_changes is None else route_to_shards(prior_changes)
        new = route_to_shards(union_by_name(prior_changes, changes))
        job.commit(
            batch_id, {table: diff_tables(old, new, table.keys)}, {history: changes}
        )

    job.each_batch(
        "changes", to_score_upserts(job.stream(SCORE_CHANGES)), process_batch
    )
    return table


def _leaderboard_order() -> list[Column]:
    return [desc_nulls_last("score_amt"), asc_nulls_last("name")]


def _sum_of_scores() -> Column:
    return F.sum(col("score") * col("row_count"))
