"""Process and join two streams in the same micro-batch, with a shared checkpoint."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, unix_micros

from rillwork.frames import aggregate, cached, filter_not_null, union_by_name
from rillwork.functions.times import micros
from rillwork.operators.changelog import DELETE, INSERT
from rillwork.operators.upserts import latest
from rillwork.plans.hot_keys import find_hot_values, quantiles
from rillwork.plans.salting import SaltGrid, get_salt_grid_size, lookup_join, pair_join
from rillwork.session import run_concurrently
from rillwork.sources.tables import Table
from rillwork.streaming.job import Job
from rillwork.streaming.progress import HighWaterMark

Join = Callable[[DataFrame, DataFrame], DataFrame]
PairHandler = Callable[[DataFrame, DataFrame, int], None]

_SIDES = ("_left", "_right")


@dataclass(frozen=True)
class JoinSide:
    """One side of a join: the current batch's rows and any rows from earlier batches."""

    new: DataFrame
    earlier: DataFrame | None

    @property
    def whole(self) -> DataFrame:
        return union_by_name(self.earlier, self.new)


def get_or_create_salt_grid(
    job: Job, tables: Sequence[Table], join_key: str, hot_keys: Sequence[int] = ()
) -> SaltGrid:
    """Return the salt grid for an integer join key, computed and checkpointed on the first run.

    The grid covers the given ``hot_keys`` plus any skewed values detected in the tables at that
    time. Inputs provided as streams can't be profiled.
    """

    def build_grid() -> SaltGrid:
        static_dfs = [df for df in map(job.read, tables) if not df.isStreaming]
        table_quantiles = run_concurrently(
            job.spark, [partial(quantiles, df, [col(join_key)]) for df in static_dfs]
        )
        detected_keys = (
            value
            for (key_quantiles,) in table_quantiles
            for value in find_hot_values(key_quantiles)
        )
        return SaltGrid(
            sorted({*map(int, hot_keys), *detected_keys}), get_salt_grid_size(job.spark)
        )

    return (
        SaltGrid()
        if job.run.as_batch
        else SaltGrid(*job.decide_once(f"{join_key}.grid", build_grid))
    )


def incremental_inner_join(left: JoinSide, right: JoinSide, join: Join) -> DataFrame:
    """Return the rows a batch adds to an inner join. Each match is emitted once across batches."""
    right_delta_df = None if left.earlier is None else join(left.earlier, right.new)
    return union_by_name(join(left.new, right.whole), right_delta_df)


def left_join_changes(
    left: JoinSide, right: JoinSide, keys: Sequence[str], times: tuple[str, str]
) -> DataFrame:
    """Return a batch's changelog rows for a left join, with ``kind`` and ``emitted_at``.

    A left row that arrives before any match is inserted with nulls for the right side, and that
    null-padded row is retracted when the first match arrives. On equal timestamps, the right row
    is treated as arriving first.
    """
    left_time_col, right_time_col = times
    first_match_agg = {"_matched_at": F.min(right_time_col)}

    def to_changes(df: DataFrame, kind: str, emitted_at: Column) -> DataFrame:
        return df.withColumns({"kind": lit(kind), "emitted_at": emitted_at}).drop(
            "_matched_at"
        )

    new_left_df = lookup_join(
        left.new, aggregate(right.whole, keys, first_match_agg), keys, "left"
    )
    unmatched_df = new_left_df.where(
        ~(col("_matched_at") <= col(left_time_col)).eqNullSafe(True)
    )
    retractions_df = filter_not_null(unmatched_df, "_matched_at")
    if left.earlier is not None:
        first_matches_df = aggregate(right.new, keys, first_match_agg)
        first_matches_df = first_matches_df.join(right.earlier, list(keys), "left_anti")
        retractions_df = union_by_name(
            retractions_df, lookup_join(left.earlier, first_matches_df, keys, "inner")
        )
    matched_df = incremental_inner_join(
        left, right, partial(pair_join, keys=keys, how="inner")
    )
    return union_by_name(
        to_changes(matched_df, INSERT, greatest(*times)),
        to_changes(unmatched_df, INSERT, col(left_time_col)),
        to_changes(retractions_df, DELETE, col("_matched_at")),
    )


def tagged_union(
    left_df: DataFrame, right_df: DataFrame, shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Union inputs with different schemas as structs, keeping ``shared_cols`` at the top level."""
    sides = zip(_SIDES, (left_df, right_df), strict=True)
    return union_by_name(
        *(df.select(*shared_cols, struct("*").alias(side)) for side, df in sides)
    )


def split_tagged_union(tagged_df: DataFrame) -> list[DataFrame]:
    """Split the result of ``tagged_union`` back into its left and right inputs."""
    return [filter_not_null(tagged_df, side).select(f"{side}.*") for side in _SIDES]


def foreach_batch_pair(
    job: Job, name: str, left_df: DataFrame, right_df: DataFrame, handle: PairHandler
) -> None:
    """Call ``handle`` with both streams' rows per batch. Pass the smaller one as ``right_df``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_left_df, new_right_df = split_tagged_union(batch_df)
        with cached(new_right_df):
            handle(new_left_df, new_right_df, batch_id)

    job.each_batch(name, tagged_union(left_df, right_df), process_batch)


def when_caught_up(
    job: Job,
    name: str,
    facts: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    handle: Callable[[DataFrame, JoinSide, int], None],
    *,
    settle: timedelta = timedelta(0),
    max_wait: timedelta | None = None,
    newest_by: str | None = None,
) -> None:
    """Buffer each fact until the update stream advances past its timestamp or the input ends.

    ``handle`` receives the released facts and the updates for all affected keys, so the result
    doesn't depend on which stream is ahead. Updates more than ``settle`` behind an earlier batch
    fail the job, because the facts that needed them may already have been released.

    Args:
        times: The timestamp columns of the facts and the updates, respectively.
        settle: The allowed lateness for out-of-order updates.
        max_wait: Also release a fact once other facts are this much newer, so that an idle update
            stream doesn't stall the job.
        newest_by: The tiebreaker column, if each fact needs only the latest update as of its
            timestamp. Facts must then also arrive in order, and superseded updates are evicted.
    """
    fact_time_col, update_time_col = times
    fact_buffer = job.state_table(f"{name}.waiting")
    update_history = (job.state_table if newest_by else job.state_log)(
        f"{name}.updates", keys
    )
    update_high_water_mark = HighWaterMark(
        job, f"{name}.updates", update_time_col, True, micros(settle)
    )
    fact_high_water_mark = HighWaterMark(
        job, f"{name}.facts", fact_time_col, ordered=newest_by is not None
    )
    fact_time_us = unix_micros(fact_time_col)

    def process_batch(
        new_facts_df: DataFrame, new_updates_df: DataFrame, batch_id: int
    ) -> None:
        update_progress = update_high_water_mark.advance(new_updates_df, batch_id)
        fact_progress = fact_high_water_mark.advance(new_facts_df, batch_id)
        is_ready = fact_time_us.isNull() | update_progress.has_reached(
            fact_time_us, micros(settle) + 1
        )
        if max_wait is not None:
            is_ready |= fact_progress.has_reached(fact_time_us, micros(max_wait))
        candidates_df = union_by_name(fact_buffer.before(batch_id), new_facts_df)
        ready_df = candidates_df.where(is_ready)
        affected_keys_df = union_by_name(
            ready_df.select(*keys), new_updates_df.select(*keys)
        )
        update_side = JoinSide(
            new_updates_df, update_history.before(batch_id, among=affected_keys_df)
        )

        retained_df = new_updates_df
        if newest_by is not None:
            # No buffered or future fact predates these updates, so keep only the latest per key.
            update_time_us = unix_micros(update_time_col)
            is_compactable = fact_progress.has_reached(
                update_time_us
            ) & update_progress.has_reached(update_time_us, micros(settle))
            latest_df = latest(
                update_side.whole.where(is_compactable),
                keys,
                [update_time_col, newest_by],
            )
            retained_df = union_by_name(
                latest_df, update_side.whole.where(~is_compactable)
            )
        state = {
            fact_buffer: candidates_df.where(~is_ready),
            update_history: filter_not_null(retained_df, *keys),
        }
        job.commit(batch_id, {}, state)
        handle(ready_df, update_side, batch_id)

    foreach_batch_pair(job, name, facts, updates, process_batch)
