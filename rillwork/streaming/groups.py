"""Incremental maintenance of per-group result tables, independent of arrival order.

In order of preference: use ``maintain_aggregate`` when Spark can aggregate the stream natively,
``merge_groups`` when a partial aggregate of earlier rows is enough, and ``recompute_groups`` when
the original rows are needed. Each updates only the groups affected by a batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rillwork.frames import Transform, cached, union_by_name, sum_by, unchanged
from rillwork.operators.changelog import to_changelog_rows
from rillwork.operators.upserts import (
    DELETED,
    as_upserts,
    diff_tables,
    latest,
    pair_by_key,
    as_tombstones,
)
from rillwork.sinks.tables import AppendTable, KeyedTable
from rillwork.streaming.job import Job


def maintain_aggregate(
    job: Job, name: str, agg_df: DataFrame, keys: Sequence[str]
) -> KeyedTable:
    """Upsert each group of a streaming aggregation whenever it changes."""
    table = job.keyed_table(name, keys)
    job.each_batch(name, agg_df, table.write, "update")
    return table


def maintain_latest_by_key(
    job: Job,
    name: str,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    finalize: Transform = unchanged,
) -> KeyedTable:
    """Maintain the highest-version row for each key, transformed by ``finalize``.

    Writes don't read existing rows. Only a batch's latest row per key is passed to ``finalize``.
    """
    table = job.keyed_table(name, keys, version=version_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(finalize(latest(batch_df, keys, version_cols)), batch_id)

    job.each_batch(name, changes_df, upsert_batch)
    return table


def merge_into(
    table: KeyedTable, news: DataFrame, merge: Transform, batch_id: int
) -> None:
    """Upsert each group in ``news``, applying ``merge`` to its existing and incoming rows."""
    if not table.batch_ids(before=batch_id):
        table.write(merge(news), batch_id)
        return
    with cached(merge(news)) as partial_df:
        existing_df = table.before(batch_id, among=partial_df.select(table.keys))
        table.write(merge(union_by_name(existing_df, partial_df)), batch_id)


def merge_groups(
    job: Job,
    name: str,
    source: DataFrame | AppendTable,
    keys: Sequence[str],
    merge: Transform,
    summarize: Transform = unchanged,
    finalize: Transform = unchanged,
) -> KeyedTable:
    """Merge each batch's partial aggregates into per-group state and output it via ``finalize``."""
    table = job.keyed_table(name, keys)
    state_table = job.state_table(name, keys)

    def update_in_place(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(table, summarize(batch_df), merge, batch_id)

    def update_output_and_state(batch_df: DataFrame, batch_id: int) -> None:
        partial_df = summarize(batch_df)
        merged_df = merge(
            union_by_name(
                state_table.before(batch_id, among=partial_df.select(*keys)), partial_df
            )
        )
        with job.shared_with_state(merged_df, batch_id):
            job.commit(batch_id, {table: finalize(merged_df)}, {state_table: merged_df})

    job.each_batch(
        name,
        source,
        update_in_place if finalize is unchanged else update_output_and_state,
    )
    return table


def recompute_groups(
    job: Job, name: str, df: DataFrame, keys: Sequence[str], compute: Transform
) -> KeyedTable:
    """Retain all input rows and rerun ``compute`` on the full history of each affected group.

    This supports streaming outer joins, anti joins and whole-window logic in which a late row
    corrects the result instead of being dropped.
    """
    table = job.keyed_table(name, keys)
    state_log = job.state_log(name, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = state_log.before(batch_id, among=batch_df.select(*keys))
        # A group that had a result may no longer have one, so also write a tombstone for it.
        tombstones_df = (
            None
            if history_df is None
            else as_tombstones(history_df.select(*keys).distinct())
        )
        upserts_df = as_upserts(compute(union_by_name(history_df, batch_df)))
        job.commit(
            batch_id,
            {table: union_by_name(upserts_df, tombstones_df)},
            {state_log: batch_df},
        )

    job.each_batch(name, df, process_batch)
    return table


def derive_groups(
    job: Job,
    name: str,
    upstream: KeyedTable,
    group_keys: Sequence[str],
    compute: Transform,
    keys: Sequence[str],
) -> KeyedTable:
    """Apply ``compute`` to each affected group of an upstream table, writing only changed rows.

    This allows a ranking or second aggregation on top of an updating aggregation, which Spark
    doesn't support natively.

    Args:
        group_keys: A subset of the upstream table's key columns.
        keys: The columns that identify a result row. Must include ``group_keys``.
    """
    table = job.keyed_table(name, keys)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = changes_df.select(*group_keys)
        existing_df = table.before(batch_id, among=affected_keys_df)
        upstream_df = upstream.before(
            batch_id + 1, among=None if existing_df is None else affected_keys_df
        )
        table.write(diff_tables(existing_df, compute(upstream_df), keys), batch_id)

    upstream.follow(process_batch)
    return table


def maintain_changelog(job: Job, name: str, upstream: KeyedTable) -> AppendTable:
    """Append every row added to or removed from ``upstream`` to a changelog, with its ``kind``.

    The upstream table must have one row per key.
    """
    changelog = job.append_table(name)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = changes_df.select(upstream.keys)
        old_df, new_df = (
            upstream.before(n, among=affected_keys_df) for n in (batch_id, batch_id + 1)
        )
        paired_df = pair_by_key(
            new_df.limit(0) if old_df is None else old_df, new_df, upstream.keys
        )
        changelog_df = to_changelog_rows(paired_df, col("_old"), col("_new"))
        changelog.write(
            changelog_df.select("kind", *upstream.keys, "image.*"), batch_id
        )

    upstream.follow(process_batch)
    return changelog


def maintain_value_counts(
    job: Job,
    name: str,
    upstream: KeyedTable,
    columns: Sequence[str],
    view: Transform = unchanged,
) -> KeyedTable:
    """Maintain the ``row_count`` of each combination of values in a ``view`` of an updating table.

    Replaced and deleted rows are retracted. Counts cancel exactly, so retracted rows have no
    effect on the sums, means, minimums and maximums derived from them.
    """
    table = job.keyed_table(name, columns)

    def with_weight(df: DataFrame | None, weight: int) -> DataFrame | None:
        return None if df is None else view(df).withColumn("row_count", lit(weight))

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return sum_by(columns, "row_count")(counts_df).withColumn(
            DELETED, col("row_count") == 0
        )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = changes_df.select(upstream.keys)
        old_df = upstream.before(batch_id, among=affected_keys_df)
        new_df = upstream.before(
            batch_id + 1, among=None if old_df is None else affected_keys_df
        )
        merge_into(
            table,
            union_by_name(with_weight(old_df, -1), with_weight(new_df, 1)),
            sum_counts,
            batch_id,
        )

    upstream.follow(process_batch)
    return table
