"""Changes to a keyed table: rows that replace their key, and tombstones that delete it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, desc, isnull, lit, struct

from rillwork.frames import aggregate, stack
from rillwork.operators.ranking import RANK, top_n

DELETED = "_deleted"


def as_upserts(rows: DataFrame) -> DataFrame:
    """Mark plain rows as replacing their key. Rows that are changes already stay as they are."""
    return rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False))


def tombstones(keys: DataFrame) -> DataFrame:
    return keys.withColumn(DELETED, lit(True))


def live(changes: DataFrame) -> DataFrame:
    """The plain rows among the changes."""
    return changes.where(~col(DELETED)).drop(DELETED)


def latest(rows: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Each key's whole row with the greatest version."""
    newest_first = [desc(column) for column in version]
    return top_n(rows, keys, newest_first, 1, rank=f"_{RANK}").drop(f"_{RANK}")


def paired_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key of two tables with its other columns as ``_old`` and ``_new``; null if absent."""
    values = struct(*(column for column in new.columns if column not in keys))
    both = stack(
        old.select(*keys, values.alias("_old")), new.select(*keys, values.alias("_new"))
    )
    return aggregate(
        both, keys, {side: any_value(side, True) for side in ("_old", "_new")}
    )


def changes_between(
    old: DataFrame | None, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The fewest changes that turn one table with unique keys into another."""
    if old is None:
        return as_upserts(new)
    changed = paired_by_key(old, new, keys).where(~col("_old").eqNullSafe(col("_new")))
    changes = changed.select(*keys, "_new.*", isnull("_new").alias(DELETED))
    return changes.select(*new.columns, DELETED)


def from_captured(
    changes: DataFrame, keys: Sequence[str], version: str, after: str
) -> DataFrame:
    """Turn a database's captured changes into upserts and tombstones.

    ``op`` is ``r`` (snapshot), ``c``, ``u`` or ``d``, and ``after`` names the struct with the new
    row. The row before a change is never needed, so it may be missing or wrong.
    """
    deleted = (col("op") == "d") | isnull(after)
    return changes.select(*keys, version, f"{after}.*", deleted.alias(DELETED))
