"""Top-N rankings per group over time, as entries are added and removed.

Removals can promote any entry, however low its rank. Skewed groups are therefore split into time
slices. A slice needs only the entries added or removed within it, plus the top entries that span
it entirely. The latter are computed over aligned blocks of 1, 2, 4 ... slices.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import groupby, zip_longest
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from rillwork.frames import union_by_name
from rillwork.operators.ranking import RANK, top_n
from rillwork.plans.slices import SLICE, SliceBoundaries


def rank_changes(
    intervals: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return a row each time the entry at one of a group's top ``n`` ranks changes.

    Args:
        intervals: Distinct entries, each active from the integer ``since`` up to ``until``, or
            indefinitely if ``until`` is null.
        order_cols: The ranking order. Entries that are active at the same time must not tie.

    Returns:
        ``at``, ``rn``, and the ``old`` and ``new`` entries as structs (null for an empty rank).
    """
    slices = SliceBoundaries.plan(intervals, keys, ["since"])
    slice_keys = [*keys, SLICE]
    entries = intervals.withColumn("entry", struct("*"))
    with_start = slices.assign(entries).withColumnRenamed(SLICE, "first")
    with_end = slices.assign(
        with_start.withColumn("since", coalesce("until", lit(2**63 - 1)))
    )
    sliced = with_end.withColumn("since", col("entry.since")).withColumnRenamed(
        SLICE, "last"
    )

    endpoints = sliced.withColumn(
        SLICE, explode(array_distinct(array("first", "last")))
    )
    events = endpoints.withColumns(
        {
            "comes": when(col(SLICE) == col("first"), col("since")),
            "goes": when(col(SLICE) == col("last"), col("until")),
        }
    )
    candidates = union_by_name(
        events,
        _top_spanning_entries(sliced, keys, order_cols, n) if slices.hot else None,
    )
    slice_rank = row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_cols))
    ranked = candidates.select(
        *slice_keys, "entry", "comes", "goes", slice_rank.alias("place")
    )

    def process_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        changes = _iter_rank_changes(
            table["comes"].to_pylist(), table["goes"].to_pylist(), n
        )
        times, ranks, old, new = (
            pa.array(x, pa.int64()) for x in list(zip(*changes)) or [()] * 4
        )
        values = table["entry"]
        return pa.table(
            {"at": times, RANK: ranks, "old": values.take(old), "new": values.take(new)}
        )

    entry_type = f"struct<{', '.join(f'`{name}`: {data_type}' for name, data_type in intervals.dtypes)}>"
    typed = ranked.withColumn("entry", col("entry").cast(entry_type))
    schema = f"at bigint, {RANK} bigint, old {entry_type}, new {entry_type}"
    return typed.groupBy(*slice_keys).applyInArrow(process_slice, schema)


def _top_spanning_entries(
    sliced: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """For each slice, return the top entries that start before it and end after it."""
    num_spanned = col("last") - col("first") - 1
    lengths = transform(
        sequence(lit(0), ceil(log2(num_spanned))), lambda level: 2**level
    )
    low = ceil((col("first") + 1) / col("length"))
    high = floor(expr("last / length")) - 1
    # Together, the first and last blocks of each length that fit in the spanned range cover it.
    blocks = (
        sliced.where(num_spanned > 0)
        .withColumn("length", explode(lengths.cast("array<bigint>")))
        .where(low <= high)
        .withColumn("run", explode(array_distinct(array(low, high))))
    )
    covered_slices = expr("sequence(run * length, (run + 1) * length - 1)")
    top_entries = top_n(blocks, [*keys, "length", "run"], order_cols, n)
    return top_entries.select(
        "entry", "entry.*", explode(covered_slices).alias(SLICE)
    ).distinct()


def _iter_rank_changes(
    starts: list[int | None], ends: list[int | None], n: int
) -> Iterator[tuple]:
    """Yield (time, rank, old index, new index) for entries listed in rank order."""
    heap = [index for index, time in enumerate(starts) if time is None]
    removed: set[int] = set()

    def peek_top_n() -> list[int]:
        top_indices = []
        while heap and len(top_indices) < n:
            if (index := heapq.heappop(heap)) not in removed:
                top_indices.append(index)
        for index in top_indices:
            heapq.heappush(heap, index)
        return top_indices

    events = [
        (time, index, True) for index, time in enumerate(starts) if time is not None
    ]
    events += [
        (time, index, False) for index, time in enumerate(ends) if time is not None
    ]
    before = peek_top_n()
    for time, events_at_time in groupby(sorted(events), itemgetter(0)):
        for _, index, is_start in events_at_time:
            if is_start:
                heapq.heappush(heap, index)
            else:
                removed.add(index)
        after = peek_top_n()
        for rank, (old, new) in enumerate(zip_longest(before, after), 1):
            if old != new:
                yield time, rank, old, new
        before = after
