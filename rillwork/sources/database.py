"""Parallel scans of a relational table with an integer primary key.

Spark's JDBC reader splits the key range into equal-width partitions, which causes severe skew
when keys are clustered. These readers query the database for boundaries that balance row counts
instead. The first and last ranges are unbounded, so every key is covered exactly once.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_FETCH = 10_000


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    schema: str,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the schema's columns over JDBC. Downstream filters are pushed down to the database."""
    jdbc_properties = {"fetchsize": str(_ROWS_PER_FETCH), **(properties or {})}

    def run_query(query: str) -> Sequence[Sequence]:
        return spark.read.jdbc(
            url, f"({query}) answer", properties=jdbc_properties
        ).collect()

    ranges = split_key_ranges(run_query, table, key, connections)
    df = spark.read.jdbc(url, table, predicates=ranges, properties=jdbc_properties)
    return df.to(StructType.fromDDL(schema))


def scan_db_api(
    spark: SparkSession,
    connect: Callable[[], Any],
    table: str,
    key: str,
    schema: str,
    connections: int = 8,
) -> DataFrame:
    """Read the schema's columns through a DB-API module. ``connect`` must be picklable."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fetch_pages(query: str) -> Iterator[Sequence[Sequence]]:
        with closing(connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(query)
            while page := cursor.fetchmany(_ROWS_PER_FETCH):
                yield page

    def run_query(query: str) -> Sequence[Sequence]:
        return [row for page in fetch_pages(query) for row in page]

    ranges = split_key_ranges(run_query, table, key, connections)
    queries = [
        f"SELECT {', '.join(arrow_schema.names)} FROM {table} WHERE {r}" for r in ranges
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id in (n for batch in batches for n in batch["id"].to_pylist()):
            for page in fetch_pages(queries[partition_id]):
                yield pa.record_batch(
                    list(zip(*page, strict=True)), schema=arrow_schema
                )

    return spark.range(len(queries), numPartitions=len(queries)).mapInArrow(
        read_partition, schema
    )


def split_key_ranges(
    run_query: Callable[[str], Sequence[Sequence]],
    table: str,
    key: str,
    num_splits: int,
) -> list[str]:
    """Return SQL predicates for at most ``num_splits`` key ranges with similar row counts."""
    ((row_count,),) = run_query(f"SELECT COUNT(*) AS row_count FROM {table}")
    row_numbers = ", ".join(str(row_count * i // num_splits) for i in range(num_splits))
    sorted_sql = f"SELECT {key} FROM {table} ORDER BY {key}"
    numbered_sql = (
        f"SELECT {key}, ROW_NUMBER() OVER () AS place FROM ({sorted_sql}) in_order"
    )
    rows = run_query(
        f"SELECT {key} FROM ({numbered_sql}) numbered WHERE place IN ({row_numbers})"
    )
    boundaries = sorted(int(row[0]) for row in rows)
    if not boundaries:
        return ["1 = 1"]
    inner_ranges = [
        f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(boundaries)
    ]
    return [f"{key} <= {boundaries[0]}", *inner_ranges, f"{key} > {boundaries[-1]}"]
