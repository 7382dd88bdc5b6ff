"""Helpers for building small inputs and comparing results."""

import importlib
import io
import math
import os
import time
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout, suppress
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillwork import Run, read_table
from rillwork.sources.tables import Table

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_START_TIME = time.time()


def second(epoch_seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=epoch_seconds)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame, so that re-reading it does not start Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_landing_file(
    source: Path, table: Table, rows: pa.Table | Iterable[dict]
) -> None:
    """Write a new Parquet file to a table's landing directory. Missing fields default to null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
        )
    landing_dir = Path(table.path(source))
    landing_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(landing_dir.glob("part-*")))
    temp_file = landing_dir / ".landing"
    pq.write_table(rows, temp_file)
    # Files are ingested in modification time order, so each needs a distinct mtime.
    os.utime(temp_file, (_START_TIME + part_number, _START_TIME + part_number))
    temp_file.rename(landing_dir / f"part-{part_number:04d}.parquet")


def remove_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(checkpoint).glob("progress/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


def output(spark: SparkSession, run: Run, name: str) -> DataFrame:
    return read_table(spark, f"{run.output}/{name}")


def state(spark: SparkSession, run: Run, name: str) -> DataFrame:
    return read_table(spark, f"{run.checkpoint}/state/{name}")


def wait_until(condition: Callable[[], object], timeout_seconds: float = 90) -> None:
    """Poll until a running job meets the condition, tolerating output that does not exist yet."""
    deadline = time.monotonic() + timeout_seconds
    while time.monotonic() < deadline:
        with suppress(FileNotFoundError):
            if condition():
                return
        time.sleep(0.3)
    raise TimeoutError("The live job didn't get there.")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_reference_sql(job: Callable) -> str | None:
    """Return the DuckDB query for a job's result or its fully specified columns, if one exists."""
    try:
        module = importlib.import_module(f"{job.__module__}_sql")
    except ModuleNotFoundError:
        return None
    name = job.__name__.upper()
    return getattr(module, name, None) or getattr(module, f"{name}_FIELDS", None)


def run_sql(source: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = f"{path}/part-*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = _cast_timestamps_to_utc(table.select(columns) if columns else table)
    return in_order(zip(*(column.to_pylist() for column in table.columns), strict=True))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, so rounding error can't reorder rows."""

    def value_sort_key(value) -> tuple:
        return (0,) if value is None else (2,) if value != value else (1, value)

    def non_float_sort_key(row: tuple) -> list:
        return [
            value_sort_key(None if isinstance(value, float) else value) for value in row
        ]

    return sorted(
        rows,
        key=lambda row: (
            non_float_sort_key(row),
            [value_sort_key(value) for value in row],
        ),
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, source: Path | str, statement: str
) -> None:
    expected = run_sql(source, statement)
    actual = result_df.toArrow().select(expected.column_names)
    assert (
        _cast_timestamps_to_utc(actual).schema.types
        == _cast_timestamps_to_utc(expected).schema.types
    )
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
