"""Check each job against its reference SQL on typical, edge-case and empty input."""

from pathlib import Path

import pytest

from rillwork import Run, jobs
from tests import awkward_tables
from tests.support import assert_matches_sql, write_landing_file, get_reference_sql

JOBS_WITH_SQL = [
    name for name in jobs.__all__ if get_reference_sql(getattr(jobs, name))
]

pytestmark = pytest.mark.parametrize("name", JOBS_WITH_SQL)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Path:
    source = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward_tables.generate_tables(seed=1).items():
        write_landing_file(source, table, reversed(rows))
    return source


@pytest.fixture(scope="session")
def nothing(spark, tmp_path_factory) -> Path:
    source = tmp_path_factory.mktemp("nothing")
    for table in awkward_tables.generate_tables():
        write_landing_file(source, table, [])
    return source


def test_matches_sql_on_typical_input(data, together, name):
    def check(spark, _: Path, name: str) -> None:
        job = getattr(jobs, name)
        source = data / "sf0.001"
        assert_matches_sql(job(spark, source), source, get_reference_sql(job))

    together(check)


def test_matches_sql_on_edge_case_input_in_batch_mode(awkward, together, name):
    def check(spark, work_dir: Path, name: str) -> None:
        job = getattr(jobs, name)
        supports_batch = job is not jobs.exactly_once_line_pairs
        run = Run(
            f"{work_dir}/output", f"{work_dir}/checkpoint", as_batch=supports_batch
        )
        assert_matches_sql(job(spark, awkward, run), awkward, get_reference_sql(job))

    together(check)


def test_matches_sql_on_empty_input(nothing, together, name):
    def check(spark, _: Path, name: str) -> None:
        job = getattr(jobs, name)
        assert_matches_sql(job(spark, nothing), nothing, get_reference_sql(job))

    together(check)
