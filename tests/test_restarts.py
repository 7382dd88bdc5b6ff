"""Check that streaming results stay correct across multiple batches, a crash and a restart."""

import random
import re
from dataclasses import replace
from pathlib import Path

import pytest

from rillwork import Run, jobs
from rillwork.sources.tables import MEMBERS
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    remove_last_commit,
    write_landing_file,
    get_reference_sql,
)

# Batch jobs have no checkpoint to resume from, and exactly_once_line_pairs injects its own failure.
EXCLUDED_JOBS = {
    "ad_click_through",
    "audience_membership",
    "audience_overlap",
    "city_top_pages",
    "click_log_backfill",
    "click_record_decode",
    "converted_revenue_by_hour",
    "custom_sql_functions",
    "event_export_csv",
    "event_hour_grid",
    "exactly_once_line_pairs",
    "first_two_friends",
    "friend_pairs",
    "friend_stats_by_gender",
    "member_database_import",
    "member_phone_numbers",
    "member_tags",
    "nested_name_fields",
    "person_catalog_table",
    "quoted_csv_load",
    "rate_validity_periods",
    "score_totals_changelog",
    "slowest_input_watermark",
    "top_two_scores",
    "word_count_files",
}
STREAMING_JOBS = [
    name
    for name in jobs.__all__
    if name not in EXCLUDED_JOBS and get_reference_sql(getattr(jobs, name))
]


def split_into_three_batches(rows: list[dict], seed: str) -> list[list[dict]]:
    """Split rows at points that vary by seed, so either of two input streams may be ahead."""
    rng = random.Random(seed)
    first_end, second_end = (
        int(len(rows) * rng.uniform(low, low + 0.3)) for low in (0.15, 0.55)
    )
    return [rows[:first_end], rows[first_end:second_end], rows[second_end:]]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_job_resumes_without_data_loss_or_duplicates(together, name):
    def check(spark, work_dir: Path, name: str) -> None:
        job = getattr(jobs, name)
        reference_sql = get_reference_sql(job)
        source = work_dir / "source"
        run = Run(f"{work_dir}/output", f"{work_dir}/checkpoint")
        batches_by_table = {
            table: split_into_three_batches(rows, table.name)
            for table, rows in awkward_tables.generate_tables(seed=2).items()
            if re.search(rf"\b{table.name}\b", reference_sql)
        }
        if job is jobs.event_member_lookup:
            write_landing_file(
                source,
                MEMBERS,
                (row for batch in batches_by_table.pop(MEMBERS) for row in batch),
            )

        for table, (first_batch, _, _) in batches_by_table.items():
            write_landing_file(source, table, first_batch)
        job(spark, source, run)
        remove_last_commit(run.checkpoint)

        for table, (_, second_batch, third_batch) in batches_by_table.items():
            write_landing_file(source, table, second_batch)
            write_landing_file(source, table, third_batch)
        result_df = job(
            spark, source, replace(run, files_per_batch=1, end_of_input=True)
        )

        assert_matches_sql(result_df, source, reference_sql)

    together(check)
