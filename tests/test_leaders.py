"""Tests for top-N rankings over time, where entries can drop in rank."""

import random
from itertools import zip_longest

from pyspark.sql.functions import col

from rillwork import jobs
from rillwork.operators.leaders import rank_changes
from rillwork.sources.tables import SCORE_CHANGES
from tests.support import create_df, in_order, write_landing_file, collect_sorted_rows


def test_rank_changes_match_full_recomputation_at_each_change(spark):
    rng = random.Random(0)
    intervals = []
    for entry in range(400):
        valid_from, group = rng.randrange(-300, 300), rng.choice(
            [0, 0, 0, None, entry % 20]
        )
        valid_to = rng.choice([valid_from + 1, valid_from + rng.randint(1, 400), None])
        intervals.append((group, entry, valid_from, valid_to))

    def get_top_entries(group: int | None, time: int) -> list[int]:
        candidates = (
            interval
            for interval in intervals
            if interval[0] == group and interval[2] <= time
        )
        return [
            entry
            for _, entry, _, valid_to in candidates
            if valid_to is None or time < valid_to
        ][:3]

    change_points = {
        (interval[0], time)
        for interval in intervals
        for time in interval[2:]
        if time is not None
    }
    expected = [
        (time, rank, old, new)
        for group, time in change_points
        for rank, (old, new) in enumerate(
            zip_longest(get_top_entries(group, time - 1), get_top_entries(group, time)),
            1,
        )
        if old != new
    ]
    intervals_df = create_df(
        spark, intervals, "team int, place int, since bigint, until bigint"
    )
    changes_df = rank_changes(intervals_df, ["team"], ["place"], 3)
    entry_cols = (col(side)["place"].alias(side) for side in ("old", "new"))
    assert collect_sorted_rows(changes_df.select("at", "rn", *entry_cols)) == in_order(
        expected
    )


def test_leaderboard_changelog_applies_late_changes_in_sequence_order(
    spark, source, run
):
    def make_change(change_no: int, name: str, score: float | None) -> dict:
        row = None if score is None else {"name": name, "gender": "f", "score": score}
        return {
            "change_no": change_no,
            "op": "u",
            "score_id": ord(name),
            "after_row": row,
        }

    write_landing_file(
        source,
        SCORE_CHANGES,
        [make_change(1, "A", 90), make_change(4, "A", None), make_change(3, "C", 70)],
    )
    jobs.score_leaderboard_changelog(spark, source, run)
    write_landing_file(
        source,
        SCORE_CHANGES,
        [make_change(2, "B", 80), make_change(1, "A", 90), make_change(5, "C", None)],
    )
    changelog_df = jobs.score_leaderboard_changelog(spark, source, run)
    assert collect_sorted_rows(
        changelog_df, "change_no", "rn", "kind", "name", "score_amt"
    ) == [
        (1, 1, "+I", "A", 90),
        (2, 2, "+I", "B", 80),
        (4, 1, "+U", "B", 80),
        (4, 1, "-U", "A", 90),
        (4, 2, "+U", "C", 70),
        (4, 2, "-U", "B", 80),
        (5, 2, "-D", "C", 70),
    ]


def test_replaying_changelog_rebuilds_leaderboard(spark, data):
    source, leaderboard = data / "sf0.01", {}
    changelog = collect_sorted_rows(jobs.score_leaderboard_changelog(spark, source))
    for _, gender, rank, kind, *entry in sorted(
        changelog, key=lambda row: (row[0], row[3][0] == "+")
    ):
        if kind.startswith("+"):
            leaderboard[gender, rank] = entry
        else:
            assert leaderboard.pop((gender, rank)) == entry
    rebuilt = in_order((*key, *entry) for key, entry in leaderboard.items())
    assert rebuilt == collect_sorted_rows(jobs.score_leaderboard_sync(spark, source))
