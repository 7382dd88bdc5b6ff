"""Test that replaying a changelog matches a full recomputation after every change."""

import math
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillwork.operators.changelog import top_n_changelog, totals_changelog
from rillwork.operators.upserts import diff_tables
from tests.support import assert_same_rows, create_df, in_order, collect_sorted_rows

CHANGE_SCHEMA = "version int, id int, team string, score double, _deleted boolean"

changes = st.tuples(
    st.integers(0, 5),
    st.sampled_from(["a", "b", None]),
    st.sampled_from([None, 0.0, 0.1, 0.2, -7.5, 4e11]),
    st.sampled_from([False, False, True]),
)


def collect_totals_changelog(spark, history: list[tuple]) -> list[tuple]:
    changes_df = create_df(
        spark, [(n, *change) for n, change in enumerate(history)], CHANGE_SCHEMA
    )
    return collect_sorted_rows(
        totals_changelog(changes_df, ["id"], "version", ["team"], "score", 6)
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(changes, min_size=25, max_size=60))
def test_totals_changelog_matches_full_recomputation(spark, history):
    changelog = collect_totals_changelog(spark, history)
    source_table = {}
    replayed_totals = {}
    for version, (key, team, score, deleted) in enumerate(history):
        source_table[key] = None if deleted else (team, score or 0.0)
        emitted = [row for row in changelog if row[0] == version]
        for _, group, row_kind, *row_image in sorted(
            emitted, key=lambda row: row[2].startswith("+")
        ):
            if row_kind.startswith("-"):
                assert replayed_totals.pop(group) == row_image
            else:
                assert replayed_totals.setdefault(group, row_image) is row_image

        scores_by_team = defaultdict(list)
        for team, score in filter(None, source_table.values()):
            scores_by_team[team].append(score)
        assert_same_rows(
            in_order((team, *row_image) for team, row_image in replayed_totals.items()),
            in_order(
                (team, len(scores), math.fsum(scores))
                for team, scores in scores_by_team.items()
            ),
        )


@pytest.mark.parametrize("mistake", [1e30, -1.7e308, math.inf, math.nan])
def test_total_recovers_after_extreme_value_is_corrected(spark, mistake):
    changelog = collect_totals_changelog(
        spark, [(1, "a", 0.1, False), (2, "a", mistake, False), (2, "a", 0.2, False)]
    )
    new_totals = [
        (total,) for _, _, row_kind, _, total in changelog if row_kind.startswith("+")
    ]
    assert_same_rows(new_totals, [(0.1,), (mistake,), (0.3,)])


@pytest.mark.parametrize("n", [1, 4])
def test_top_n_changelog_matches_full_recomputation(spark, n):
    rng = random.Random(n)
    rows = [
        (seq, rng.choice("aaab"), seq // 40 + rng.randrange(6)) for seq in range(400)
    ]
    df = create_df(spark, rows, "seq int, team string, score int")

    changelog_df = top_n_changelog(df, ["team"], "seq", "score", n)

    rankings, expected = defaultdict(list), []
    for seq, team, score in rows:
        old_top_n = rankings[team]
        new_top_n = rankings[team] = sorted([*old_top_n, (-score, seq)])[:n]
        for index, (_, ranked_seq) in enumerate(new_top_n):
            if index >= len(old_top_n):
                expected.append((seq, index + 1, "+I", ranked_seq))
            elif old_top_n[index][1] != ranked_seq:
                expected += [
                    (seq, index + 1, "-U", old_top_n[index][1]),
                    (seq, index + 1, "+U", ranked_seq),
                ]
    assert collect_sorted_rows(
        changelog_df.select("cause", "rn", "kind", "holder.seq")
    ) == in_order(expected)


def test_diff_tables_excludes_unchanged_rows(spark):
    old_df = create_df(
        spark, [(None, 1), (1, None), (2, 2), (3, 3)], "key int, value int"
    )
    new_df = create_df(
        spark, [(None, 1), (1, None), (2, None), (4, None)], "key int, value int"
    )
    expected = [(2, None, False), (3, None, True), (4, None, False)]
    assert collect_sorted_rows(diff_tables(old_df, new_df, ["key"])) == expected
