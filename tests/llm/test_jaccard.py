import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rillwork.llm import jaccard
from rillwork.llm.components import connected_components
from rillwork.llm.jaccard import (
    InvertedIndex,
    JaccardThreshold,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    create_text_df,
)
from tests.support import create_df, collect_sorted_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(texts: list, threshold: JaccardThreshold) -> list[tuple]:
    shingle_sets = [shingles(text, threshold.width) for text in texts]
    neighbors = [
        {
            n
            for n, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= threshold.percent * len(a | b)
        }
        for a in shingle_sets
    ]

    def find_component_id(visited: set[int]) -> int:
        expanded = visited.union(*(neighbors[n] for n in visited))
        return min(visited) if expanded == visited else find_component_id(expanded)

    return [
        (n, len(s), find_component_id({n}), len(neighbors[n] - {n}))
        for n, s in enumerate(shingle_sets)
    ]


def generate_similar_texts() -> list:
    """Generate a corpus of near duplicates.

    It includes one cluster with a third of the rows, a chain of incremental edits, texts that
    share a passage, and texts drawn from a tiny vocabulary.
    """
    rng = random.Random(0)
    base_text = generate_prose(rng, 120)
    passage = generate_prose(rng, 40)
    chain = [generate_prose(rng, 150)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(100)]
        + chain
        + EDGE_CASE_TEXTS
    )
    texts += [f"{passage} {generate_prose(rng, rng.randint(0, 12))}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(90)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "tile"),
    [(4, 85, 10**6), (4, 85, 9000), (5, 80, 5000), (1, 40, 20_000)],
)
def test_components_and_link_counts_match_brute_force(together, width, percent, tile):
    def check(spark, _, width: int, percent: int, tile: int) -> None:
        texts = generate_similar_texts()
        threshold = JaccardThreshold(width, percent)
        joined_df = jaccard_join(documents(spark, texts), threshold, tile)
        result = collect_sorted_rows(
            joined_df, "doc_id", "n_shingles", "component_id", "n_links"
        )
        assert result == brute_force_groups(texts, threshold)

    together(check)


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    base_text = generate_prose(rng, 400)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(150)]
    original_seats = jaccard._seats
    assignment_counts = []

    def spy_on_seats(clusters_df, *args):
        assignments_df = original_seats(clusters_df, *args)
        # Other tests may be running joins in the background, in a separate session.
        if clusters_df.sparkSession is spark:
            assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(jaccard, "_seats", spy_on_seats)
    joined_df = jaccard_join(documents(spark, texts * 2), tile_shingles=20_000)
    assert collect_sorted_rows(joined_df, "component_id", "n_links") == [(0, 299)] * 300
    assert assignment_counts == [0]


@given(
    st.integers(1, 100), st.lists(st.sets(st.integers(0, 59), max_size=9), max_size=8)
)
def test_all_pairs_of_central_sets_meet_threshold(percent, diffs):
    center = set(range(40))
    threshold = JaccardThreshold(percent=percent)
    sets = [center ^ diff for diff in diffs]
    central_sets = [
        s for s in sets if threshold.is_central(len(s & center), len(s), len(center))
    ]
    assert all(
        100 * len(a & b) >= percent * len(a | b)
        for a in central_sets
        for b in central_sets
    )


def test_threshold_is_inclusive_and_one_row_is_kept_per_component(spark):
    def make_text(start: int, stop: int) -> str:
        return " ".join(map(str, range(start, stop)))

    rows = [
        (5, make_text(0, 20)),
        (5, make_text(0, 20)),
        (None, make_text(0, 17)),
        (6, make_text(4, 20)),
    ]
    rows += [
        (7, make_text(3, 20).upper()),
        (8, make_text(50, 66)),
        (9, make_text(50, 70)),
        (1, ""),
        (2, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_text_df(spark, rows), JaccardThreshold(1, 85)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (5,),
        (8,),
        (9,),
    ]


@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=8))
def test_inverted_index_overlaps_match_intersection_sizes(sets):
    arrays = [np.array(sorted(s)) for s in sets]
    overlaps = InvertedIndex(arrays).overlaps_in_turn(arrays)
    assert [row.tolist() for row in overlaps] == [
        [len(a & b) for b in sets] for a in sets
    ]


def test_long_shuffled_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(1, 201), 200)
    edges_df = create_df(
        spark, [*zip(nodes, nodes[1:]), (500, 400), (7, 7), (0, 0)], "a long, b long"
    )
    expected = [*((node, 1) for node in range(2, 201)), (500, 400)]
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == expected
