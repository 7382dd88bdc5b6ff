import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from rillwork.llm.byte_pairs import ID_TYPE
from rillwork.llm.corpus import row_key
from rillwork.llm.packing import DeficitRoundRobin, pack_documents, assemble_sequences
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose
from tests.support import create_df, get_query_plan, collect_sorted_rows


def create_corpus(spark, sources: list):
    rng = random.Random(0)
    texts = [
        *(generate_prose(rng, rng.randint(1, 150)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(n, text, sources[n % len(sources)]) for n, text in enumerate(texts)]
    return create_df(spark, rows, "doc_id long, text string, source string"), texts


def simulate_deficit_round_robin(
    totals: list[int], quanta: list[Fraction]
) -> list[int]:
    """Return each token's queue index, in the order naive deficit round-robin serves them."""
    remaining = list(totals)
    deficits = [Fraction(0)] * len(totals)
    schedule = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            n_served = min(int(deficits[queue]), remaining[queue])
            deficits[queue] -= n_served
            remaining[queue] -= n_served
            schedule += [queue] * n_served
    return schedule


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 150)), min_size=1, max_size=5)
)
def test_deficit_round_robin_matches_naive_simulation(queues):
    totals = [total for total, _ in queues]
    quanta = [Fraction(sixteenths, 16) for _, sixteenths in queues]
    scheduler = DeficitRoundRobin(np.array(totals), np.array(quanta, float))
    turns = scheduler.turns(
        np.arange(len(totals)), np.zeros(len(totals), int), np.array(totals)
    )
    schedule = [None] * sum(totals)
    for queue, length, offset in zip(*turns):
        schedule[offset : offset + length] = [queue] * length
    assert schedule == simulate_deficit_round_robin(totals, quanta)


@pytest.mark.parametrize("max_queues", [256, 2])
def test_packs_every_token_once_and_fills_windows(
    spark, byte_pairs, tokenizer, max_queues
):
    df, texts = create_corpus(spark, ["hot", "hot", "hot", None, "", "a", "b"])
    packed_table = pack_documents(
        df, byte_pairs, window=64, max_queues=max_queues
    ).toArrow()

    ids_by_doc = defaultdict(list)
    for doc_id, start, length, segment in collect_sorted_rows(
        packed_table, "doc_id", "start", "length", "ids"
    ):
        assert (start, length * ID_TYPE.itemsize) == (
            len(ids_by_doc[doc_id]),
            len(segment),
        )
        ids_by_doc[doc_id] += np.frombuffer(segment, ID_TYPE).tolist()
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert ids_by_doc == {n: [*encoding.ids, 1] for n, encoding in enumerate(encodings)}

    n_packed = 0
    for sequence_id, offset, length in collect_sorted_rows(
        packed_table, "sequence_id", "offset", "length"
    ):
        assert (sequence_id, offset) == divmod(
            n_packed, 64
        ) and 0 < length <= 64 - offset
        n_packed += length


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark, byte_pairs):
    shares = {"a": 0.5, "b": 0.3, None: 0.2}
    packed_df = pack_documents(
        create_corpus(spark, list(shares))[0], byte_pairs, window=128, shares=shares
    )
    windows = defaultdict(Counter)
    for sequence_id, source, length in collect_sorted_rows(
        packed_df, "sequence_id", "source", "length"
    ):
        windows[sequence_id][source] += length
    mixed_windows = [window for window in windows.values() if window["a"]][:-2]
    assert len(mixed_windows) > 50
    for source, share in shares.items():
        assert all(abs(window[source] - 128 * share) < 3 for window in mixed_windows)
        assert (
            abs(
                sum(window[source] for window in mixed_windows)
                - 128 * share * len(mixed_windows)
            )
            < 3
        )


def test_packing_is_independent_of_partitioning(spark, setting, byte_pairs):
    df, _ = create_corpus(spark, ["a", "b", "b"])
    expected = collect_sorted_rows(
        pack_documents(df.coalesce(1), byte_pairs, window=100)
    )
    setting("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sorted_rows(pack_documents(df.repartition(5), byte_pairs, window=100))
        == expected
    )


@pytest.mark.parametrize(
    ("words", "tail"), [(10, [257, 257, 1, 9, 9, 9, 9, 9]), (9, [257, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, byte_pairs, words, tail
):
    df = create_df(
        spark, [(1, " a" * words, "s")], "doc_id long, text string, source string"
    )
    sequences_df = assemble_sequences(
        pack_documents(df, byte_pairs, window=8), window=8, pad_id=9
    )
    ids = [
        np.frombuffer(id_bytes, ID_TYPE).tolist()
        for _, id_bytes in collect_sorted_rows(sequences_df, "sequence_id", "ids")
    ]
    assert ids == [[257] * 8, tail]


@pytest.mark.parametrize(("sources", "max_queues"), [(300, 256), (12, 0)])
def test_mixture_is_preserved_when_sources_share_a_queue(
    spark, byte_pairs, sources, max_queues
):
    source_names = [None, *map(str, range(1, sources))]
    rows = [(n, " a" * 3, source_names[n % sources]) for n in range(12 * sources)]
    df = create_df(spark, rows, "doc_id long, text string, source string")
    packed_df = pack_documents(df, byte_pairs, window=sources, max_queues=max_queues)
    token_counts = dict.fromkeys(source_names, 0)
    for _, _, source, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "source", "length"
    ):
        token_counts[source] += length
        # Allow an imbalance of one four-token document plus one token of deficit.
        assert max(token_counts.values()) - min(token_counts.values()) <= 5
    assert set(token_counts.values()) == {12 * 4}


@pytest.mark.parametrize("max_queues", [256, 1])
def test_token_ids_are_not_shuffled_sorted_or_broadcast(spark, byte_pairs, max_queues):
    packed_df = pack_documents(
        create_corpus(spark, ["a", "b", None])[0], byte_pairs, max_queues=max_queues
    )
    downstream_plan, ids_scan, *other_scans = get_query_plan(packed_df).split(
        "FileScan"
    )
    assert "ids#" in ids_scan.splitlines()[0]
    assert not any("ids#" in scan for scan in other_scans)
    assert not any(
        operator in downstream_plan for operator in ("Exchange", "Sort", "Broadcast")
    )


@pytest.mark.parametrize("max_queues", [256, 0])
def test_edge_case_and_duplicate_rows_are_packed_in_hash_order(
    spark, byte_pairs, max_queues
):
    rows = [
        (doc_id, text, source)
        for doc_id in (None, 1, 1, 2)
        for text in (None, "", "one two", "three four five six seven")
        for source in (None, "", "a")
    ]
    df = create_df(spark, rows, "doc_id long, text string, source string").repartition(
        5
    )
    hashed_df = df.select(xxhash64(row_key()), "source", "doc_id", "text")
    expected = defaultdict(list)
    actual = defaultdict(list)
    for _, source, doc_id, text in collect_sorted_rows(hashed_df):
        expected[source] += [
            (doc_id, token) for token in [*byte_pairs.encode(text or ""), 1]
        ]

    packed_df = pack_documents(df, byte_pairs, window=8, max_queues=max_queues)
    segments = collect_sorted_rows(
        packed_df, "sequence_id", "offset", "source", "doc_id", "ids"
    )
    for _, _, source, doc_id, ids in segments:
        actual[source] += [
            (doc_id, token) for token in np.frombuffer(ids, ID_TYPE).tolist()
        ]
    assert actual == expected


def test_empty_input_produces_no_segments(spark, byte_pairs):
    empty_df = create_df(spark, [], "doc_id long, text string, source string")
    assert collect_sorted_rows(pack_documents(empty_df, byte_pairs)) == []
