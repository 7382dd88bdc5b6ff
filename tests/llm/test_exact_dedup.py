import hashlib
import itertools
import random
from collections import Counter

from pyspark.sql.functions import lit

from rillwork.llm import exact_dedup
from rillwork.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.corpora import documents, generate_prose, create_text_df
from tests.support import collect_sorted_rows

ROWS = [
    (3, "a b"),
    (2, "ab"),
    (4, "a\tb"),
    (None, "a b"),
    (7, "A"),
    (7, "A"),
    (9, None),
    (8, ""),
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    groups_df = group_exact_duplicates(create_text_df(spark, ROWS))
    assert collect_sorted_rows(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (4, 3, 4, False),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
    ]
    assert collect_sorted_rows(groups_df, "doc_id", "text_sha256")[2] == (
        3,
        hashlib.sha256(b"ab").hexdigest(),
    )


def test_drop_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    df = create_text_df(spark, ROWS).withColumn("row_key", lit("own"))
    assert collect_sorted_rows(drop_exact_duplicates(df)) == [
        (3, "a b", "own"),
        (7, "A", "own"),
        (8, "", "own"),
    ]


def test_oversized_buckets_are_spilled_and_repartitioned(spark, monkeypatch):
    rng = random.Random(0)
    level_counter = itertools.count()
    monkeypatch.setattr(exact_dedup, "count", lambda: level_counter)
    distinct_texts = [generate_prose(rng, 8) for _ in range(120)] + [
        generate_prose(rng, 300)
    ]
    texts = [
        *distinct_texts,
        *rng.choices(distinct_texts, k=10),
        *[distinct_texts[0]] * 70,
    ]
    # Each hash table holds seven of these texts, so about one bucket in five overflows.
    groups_df = group_exact_duplicates(documents(spark, texts), table_bytes=1100)

    group_sizes = Counter(texts)
    expected = [
        (doc_id, texts.index(text), group_sizes[text])
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(groups_df, "doc_id", "keep_id", "group_size") == expected
    assert next(level_counter) > 2


def test_hash_table_matches_by_content_and_rejects_inserts_when_full():
    table = ContentHashTable(1000)
    contents = [bytes([n]) for n in range(20)]
    first_records = [
        table.first_record(content, n) for n, content in enumerate(contents)
    ]
    assert first_records == [*range(8), *[None] * 12]
    assert [table.first_record(content, 99) for content in contents] == first_records
