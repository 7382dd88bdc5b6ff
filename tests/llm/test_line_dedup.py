import random

import pytest

from rillwork.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps, unpack_bitmap
from tests.llm.corpora import documents, create_text_df
from tests.support import collect_sorted_rows


def deduplicate_lines(df, **thresholds) -> list[tuple]:
    return collect_sorted_rows(
        apply_bitmaps(df, compute_keep_bitmaps(df, **thresholds))
    )


@pytest.mark.parametrize("tasks", [1, 40])
def test_deduplication_is_independent_of_range_partition_boundaries(
    spark, setting, tasks
):
    setting("spark.sql.shuffle.partitions", str(tasks))
    rng = random.Random(0)
    keys = ["hot"] * 15 + [f"key {n}" for n in range(30)]
    doc_lines = [rng.choices(keys, k=5) for _ in range(35)]

    def should_keep(line: str, doc_id: int) -> bool:
        matching_doc_ids = [n for n, lines in enumerate(doc_lines) if line in lines]
        return len(matching_doc_ids) < 4 or doc_id == matching_doc_ids[-1]

    expected_lines = [
        [line for line in lines if should_keep(line, n)]
        for n, lines in enumerate(doc_lines)
    ]
    result = deduplicate_lines(
        documents(spark, map("\n".join, doc_lines)), min_length=3, min_documents=4
    )
    assert result == [
        (n, 5, 5 - len(lines), "\n".join(lines))
        for n, lines in enumerate(expected_lines)
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [
        *[(1, "twice\nÉÉÉ")] * 2,
        (None, " LINE\r\nab"),
        (-5, "line\nab\nééé\nline"),
    ]
    assert deduplicate_lines(
        create_text_df(spark, [*rows, (2, None)]), min_length=3, min_documents=2
    ) == [
        (None, 2, 1, "ab"),
        (-5, 4, 0, "line\nab\nééé\nline"),
        (1, 2, 0, "twice\nÉÉÉ"),
        (1, 2, 0, "twice\nÉÉÉ"),
        (2, 1, 0, ""),
    ]


def test_bitmap_is_compact_for_large_document(spark):
    df = documents(spark, ["same\n" * 50_000 + "own", "same"])
    bitmaps_df = compute_keep_bitmaps(df, min_length=1, min_documents=2)
    _, (n_lines, n_dropped, bitmap) = collect_sorted_rows(
        bitmaps_df, "n_lines", "n_dropped", "keep_bitmap"
    )
    assert (n_lines, n_dropped) == (50_001, 50_000)
    assert unpack_bitmap(bitmap).nonzero()[0].tolist() == [50_000]
    assert len(bitmap) < 100
