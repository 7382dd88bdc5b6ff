"""Test queries on typical, edge-case and empty tables, against reference SQL where available."""

from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rillwork.llm import queries
from tests.llm.corpora import generate_mixed_texts, write_tables
from tests.support import (
    assert_matches_sql,
    in_order,
    collect_sorted_rows,
    get_reference_sql,
)

QUERIES = [
    "deduplicated_lines",
    "exact_copy_groups",
    "license_scan",
    "near_copy_groups",
    "packed_pieces",
    "personal_data_spans",
    "predicted_languages",
    "quality_verdicts",
    "token_round_trip",
    "toxicity_scores",
]
QUERIES_WITH_SQL = [
    name for name in QUERIES if get_reference_sql(getattr(queries, name))
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key row_no size ids score spans kept rank holder n_words position count".split()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_typical_input(data, together, name):
    def check(spark, _: Path, name: str) -> None:
        query = getattr(queries, name)
        source = data / "sf0.001"
        assert_matches_sql(query(spark, source), source, get_reference_sql(query))

    together(check)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_texts(together, name):
    def check(spark, folder: Path, name: str) -> None:
        rows = [
            {"doc_id": n - 30, "text": text}
            for n, text in enumerate(generate_mixed_texts())
        ]
        query = getattr(queries, name)
        source = write_tables(folder, rows)
        assert_matches_sql(query(spark, source), source, get_reference_sql(query))

    together(check)


@pytest.mark.parametrize("name", QUERIES)
def test_preserves_rows_with_nulls_duplicates_and_conflicting_columns(together, name):
    def check(spark, folder: Path, name: str) -> None:
        doc_ids = [None, 1, 1, -(2**63), 2**63 - 1, *range(5, 200)]
        rows = [
            {"doc_id": doc_id, "text": text, "lang": lang, "source": lang and ""}
            for doc_id, text, lang in zip(
                doc_ids, generate_mixed_texts(1), cycle(["aa", None])
            )
        ]
        rows += [{}, {}, *rows[:8]]
        labels = zip(doc_ids[:31] * 2, cycle([0, 0, None, 1]))
        source = write_tables(
            folder, rows, [{"doc_id": i, "toxic": toxic} for i, toxic in labels]
        )
        table = pq.read_table(folder / "documents.parquet")
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.array(["other"] * len(table)))
        # Deliberately replace one text with invalid UTF-8.
        raw_texts = [
            b"\xff a\xe2\x82",
            *table["text"].cast(pa.binary()).to_pylist()[1:],
        ]
        table = table.set_column(1, "text", pa.array(raw_texts).view(pa.string()))
        pq.write_table(table, folder / "documents.parquet")

        result_df = getattr(queries, name)(spark, source)
        if name == "packed_pieces":
            result_df = result_df.where("start = 0")
        assert collect_sorted_rows(result_df, "doc_id") == in_order(
            (row.get("doc_id"),) for row in rows
        )

    together(check)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(together, name):
    def check(spark, folder: Path, name: str) -> None:
        assert (
            collect_sorted_rows(getattr(queries, name)(spark, write_tables(folder, [])))
            == []
        )

    together(check)


@pytest.mark.parametrize("name", QUERIES)
def test_single_null_row_returns_one_row(together, name):
    def check(spark, folder: Path, name: str) -> None:
        result_df = getattr(queries, name)(spark, write_tables(folder, [{}], [{}]))
        assert collect_sorted_rows(result_df, "doc_id") == [(None,)]

    together(check)
