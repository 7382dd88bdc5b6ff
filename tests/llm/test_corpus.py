from rillwork.llm.corpus import filter_by_row_key, read_documents, row_key
from rillwork.llm.scratch import materialize
from tests.llm.corpora import write_tables
from tests.support import get_query_plan, collect_sorted_rows


def test_filter_with_deduplication_shuffles_each_side_once(spark, tmp_path):
    rows = [{"doc_id": 1, "text": "a"}, {"doc_id": 2, "text": "b"}, {"doc_id": 3}] * 2
    documents_df = read_documents(spark, write_tables(tmp_path, rows))
    keys_df = materialize(documents_df.where("doc_id != 2").select(row_key()))

    filtered_df = filter_by_row_key(documents_df, keys_df.hint("merge"), once=True)
    assert get_query_plan(filtered_df).count("Exchange") == 2
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [(1, "a"), (3, None)]
