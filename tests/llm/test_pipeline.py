import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rillwork.llm.byte_pairs import ID_TYPE
from rillwork.llm.corpus import read_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, write_tables
from tests.support import collect_sorted_rows


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, tokenizer
):
    rng = random.Random(0)
    clean_texts = [generate_prose(rng, 200) for _ in range(30)]
    # The email address is synthetic, and the noisy text is deliberately corrupted.
    pii_text, noisy_text = f"{generate_prose(rng, 200)} jo@example.com", generate_prose(
        rng, 99
    ).replace(" ", "#%&* ")
    duplicates = [clean_texts[0].replace(" ", "", 1), f"{clean_texts[1]} and more"]
    texts = [*clean_texts, pii_text, noisy_text, "too short", None, *duplicates]
    rows = [
        {"doc_id": n, "text": text, "source": str(n % 3)}
        for n, text in enumerate(texts)
    ]

    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, rows + rows[:3]))
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, chunk in collect_sorted_rows(packed_df, "doc_id", "start", "ids"):
        token_ids_by_doc[doc_id] += np.frombuffer(chunk, ID_TYPE).tolist()
    expected = [*clean_texts, pii_text.replace("jo@example.com", "<EMAIL>")]
    assert {
        n: tokenizer.decode(token_ids[:-1]) for n, token_ids in token_ids_by_doc.items()
    } == dict(enumerate(expected))


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_schema(together, name, texts):
    def check(spark, folder: Path, name: str, texts: list) -> None:
        rows = [{"doc_id": n or None, "text": text} for n, text in enumerate(texts)] * 2
        source = write_tables(folder, rows)
        docs_df = read_documents(spark, source).withColumns(
            {"row_key": lit(1), "kept": lit(2)}
        )
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, source)
        assert result_df.dtypes == docs_df.dtypes
        expected_counts = {
            "quality_rules": 0,
            "exact_dedup": 9,
            "ngram_jaccard_join": 13,
            "pii": 28,
        }
        assert len(collect_sorted_rows(result_df)) == (
            expected_counts[name] if texts else 0
        )

    together(check)
