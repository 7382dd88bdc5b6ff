import random

import numpy as np
import pyarrow as pa
import pytest

from rillwork.llm import queries
from rillwork.llm.corpus import read_documents
from rillwork.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import SYLLABLES, documents, generate_prose
from tests.support import create_df, collect_sorted_rows


def create_labelled_df(spark, rows: list[tuple]):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_df(spark, rows_with_ids, "doc_id long, text string, lang string")


def log_frequency_weight(frequency: float) -> float:
    return np.log1p(frequency / 1e-7)


def test_scores_whole_word_or_backs_off_to_longest_known_ngrams(spark):
    rows = [("Ab ab, ab cd", "x"), ("cd", "y"), ("qq", None)]
    model = fit_language_model(create_labelled_df(spark, rows), longest_gram=3)
    scores = model.score_words(pa.array(["ab", "cd", "abq", "qaq"]))
    unigram_scores = [
        (2 * log_frequency_weight(8 / 16) + log_frequency_weight(3 / 16)) / 3,
        2 * log_frequency_weight(2 / 4) / 3,
    ]
    expected = [
        [log_frequency_weight(3 / 4), 0],
        [log_frequency_weight(1 / 4), log_frequency_weight(1)],
        [log_frequency_weight(3 / 8), 0],
        unigram_scores,
    ]
    assert scores.T == pytest.approx(np.array(expected))


def test_small_model_classifies_unseen_texts_and_returns_undetermined_without_letters(
    spark,
):
    rng = random.Random(0)
    rows = [
        (generate_prose(rng, 50, lang), lang) for lang in SYLLABLES for _ in range(40)
    ]
    model = fit_language_model(
        create_labelled_df(spark, rows), documents_per_language=15, max_entries=300
    )
    texts = [
        *(generate_prose(rng, 6, lang).upper() for lang in SYLLABLES),
        "字",
        None,
        "",
        "12 😀 …",
    ]
    result = collect_sorted_rows(identify_languages(documents(spark, texts), model))
    assert [lang for _, lang, _ in result[:3]] == list(SYLLABLES)
    assert result[3][1] in SYLLABLES and result[3][2] < 0.5 < min(
        row[2] for row in result[:3]
    )
    assert [row[1:] for row in result[4:]] == [("und", 0.0)] * 3


def test_predicts_language_of_held_out_documents(spark, data):
    source = data / "sf0.01"
    predictions_df = queries.predicted_languages(spark, source).where("held_out")
    label_pairs = collect_sorted_rows(
        predictions_df.join(read_documents(spark, source), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        len(label_pairs) > 200
        and np.mean([label == prediction for label, prediction in label_pairs]) > 0.98
    )
