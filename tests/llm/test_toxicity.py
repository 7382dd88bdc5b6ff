import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from rillwork.llm import queries
from rillwork.llm.corpus import in_fold, read_documents, read_labels
from rillwork.llm.crf import forward_backward
from rillwork.llm.toxicity import (
    ToxicityModel,
    fit_tagger,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import documents, apply_random_edits, generate_prose
from tests.support import create_df, collect_sorted_rows

SCORES = st.floats(-12, 12)


@given(st.lists(st.tuples(SCORES, st.booleans()), min_size=1, max_size=7), SCORES)
def test_forward_backward_matches_brute_force_enumeration(words, transition_weight):
    scores, has_previous = map(np.array, zip(*words))
    has_previous[0] = False
    tag_sequences = np.array(list(product((0, 1), repeat=len(scores))))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ has_previous[1:]
    weights = np.exp(tag_sequences @ scores + transition_weight * pair_counts)

    marginals, expected_pairs, log_partition = forward_backward(
        scores, transition_weight, has_previous
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert expected_pairs == pytest.approx(weights @ pair_counts / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_tagger_trained_on_token_labels_predicts_span_offsets(spark):
    # "grawlix" and "quimp" are placeholders for insults.
    rng = random.Random(0)
    tokens = [(None, None, None, None)]
    for sequence_id in range(150):
        words = f"{generate_prose(rng, 9)} {['grawlix', 'quimp grawlix', ''][sequence_id % 3]} né".split()
        tokens += [
            (sequence_id, n, w, w in ("grawlix", "quimp")) for n, w in enumerate(words)
        ]
    labelled_df = create_df(
        spark, tokens, "sequence long, position int, word string, toxic boolean"
    )

    texts = [
        "😀 né, QUIMP grawlix! ka grawlix",
        "grawlix",
        generate_prose(rng, 50_000),
        "",
        None,
    ]
    model = ToxicityModel(fit_tagger(labelled_df))
    scored_rows = (
        score_toxicity(documents(spark, texts).coalesce(1), model).toArrow().to_pylist()
    )
    spans = [
        [(span["start"], span["end"]) for span in row["spans"]] for row in scored_rows
    ]
    assert spans == [[(6, 19), (24, 31)], [(0, 7)], [], [], []]
    assert [round(row["score"]) for row in scored_rows] == [1, 1, 0, 0, 0]


def test_near_duplicates_of_one_toxic_text_produce_no_features(spark):
    rng = random.Random(0)
    original_text = generate_prose(rng, 200)
    texts = [
        (
            apply_random_edits(rng, original_text, 1)
            if n < 60
            else generate_prose(rng, 200)
        )
        for n in range(180)
    ]
    labels_df = create_df(
        spark, [(n, int(n < 60)) for n in range(180)], "doc_id long, toxic int"
    )
    assert fit_toxicity(documents(spark, texts), labels_df).tagger.features.empty


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, data, tmp_path
):
    source = data / "sf0.01"
    labels_df = read_labels(spark, source)
    flipped_label = when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_documents(spark, source).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    scores_df = queries.toxicity_scores(spark, source)
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, tmp_path)
    ) == collect_sorted_rows(scores_df)
    held_out_rows = collect_sorted_rows(
        scores_df.where("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert np.mean([predicted for toxic, predicted in held_out_rows if toxic]) >= 0.7
    assert (
        np.mean([predicted for toxic, predicted in held_out_rows if not toxic]) <= 0.03
    )


def test_training_does_not_deduplicate_texts_sharing_only_boilerplate(spark):
    # "grawlix" is a placeholder for an insult, and the footer is synthetic.
    rng = random.Random(0)
    footer = "see our Telecommunications Interoperability Acknowledgements"
    texts = [
        f"{generate_prose(rng, 30)} {'grawlix' * (n < 60)} {generate_prose(rng, 30)} {footer}"
        for n in range(180)
    ]
    labels_df = create_df(
        spark, [(n, int(n < 60)) for n in range(180)], "doc_id long, toxic int"
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    assert [round(score) for _, score in scores] == [1] * 60 + [0] * 120
