import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import col, lit, when

from rillwork.llm import queries
from rillwork.llm.corpus import read_labels
from rillwork.llm.quality import (
    drop_low_quality,
    apply_quality_rules,
    compute_quality_metrics,
)
from rillwork.llm.vocabularies import SENTENCEPIECE_FILE, resolve_tokenizer_path
from tests.llm.corpora import documents, generate_prose
from tests.support import collect_sorted_rows


def create_unlabelled_df(spark, texts: list):
    return documents(spark, texts).withColumn("lang", lit(None))


def test_fertility_metrics_match_reference_tokenizers(
    spark, pieces, byte_pairs, tokenizer
):
    text = "Да, да: это 12 слов и ещё 𓀀 ok"
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    )
    token_ids = model.encode(text)
    alnum_count = sum(map(str.isalnum, text))
    equal_pairs = sum(count * (count - 1) for count in Counter(token_ids).values())
    expected = {
        "n_tokens": len(token_ids),
        "chars_per_token": alnum_count / len(token_ids),
        "chars_per_byte_pair": alnum_count / len(tokenizer.encode(text).ids),
        "fallback_share": 4 / len(token_ids),
        "token_entropy": math.log2(
            (len(token_ids) * (len(token_ids) - 1) + 1) / (equal_pairs + 1)
        ),
    }
    metrics_df = compute_quality_metrics(
        create_unlabelled_df(spark, [text, None]), pieces, byte_pairs
    )
    text_metrics, null_metrics = collect_sorted_rows(metrics_df, "script", *expected)
    assert text_metrics == pytest.approx(("Cyrillic", *expected.values()))
    assert null_metrics == ("Other", 0, 0, 0, 0, 0)


def test_per_script_thresholds_reject_noisy_text(spark, pieces, byte_pairs):
    rng = random.Random(0)
    clean_texts = [
        generate_prose(rng, 150, lang) for lang in ("aa", "cc") for _ in range(20)
    ]
    rare_script_text = " ".join(
        "".join(rng.choices("αβγδεζηθικλμνξοπρστ", k=5)) for _ in range(60)
    )
    # Prose deliberately corrupted with symbols, table delimiters and out-of-vocabulary characters.
    noisy_texts = [
        generate_prose(rng, 150).replace(" ", separator)
        for separator in ("#%&$*@^ ", " | | ", " 🜁 ")
    ]
    metrics_df = compute_quality_metrics(
        create_unlabelled_df(spark, [*noisy_texts, rare_script_text, *clean_texts]),
        pieces,
        byte_pairs,
    )
    results = collect_sorted_rows(
        apply_quality_rules(metrics_df), "doc_id", "kept", "outside"
    )
    assert [passed for _, passed, _ in results] == [False] * 3 + [True] * 41
    expected_violations = "chars_per_token", "token_entropy", "fallback_share"
    assert all(
        metric in violations
        for metric, (_, _, violations) in zip(expected_violations, results)
    )


def test_filter_preserves_columns_and_duplicate_rows(spark, pieces, byte_pairs):
    rng = random.Random(0)
    texts = [generate_prose(rng, 20), generate_prose(rng, 19), None]
    df = create_unlabelled_df(spark, texts).withColumn("kept", lit("own"))
    filtered_df = drop_low_quality(df.union(df), pieces, byte_pairs)
    assert (
        collect_sorted_rows(filtered_df, "doc_id", "text", "kept")
        == [(0, texts[0], "own")] * 2
    )


def test_quality_predictions_match_labels(spark, data):
    source = data / "sf0.01"
    predictions_df = queries.quality_verdicts(spark, source).where("NOT base_failed")
    labelled_df = predictions_df.join(read_labels(spark, source), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def generate_gibberish(rng: random.Random, alphabet: str) -> str:
    """Generate 150 synthetic words of random characters from the given alphabet."""
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(150))


@pytest.mark.parametrize("count", [14, 15, 200])
def test_rejects_noisy_text_regardless_of_volume(spark, pieces, byte_pairs, count):
    rng = random.Random(0)
    texts = [generate_gibberish(rng, "#*$%&|<>@^") for _ in range(count)]
    # Synthetic prose, deliberately corrupted with symbols and table delimiters.
    for lang, separator in (("aa", "#%&$*@^#% "), ("cc", " | | ")):
        texts += [
            generate_prose(rng, 150, lang).replace(" ", separator) for _ in range(count)
        ]
    result_df = apply_quality_rules(
        compute_quality_metrics(create_unlabelled_df(spark, texts), pieces, byte_pairs)
    )
    assert collect_sorted_rows(result_df, "base_failed", "kept") == [
        (False, False)
    ] * len(texts)


def test_texts_without_letters_do_not_affect_rare_script_thresholds(
    spark, pieces, byte_pairs
):
    rng = random.Random(0)
    texts = [
        generate_gibberish(rng, alphabet)
        for alphabet in ["የሰውልጅሁሉሲወለድነጻናበክብር", *["0123456789"] * 30]
    ]
    filtered_df = drop_low_quality(
        create_unlabelled_df(spark, texts), pieces, byte_pairs
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(0,)]


def test_heavily_duplicated_noisy_text_does_not_change_filter_results(
    spark, pieces, byte_pairs
):
    rng = random.Random(0)
    clean_texts = [
        generate_prose(rng, 150, "aa" if n < 60 else "bb") for n in range(80)
    ]
    # Synthetic prose with corruption so mild that only the per-language medians detect it.
    noisy_texts = [
        generate_prose(rng, 150, "bb").replace(" ", "%%%&&& ") for _ in range(4)
    ]
    lang = when(col("doc_id") < 60, "aa").otherwise("bb")
    for num_duplicates in (0, 41):
        df = documents(
            spark, [*clean_texts, *noisy_texts, *noisy_texts[:1] * num_duplicates]
        ).withColumn("lang", lang)
        filtered_df = drop_low_quality(df, pieces, byte_pairs)
        assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(80)]
