"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, using the largest n that has any.
The predicted language is the one with the highest total (based on Jauhiainen et al., 2016).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    concat,
    desc,
    explode,
    get,
    length,
    lit,
    percentile_approx,
    pmod,
    regexp_extract_all,
    sequence,
    substr,
    xxhash64,
)

from rillwork.llm.batches import (
    Batches,
    BroadcastModel,
    annotate_texts,
    map_batches,
    slice_batches,
    spread,
    values,
)
from rillwork.llm.corpus import row_key, select_texts
from rillwork.llm.scratch import materialize
from rillwork.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    to_code_points,
    hash_strings,
    compute_rolling_hashes,
)
from rillwork.session import task_count

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# Smoothing frequency for features never observed in a language.
_UNSEEN_FREQUENCY = 1e-7

# Longer words are represented only by their n-grams, which are counted in chunks of this length.
_MAX_WORD_LENGTH = 64


class FrequencyTable:
    """Per-language log frequencies of hashed features, relative to the unseen-feature baseline."""

    def __init__(
        self, features: np.ndarray, languages: np.ndarray, frequencies: np.ndarray
    ):
        order = np.lexsort((languages, features))
        unique_features, counts = np.unique(features, return_counts=True)
        self._index = pd.Index(unique_features)
        self._bounds = lengths_to_offsets(counts)
        self._languages = languages[order]
        self._gains = np.log1p(frequencies[order] / _UNSEEN_FREQUENCY)

    def add_means(
        self, scores: np.ndarray, features: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Add each word's mean known-feature score in place and return a mask of scored words."""
        feature_ids = self._index.get_indexer(features)
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        n_known = np.bincount(word_ids, minlength=scores.shape[1])
        counts = self._bounds[feature_ids + 1] - self._bounds[feature_ids]
        entries = spread(self._bounds[feature_ids], counts)
        word_ids = np.repeat(word_ids, counts)
        flat_indices = self._languages[entries] * scores.shape[1] + word_ids
        np.add.at(
            scores.ravel(),
            flat_indices,
            (self._gains[entries] / n_known[word_ids]).astype(scores.dtype),
        )
        return n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    words: FrequencyTable
    grams: dict[int, FrequencyTable]

    def score_words(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        is_scored = self.words.add_means(
            scores, hash_strings(vocabulary), np.arange(len(vocabulary))
        )
        for size in sorted(self.grams, reverse=True):
            unscored = np.flatnonzero(~is_scored)
            words = vocabulary.take(unscored).cast(pa.string())
            ngrams, word_indices = _hash_char_ngrams(
                pc.binary_join_element_wise("", words, "", " "), size
            )
            is_scored |= self.grams[size].add_means(
                scores, ngrams, unscored[word_indices]
            )
        return scores


def fit_language_model(
    documents: DataFrame,
    documents_per_language: int = 5000,
    max_entries: int = 200_000,
    longest_gram: int = 4,
) -> LanguageModel:
    """Fit a model on the text and lang columns, ignoring rows with a null lang.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    row hash. The model keeps the top ``max_entries`` words by within-language frequency, and the
    same number of n-grams. Raises ValueError if there are more than ``MAX_LANGUAGES`` languages.
    """
    rows = select_texts(documents, col("lang").cast("string").alias("lang")).where(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        rows.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    labels = array(*map(lit, doc_counts)).cast("array<string>")
    language_id = (array_position(labels, col("lang")) - 1).cast("int")
    doc_count = get(
        array(*map(lit, doc_counts.values())).cast("array<long>"), language_id
    )
    sample = rows.where(pmod(xxhash64(row_key()), doc_count) < documents_per_language)

    partial_counts = map_batches(
        sample.select(language_id.alias("language"), "text"),
        _count_words,
        "language long, feature string, count long",
    )
    word_counts = materialize(
        partial_counts.groupBy("language", "feature").agg(F.sum("count").alias("count"))
    )
    padded_word = concat(lit(" "), "feature", lit(" "))
    chunks = regexp_extract_all(padded_word, lit(f".{{1,{_MAX_WORD_LENGTH}}}"), 0)
    ngram_counts = materialize(
        word_counts.repartition(task_count(rows.sparkSession), "feature")
        .withColumn("piece", explode(chunks))
        .withColumn("size", explode(sequence(lit(1), lit(longest_gram))))
        .where(col("size") <= length("piece"))
        .withColumn("at", explode(sequence(lit(1), length("piece") - col("size") + 1)))
        .groupBy("language", "size", substr("piece", "at", "size").alias("feature"))
        .agg(F.sum("count").alias("count"))
    )

    short_words = word_counts.where(length("feature") <= _MAX_WORD_LENGTH)
    top_words = _collect_top_features(short_words, ["language"], max_entries)
    top_ngrams = _collect_top_features(ngram_counts, ["language", "size"], max_entries)
    return LanguageModel(
        list(doc_counts),
        _build_frequency_table(top_words),
        {
            n: _build_frequency_table(top_ngrams.filter(pc.field("size") == n), n)
            for n in range(1, longest_gram + 1)
        },
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score for each input row, predicted from the text alone.

    The score is the predicted language's probability, with the total over n words scaled by
    1 / sqrt(n). Ties are broken alphabetically. Null texts, texts without letters, and all texts
    if the model is empty, get ``und`` with score 0. Null and duplicate ids are passed through
    unchanged.
    """
    broadcast_model = BroadcastModel(documents.sparkSession, model)
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> Sequence:
        if not broadcast_model.value.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        tokens = _tokenize(texts)
        scores = np.array(
            [
                tokens.totals(row)
                for row in broadcast_model.value.score_words(tokens.vocabulary)
            ]
        )
        logits = (scores - scores.max(axis=0)) / np.sqrt(np.maximum(tokens.counts, 1))
        has_letters = values(pc.match_substring_regex(texts, r"\pL"))
        predicted_ids = np.where(has_letters, scores.argmax(axis=0), -1)
        return labels[predicted_ids], has_letters / np.exp(logits).sum(axis=0)

    return annotate_texts(
        select_texts(documents), predict_batch, "lang_pred string, score double"
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of letters and combining marks."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
    return TokenizedTexts(pc.utf8_lower(cleaned), _ASCII_NON_LETTERS)


def _hash_char_ngrams(strings: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source string index of every character n-gram of length ``size``."""
    code_points, string_indices = to_code_points(strings)
    hashes = compute_rolling_hashes(code_points.astype(np.uint64), size)
    within_string = string_indices[: len(hashes)] == string_indices[size - 1 :]
    return hashes[within_string], string_indices[: len(hashes)][within_string]


def _count_words(batches: Batches) -> Iterator[Sequence]:
    for batch in slice_batches(batches):
        tokens = _tokenize(batch["text"])
        pair_keys = (
            tokens.codes * np.int64(MAX_LANGUAGES)
            + values(batch["language"])[tokens.owners]
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        yield pair_keys % MAX_LANGUAGES, tokens.vocabulary.take(
            pair_keys // MAX_LANGUAGES
        ), counts


def _collect_top_features(
    counts: DataFrame, group_cols: list[str], limit: int
) -> pa.Table:
    totals = counts.groupBy(*group_cols).agg(F.sum("count").alias("total"))
    frequency = col("count") / col("total")
    frequencies = counts.join(broadcast(totals), group_cols).withColumn(
        "frequency", frequency
    )
    # Prefilter to about twice the limit so the final task need not merge every partition's top rows.
    quantile = max(1 - 2 * limit / max(counts.count(), 1), 0.0)
    threshold = (
        frequencies.agg(percentile_approx("frequency", quantile)).first()[0]
        if quantile
        else 0.0
    )
    candidates = frequencies.where(col("frequency") >= threshold)
    return (
        candidates.orderBy(desc("frequency"), "feature", *group_cols)
        .limit(limit)
        .toArrow()
    )


def _build_frequency_table(
    entries: pa.Table, ngram_size: int | None = None
) -> FrequencyTable:
    features = entries["feature"].combine_chunks()
    hashes = (
        _hash_char_ngrams(features, ngram_size)[0]
        if ngram_size
        else hash_strings(features)
    )
    return FrequencyTable(
        hashes, values(entries["language"]), values(entries["frequency"])
    )
