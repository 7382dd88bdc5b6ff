"""PII detection and redaction using weak supervision.

Regex patterns generate candidate spans, and format, gazetteer and context labelers vote on them.
Spark counts each vote combination over the whole corpus, and expectation-maximization estimates
each labeler's accuracy from these counts. The resulting soft labels train a logistic classifier,
which also uses a candidate's word shape and preceding word. Inference requires no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exp,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rillwork.frames import with_pushdown_barrier
from rillwork.llm.batches import Batches, annotate_texts, map_batches, values
from rillwork.llm.corpus import select_texts
from rillwork.llm.fitting import fit_logistic, sigmoid
from rillwork.llm.pii_candidates import CANDIDATES_SCHEMA, find_candidates
from rillwork.llm.pii_labelers import LABELERS, Labeler
from rillwork.llm.scratch import materialize

# Weight of a labeler's prior accuracy, as a pseudo-count of votes. Estimates are clipped so that
# no labeler is treated as worse than chance or as perfectly accurate.
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.6, 0.99)

# Probability assigned to a candidate when all labelers abstain.
_UNSUPPORTED_SCORE = 0.02

_WORD_SHAPE_REPLACEMENTS = {
    r"\p{Ll}+": "a",
    r"\p{Lu}+": "A",
    "[0-9]+": "9",
    "[aA9]{4,}": "x",
}
_NUM_FEATURE_BUCKETS = 1 << 12


@dataclass(frozen=True)
class SpanClassifier:
    labelers: Sequence[Labeler]
    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray
    bias: float

    def probability(self, candidate: Column) -> Column:
        weight_table = split(
            lit(",".join(f"{weight:.5g}" for weight in self.feature_weights)), ","
        )
        feature_terms = [
            get(weight_table.cast("array<double>"), bucket)
            for bucket in _hash_features(candidate)
        ]
        vote_terms = [
            labeler(candidate) * float(w)
            for labeler, w in zip(self.labelers, self.vote_weights)
        ]
        return 1 / (
            1 + exp(-reduce(add, [*vote_terms, *feature_terms], lit(self.bias)))
        )


def fit_classifier(
    documents: DataFrame,
    labelers: Mapping[Labeler, float] = LABELERS,
    max_examples: int = 50_000,
) -> SpanClassifier:
    """Train a span classifier on unlabeled documents.

    Labeler accuracies are estimated from all candidates. The classifier is fitted to at most
    ``max_examples`` distinct candidates, sampled by hash and stratified evenly by kind and vote
    combination. With no examples, it falls back to a weighted vote.
    """
    with_candidates = annotate_texts(
        select_texts(documents), find_candidates, f"candidates {CANDIDATES_SCHEMA}"
    )
    candidate = col("candidate")
    examples = materialize(
        with_candidates.select(explode("candidates").alias("candidate"))
        .groupBy(
            "candidate.kind",
            array(*(labeler(candidate) for labeler in labelers)).alias("votes"),
            array(*_hash_features(candidate)).alias("features"),
        )
        .count()
    )
    # Small enough to collect: at most 3 ** len(labelers) rows per kind.
    vote_counts = examples.groupBy("kind", "votes").agg(
        F.sum("count").alias("candidates"), count("*").alias("examples")
    )
    counts_table = vote_counts.toArrow()
    accuracies = estimate_labeler_accuracies(
        _to_matrix(counts_table["votes"], len(labelers)),
        values(counts_table["candidates"]),
        np.array(list(labelers.values())),
    )
    sample_rank = pmod(xxhash64("features"), "examples")
    with_counts = examples.join(broadcast(vote_counts), ["kind", "votes"])
    sample = (
        with_counts.orderBy(sample_rank, "kind", "votes", "features")
        .limit(max_examples)
        .toArrow()
    )
    votes = _to_matrix(sample["votes"], len(labelers))
    buckets = _to_matrix(sample["features"], len(_hash_features(candidate)))
    return SpanClassifier(
        list(labelers), accuracies, *_fit_weights(votes, buckets, accuracies)
    )


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray, num_iterations: int = 100
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote combination counts."""
    accuracies = priors
    num_votes = counts @ (votes != 0)
    for _ in range(num_iterations):
        pii_probs = _compute_soft_labels(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        estimate = (expected_correct + priors * _PRIOR_VOTES) / (
            num_votes + _PRIOR_VOTES
        )
        accuracies = np.clip(estimate, *_RELIABILITY_RANGE)
    return accuracies.round(6)


def detect_pii(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return doc_id and PII spans (kind, start, end, base) for each input row.

    Spans are sorted by start, then kind, and may overlap. Offsets are in code points, with an
    exclusive end. Base (strict-format) spans are always included; others only if their predicted
    probability exceeds 0.5. A null or empty text has no spans. Null and duplicate ids are passed
    through unchanged.
    """
    return _with_spans(select_texts(documents), classifier, keep_text=False)


def redact(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, preserving all columns.

    Overlapping spans share one placeholder. Texts without spans, including nulls, are unchanged.
    """
    other_columns = [name for name in documents.columns if name != "text"]
    passthrough = struct(
        *(documents[_quote_identifier(name)] for name in other_columns)
    ).alias("rest")
    df = select_texts(documents, passthrough, isnotnull("text").alias("has_text")).drop(
        "doc_id"
    )

    def redact_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            texts = map(
                _replace_spans, values(batch["text"]), batch["spans"].to_pylist()
            )
            yield batch["rest"], batch["has_text"], list(texts)

    redacted = map_batches(
        _with_spans(df, classifier, keep_text=True), redact_batches, df.schema
    )
    columns = {name: col("rest")[name] for name in other_columns}
    columns["text"] = when(col("has_text"), col("text"))
    return redacted.select(*(columns[name].alias(name) for name in documents.columns))


def _with_spans(
    texts: DataFrame, classifier: SpanClassifier, keep_text: bool
) -> DataFrame:
    with_candidates = annotate_texts(
        texts, find_candidates, f"candidates {CANDIDATES_SCHEMA}", keep_text
    )
    accepted = F.filter(
        "candidates", lambda c: c["base"] | (classifier.probability(c) > 0.5)
    )
    spans = transform(accepted, lambda span: span.dropFields("surface", "before"))
    return with_candidates.withColumn("spans", with_pushdown_barrier(spans)).drop(
        "candidates"
    )


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _hash_features(candidate: Column) -> list[Column]:
    """Return the hash buckets for a candidate's kind, word shape and preceding word."""
    shape = candidate["surface"]
    for pattern, replacement in _WORD_SHAPE_REPLACEMENTS.items():
        shape = regexp_replace(shape, pattern, replacement)
    previous_word = lower(regexp_extract(candidate["before"], r"(\p{L}++)\P{L}*+$", 1))
    features = enumerate([lit(""), shape, previous_word])
    hashes = [F.hash(candidate["kind"], lit(index), value) for index, value in features]
    return [pmod(hashed, lit(_NUM_FEATURE_BUCKETS)) for hashed in hashes]


def _compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return np.where(
        votes.any(axis=1), sigmoid(votes @ _log_odds(accuracies)), _UNSUPPORTED_SCORE
    )


def _fit_weights(
    votes: np.ndarray, buckets: np.ndarray, accuracies: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a logistic regression to the soft labels, regularized toward a plain weighted vote."""
    labels = _compute_soft_labels(votes, accuracies)
    num_labelers = len(accuracies)
    initial_bias = -_log_odds(_RELIABILITY_RANGE[0]) / 2
    initial_weights = np.concatenate(
        (_log_odds(accuracies), np.zeros(_NUM_FEATURE_BUCKETS), [initial_bias])
    )

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return (
            votes @ weights[:num_labelers]
            + weights[num_labelers:-1][buckets].sum(axis=1)
            + weights[-1]
        )

    def compute_gradient(errors: np.ndarray) -> np.ndarray:
        bucket_gradient = np.bincount(
            buckets.ravel(), np.repeat(errors, buckets.shape[1]), _NUM_FEATURE_BUCKETS
        )
        return np.concatenate((errors @ votes, bucket_gradient, [errors.sum()]))

    weights = fit_logistic(compute_logits, compute_gradient, labels, initial_weights)
    return weights[:num_labelers], weights[num_labelers:-1], float(weights[-1])


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return values(lists.combine_chunks().flatten()).reshape(-1, width)


def _log_odds(probability):
    return np.log(probability / (1 - probability))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
