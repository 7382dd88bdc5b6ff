"""Licence detection with a positional index of rare words.

The first pass over the corpus computes an inverse document frequency (IDF) weight for each template
word. A template is indexed by its rarest words only, enough that every match must contain at least
one. The second pass looks up those words in each text. Each hit gives a candidate start offset,
the template's other words are checked at their relative positions, and the key phrases are verified
last. The text is never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, greatest, lit, log1p

from rillwork.llm.batches import (
    Batches,
    BroadcastModel,
    annotate_texts,
    map_batches,
    slice_batches,
    spread,
)
from rillwork.llm.corpus import select_texts
from rillwork.llm.license_templates import TEMPLATES, Template
from rillwork.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

_UNKNOWN_WORD_ID = -1
_CANDIDATE_BATCH_SIZE = 10_000
_MATCHES_TYPE = "array<struct<template: int, label: string, first: long, last: long, coverage: double>>"


class Match(NamedTuple):
    template: int
    label: str
    first: int
    last: int
    coverage: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    max_shift: int = 3,
) -> DataFrame:
    """Return doc_id, n_words and licence matches (sorted by position) for each input row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match holds
    the template's index and label, the zero-based positions of its first and last word, and the
    fraction of the template's weight it covers. A template with key phrases must reach
    ``min_coverage``, and each of its words may be offset by up to ``max_shift`` positions.

    Null or empty texts have no words or matches. Null and duplicate ids are passed through unchanged.
    """
    texts = select_texts(documents)
    vocabulary = _tokenize(
        pa.array([template.text for template in templates], pa.string())
    ).vocabulary
    weights = _compute_idf(texts, vocabulary)
    indexed_templates = [
        IndexedTemplate(t, vocabulary, weights, min_coverage, max_shift)
        for t in templates
    ]
    index = BroadcastModel(
        documents.sparkSession, TemplateIndex(indexed_templates, vocabulary)
    )

    def scan_batch(batch: pa.Array) -> Sequence:
        tokens = _tokenize(batch)
        return tokens.counts, index.value.matches(tokens)

    return annotate_texts(texts, scan_batch, f"n_words long, matches {_MATCHES_TYPE}")


class IndexedTemplate:
    """A template encoded as word ids, with their weights and the anchor positions to index."""

    def __init__(
        self,
        template: Template,
        vocabulary: pa.Array,
        weights: np.ndarray,
        min_coverage: float,
        max_shift: int,
    ):
        def encode(text: str) -> np.ndarray:
            return _to_word_ids(_tokenize(pa.array([text])), vocabulary)

        self.label = template.label
        self.words = encode(template.text)
        self.phrases = [encode(phrase).tolist() for phrase in template.key_phrases]
        if not len(self.words) or not all(
            _contains_phrase(self.words.tolist(), p) for p in self.phrases
        ):
            raise ValueError(
                f"The template for {self.label} is empty or lacks a key phrase."
            )
        self.weights = weights[self.words]
        self.drift = max_shift if self.phrases else 0
        self.needed = math.ceil(
            self.weights.sum() * (min_coverage if self.phrases else 1)
        )
        rarest_first = np.argsort(-self.weights, kind="stable")
        remaining_weight = self.weights[rarest_first][::-1].cumsum()[::-1]
        self.anchors = rarest_first[remaining_weight >= self.needed]

    def align(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        doc_starts: np.ndarray,
        doc_ends: np.ndarray,
    ) -> Iterator[tuple[int, int, int, float]]:
        """Align the template at each candidate start, within the bounds of its document.

        Yields (candidate index, first position, last position, coverage) for each match.
        """
        expected = starts[:, None] + np.arange(len(self.words))
        matched = np.full(expected.shape, -1)
        for shift in sorted(range(-self.drift, self.drift + 1), key=abs, reverse=True):
            positions = expected + shift
            in_bounds = (positions >= doc_starts[:, None]) & (
                positions < doc_ends[:, None]
            )
            matched = np.where(
                in_bounds & (word_ids.take(positions, mode="clip") == self.words),
                positions,
                matched,
            )
        matched_weight = (matched >= 0) @ self.weights
        for candidate in np.flatnonzero(matched_weight >= self.needed):
            positions = matched[candidate][matched[candidate] >= 0]
            first, last = int(positions.min()), int(positions.max())
            if all(
                _contains_phrase(word_ids[first : last + 1].tolist(), phrase)
                for phrase in self.phrases
            ):
                yield candidate, first, last, float(
                    matched_weight[candidate] / self.weights.sum()
                )


class TemplateIndex:
    """An inverted index from the templates' rarest words to (template, position) postings."""

    def __init__(self, templates: Sequence[IndexedTemplate], vocabulary: pa.Array):
        self._templates = templates
        self._known = vocabulary
        postings = sorted(
            (template.words[position], template_id, position)
            for template_id, template in enumerate(self._templates)
            for position in template.anchors
        )
        word_ids, self._holders, self._positions = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self._bounds = np.searchsorted(word_ids, np.arange(len(vocabulary) + 1))

    def matches(self, tokens: TokenizedTexts) -> list[list[Match]]:
        word_ids = _to_word_ids(tokens, self._known)
        hits = np.flatnonzero(word_ids != _UNKNOWN_WORD_ID)
        counts = np.diff(self._bounds)[word_ids[hits]]
        postings = spread(self._bounds[word_ids[hits]], counts)
        hits = np.repeat(hits, counts)
        raw_candidates = [
            self._holders[postings],
            tokens.owners[hits],
            hits - self._positions[postings],
        ]
        candidates = np.unique(raw_candidates, axis=1)

        results: list[list[Match]] = [[] for _ in tokens.counts]
        for template_id, doc_indices, starts in _batch_candidates_by_template(
            candidates
        ):
            template = self._templates[template_id]
            doc_starts = tokens.bounds[doc_indices]
            doc_ends = tokens.bounds[doc_indices + 1]
            for i, first, last, coverage in template.align(
                word_ids, starts, doc_starts, doc_ends
            ):
                match = Match(
                    template_id,
                    template.label,
                    first - doc_starts[i],
                    last - doc_starts[i],
                    coverage,
                )
                doc_matches = results[doc_indices[i]]
                # When shifts are allowed, nearby starts match the same notice. Keep the best one.
                if (
                    template.drift
                    and doc_matches
                    and doc_matches[-1].template == template_id
                ):
                    if match.first <= doc_matches[-1].last:
                        match = max(doc_matches.pop(), match, key=lambda m: m.coverage)
                doc_matches.append(match)
        return [
            sorted(doc_matches, key=lambda match: (match.first, match.template))
            for doc_matches in results
        ]


def _batch_candidates_by_template(
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (template id, document indices, start offsets) in batches of bounded size."""
    for template_id in np.unique(candidates[0]).tolist():
        template_candidates = candidates[1:, candidates[0] == template_id]
        for offset in range(0, template_candidates.shape[1], _CANDIDATE_BATCH_SIZE):
            yield template_id, *template_candidates[
                :, offset : offset + _CANDIDATE_BATCH_SIZE
            ]


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the smoothed IDF of each vocabulary word as an integer, scaled by 1000."""

    def count_doc_frequencies(batches: Batches) -> Iterator[Sequence]:
        doc_frequencies = np.zeros(len(vocabulary), np.int64)
        n_documents = 0
        for batch in slice_batches(batches):
            tokens = _tokenize(batch["text"])
            word_ids = _to_word_ids(tokens, vocabulary)
            pair_keys = np.unique(
                (tokens.owners * len(vocabulary) + word_ids)[
                    word_ids != _UNKNOWN_WORD_ID
                ]
            )
            doc_frequencies += np.bincount(
                pair_keys % len(vocabulary), minlength=len(vocabulary)
            )
            n_documents += len(batch)
        yield np.arange(len(vocabulary)), doc_frequencies, np.full(
            len(vocabulary), n_documents
        )

    counts = map_batches(
        texts.select("text"),
        count_doc_frequencies,
        "word int, holders long, total long",
    )
    idf = ceil(1000 * log1p(F.sum("total") / (F.sum("holders") + 1)))
    weights = np.ones(len(vocabulary), np.int64)
    for word_id, weight in counts.groupBy("word").agg(greatest(idf, lit(1))).collect():
        weights[word_id] = weight
    return weights


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _to_word_ids(tokens: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    return (
        pc.index_in(tokens.vocabulary, vocabulary)
        .fill_null(_UNKNOWN_WORD_ID)
        .to_numpy()[tokens.codes]
    )


def _contains_phrase(word_ids: list[int], phrase: list[int]) -> bool:
    return any(
        word_ids[start : start + len(phrase)] == phrase
        for start in range(len(word_ids))
    )
