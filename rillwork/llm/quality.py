"""Quality filtering based on word counts, repetition and metrics from public tokenizers.

Prose in a given language has a stable characters-per-token ratio, little byte fallback and high
token entropy. Markup, symbols, broken encodings and filler don't. A baseline for each language and
script is computed from the corpus itself, and texts outside a tolerance band around it are
rejected. Since low-quality text can dominate the baseline, each script also has absolute limits
that are independent of the corpus.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    when,
)

from rillwork.frames import null_safe_join
from rillwork.llm.batches import BroadcastModel, annotate_texts, values
from rillwork.llm.corpus import filter_by_row_key, row_key, select_texts
from rillwork.llm.scratch import materialize
from rillwork.llm.vocabularies import BytePairVocabulary, SentencePieceVocabulary
from rillwork.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    to_utf8_buffers,
    to_code_points,
    extend_hash,
    outside,
    sum_segments,
    compute_rolling_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Script assigned to texts that have words but no letters. Unicode uses it for digits and symbols.
COMMON_SCRIPT = "Common"

# Scripts with their own tolerance bands. Letters in any other script are counted as "Other".
SCRIPTS = (
    *("Arabic", "Bengali", "Cyrillic", "Devanagari", "Greek", "Han", "Hangul"),
    *("Hebrew", "Hiragana", "Katakana", "Latin", "Tamil", "Thai"),
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " script string, n_tokens long, chars_per_token double, chars_per_byte_pair double,"
    " fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed deviation of a metric below and above its group median; None means unbounded.

    A ``relative`` band is expressed as fractions of the median. ``fixed`` is the (min, max) range
    that applies to every text, regardless of script or group size.
    """

    measure: str
    below: float | None
    above: float | None
    fixed: tuple[float, float]
    relative: bool = False


@dataclass(frozen=True)
class ScriptLimit:
    """Valid range of a metric for prose in the given scripts, regardless of language."""

    measure: str
    scripts: tuple[str, ...]
    lowest: float = 0.0
    highest: float = float("inf")


# The vocabularies have subword tokens for the first group and cover most letters of the second.
# Prose in other scripts may be almost all byte fallback, which the bands' fixed limits allow for.
_SUBWORD_SCRIPTS = ("Cyrillic", "Latin")
_CHARACTER_LEVEL_SCRIPTS = (
    "Arabic",
    "Bengali",
    "Devanagari",
    "Greek",
    "Hebrew",
    "Tamil",
    "Thai",
)


@dataclass(frozen=True)
class QualityRules:
    """Word count and repetition thresholds, tolerance bands and absolute per-script limits.

    A group needs ``min_group`` distinct texts to have a baseline. A band widens to ``spreads``
    times the distance from the median to the nearer quartile. It also widens for texts with fewer
    than about ``steady_tokens`` tokens, whose metrics have higher variance.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_group: int = 15
    spreads: float = 6.0
    steady_tokens: int = 64
    bands: tuple[ToleranceBand, ...] = (
        ToleranceBand("chars_per_token", 0.25, 1.5, (0.25, 12.0), relative=True),
        ToleranceBand("chars_per_byte_pair", 0.3, 2.0, (0.2, 12.0), relative=True),
        ToleranceBand("fallback_share", None, 0.15, (0.0, 1.0)),
        ToleranceBand("token_entropy", 1.2, None, (1.5, float("inf"))),
    )
    limits: tuple[ScriptLimit, ...] = (
        ScriptLimit("chars_per_token", _SUBWORD_SCRIPTS, lowest=0.6),
        ScriptLimit("chars_per_token", _CHARACTER_LEVEL_SCRIPTS, lowest=0.4),
        ScriptLimit("fallback_share", _SUBWORD_SCRIPTS, highest=0.45),
        ScriptLimit("fallback_share", _CHARACTER_LEVEL_SCRIPTS, highest=0.65),
        ScriptLimit("token_entropy", _SUBWORD_SCRIPTS, lowest=3.0),
        ScriptLimit("token_entropy", _CHARACTER_LEVEL_SCRIPTS, lowest=2.5),
    )


def compute_quality_metrics(
    documents: DataFrame,
    sp_vocab: SentencePieceVocabulary,
    bpe_vocab: BytePairVocabulary,
) -> DataFrame:
    """Return doc_id, row_key, lang and quality metrics over the full text for each input row.

    Words are delimited by ASCII whitespace. word_chars counts their code points, n_symbols the
    ``SYMBOLS``, n_dup_lines the non-blank lines that duplicate an earlier line, and n_repeat_words
    the words covered by repeated 8-grams. script is the script with the most letters, or
    ``COMMON_SCRIPT`` if the text has words but no letters.

    chars_per_token and chars_per_byte_pair are the letters and digits per SentencePiece and BPE
    token, respectively. fallback_share and token_entropy are computed with ``sp_vocab``. The
    entropy is collision entropy in bits, which unlike Shannon entropy doesn't grow with text
    length. All metrics are 0 for a text that is null or has no words.
    """
    broadcast_lookups = BroadcastModel(
        documents.sparkSession, (sp_vocab, bpe_vocab, _character_classes())
    )

    def compute_metrics(texts: pa.Array) -> Sequence:
        words = TokenizedTexts(texts)
        return [
            *_compute_text_counts(texts, words),
            *_compute_tokenizer_metrics(texts, words, *broadcast_lookups.value),
        ]

    lang = col("lang").cast("string").alias("lang")
    return annotate_texts(
        select_texts(documents, row_key(), lang), compute_metrics, _METRICS_SCHEMA
    )


def apply_quality_rules(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add base_failed (too few words or too much repetition), outside (failed checks) and kept.

    Every text is checked against the absolute limits; one with words but no letters fails "script".
    It is also compared with the medians for its language and script, falling back to those for its
    script if that group is too small. A null lang is treated as a separate language.

    Medians are exact to two decimals, over all texts that pass the base rules and absolute limits.
    Texts are deduplicated within each group regardless of id, so duplicates don't affect results.
    """
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    base_failed = (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )
    flagged_df = materialize(metrics).withColumn("base_failed", base_failed)
    no_letters = col("script") == COMMON_SCRIPT
    violates_limits = reduce(
        or_, (_violates_limits(band, rules) for band in rules.bands), no_letters
    )
    rounded = [F.round(band.measure, 2).alias(band.measure) for band in rules.bands]
    valid_df = flagged_df.where(~col("base_failed") & ~violates_limits)

    def compute_baselines(keys: list[str], output_col: str) -> DataFrame:
        distinct_texts = valid_df.select(
            *keys, "row_key.text_hash", *rounded
        ).distinct()
        quartiles = [
            percentile(band.measure, [0.25, 0.5, 0.75]).alias(band.measure)
            for band in rules.bands
        ]
        group_baseline = when(count("*") >= rules.min_group, struct(*quartiles))
        # Materialize so that Spark knows whether the result is small enough to broadcast.
        return materialize(
            distinct_texts.groupBy(*keys).agg(group_baseline.alias(output_col))
        )

    with_baselines = flagged_df
    for keys, output_col in (
        (["lang", "script"], "of_language"),
        (["script"], "of_script"),
    ):
        with_baselines = null_safe_join(
            with_baselines, compute_baselines(keys, output_col), keys, "left"
        )
    baseline = coalesce("of_language", "of_script")
    violations = [
        when(
            _violates_limits(band, rules)
            | _is_outside_band(band, baseline[band.measure], rules),
            band.measure,
        )
        for band in rules.bands
    ]
    violations.append(when(no_letters, "script"))
    return (
        with_baselines.withColumn("outside", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("outside") == 0))
        .drop("of_language", "of_script")
    )


def drop_low_quality(
    documents: DataFrame,
    sp_vocab: SentencePieceVocabulary,
    bpe_vocab: BytePairVocabulary,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the documents that pass all quality rules, preserving all columns."""
    results = apply_quality_rules(
        compute_quality_metrics(documents, sp_vocab, bpe_vocab), rules
    )
    return filter_by_row_key(documents, results.where("kept"))


def _violates_limits(band: ToleranceBand, rules: QualityRules) -> Column:
    value = col(band.measure)
    script_violations = (
        col("script").isin(*limit.scripts) & ~value.between(limit.lowest, limit.highest)
        for limit in rules.limits
        if limit.measure == band.measure
    )
    return reduce(or_, script_violations, ~value.between(*band.fixed))


def _is_outside_band(
    band: ToleranceBand, quartiles: Column, rules: QualityRules
) -> Column:
    value, (q1, median, q3) = col(band.measure), (quartiles[n] for n in range(3))
    # Use the nearer quartile: low-quality texts skew the distribution and distort the other one.
    spread = rules.spreads * least(median - q1, q3 - median)
    length_factor = sqrt(1 + rules.steady_tokens / greatest("n_tokens", lit(1)))

    def exceeds_tolerance(deviation: Column, tolerance: float | None) -> Column:
        if tolerance is None:
            return lit(False)
        scale = median if band.relative else lit(1)
        return deviation > length_factor * greatest(spread, tolerance * scale)

    is_outlier = exceeds_tolerance(median - value, band.below) | exceeds_tolerance(
        value - median, band.above
    )
    return quartiles.isNotNull() & is_outlier


def _compute_text_counts(texts: pa.Array, words: TokenizedTexts) -> Sequence:
    offsets, data = to_utf8_buffers(texts)
    return (
        words.counts,
        words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
        np.diff(
            np.searchsorted(np.flatnonzero(~outside(data.tobytes(), SYMBOLS)), offsets)
        ),
        list(map(_count_duplicate_lines, values(texts.cast(pa.binary())))),
        _count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngram_hashes = compute_rolling_hashes(
        extend_hash(words.codes.astype(np.uint64), np.uint64(0)), REPEAT_WINDOW
    )
    starts = np.flatnonzero(
        words.owners[: len(ngram_hashes)] == words.owners[REPEAT_WINDOW - 1 :]
    )
    keys = extend_hash(ngram_hashes[starts], words.owners[starts].astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated_starts = starts[counts[inverse] > 1]
    covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        covered[repeated_starts + shift] = True
    return sum_segments(covered, words.bounds)


def _compute_tokenizer_metrics(
    texts: pa.Array,
    words: TokenizedTexts,
    sp_vocab: SentencePieceVocabulary,
    bpe_vocab: BytePairVocabulary,
    char_classes: np.ndarray,
) -> Sequence:
    code_points, row_indices = to_code_points(texts)
    num_classes = len(SCRIPTS) + 3
    class_counts = np.bincount(
        row_indices * num_classes + char_classes[code_points],
        minlength=len(texts) * num_classes,
    )
    class_counts = class_counts.reshape(-1, num_classes)
    char_counts = class_counts[:, 1:].sum(axis=1)
    scripts = np.array(["Other", *SCRIPTS], object)[class_counts[:, 2:].argmax(axis=1)]
    scripts[(words.counts > 0) & ~class_counts[:, 2:].any(axis=1)] = COMMON_SCRIPT

    ids, offsets = sp_vocab.encode(words)
    token_counts = np.diff(offsets)
    vocab_size = len(sp_vocab.is_fallback)
    row_token_keys = np.repeat(np.arange(len(texts)), token_counts) * vocab_size + ids
    unique_keys, counts = np.unique(row_token_keys, return_counts=True)
    collisions = np.bincount(
        unique_keys // vocab_size, counts * (counts - 1.0), len(texts)
    )
    return (
        scripts,
        token_counts,
        char_counts / np.maximum(token_counts, 1),
        char_counts
        / np.maximum([len(bpe_vocab.encode(text)) for text in values(texts)], 1),
        sum_segments(sp_vocab.is_fallback[ids], offsets) / np.maximum(token_counts, 1),
        np.log2((token_counts * (token_counts - 1.0) + 1) / (collisions + 1)),
    )


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Classes are 1 for digits, 2 for letters of unlisted scripts, 3 and up for ``SCRIPTS``, else 0.
    """
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.arange(len(classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    patterns = [
        r"\p{N}+",
        r"[\p{L}\p{M}]+",
        *(rf"\p{{Script={script}}}+" for script in SCRIPTS),
    ]
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = class_id
    return classes
