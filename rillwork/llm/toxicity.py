"""Toxic spans and document scores from a linear-chain conditional random field.

``fit_tagger`` trains on token labels. When only document labels are available, ``fit_toxicity``
first infers token labels from them, and also fits a document classifier on the tagger's output.
``score_toxicity`` tags every text in one pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    log,
    lower,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from rillwork.frames import aggregate, union_by_name
from rillwork.llm.batches import (
    BroadcastModel,
    annotate_texts,
    build_struct_lists,
    values,
)
from rillwork.llm.corpus import select_texts
from rillwork.llm.crf import LinearChainCRF
from rillwork.llm.fitting import fit_logistic, sigmoid
from rillwork.llm.scratch import materialize
from rillwork.llm.shingles import build_shingle_sets
from rillwork.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    lengths_to_offsets,
    extend_hash,
)
from rillwork.session import task_count

# Non-ASCII punctuation and whitespace to trim from words.
_TRIM_CHARACTERS = "\u00a0¡«»¿–—‘’‚“”„…"

_STEM_LENGTHS = (5, 6, 7, 8)
_WINDOW_WORDS = 12

# The fraction of matching MinHash values approximates the Jaccard similarity of two shingle sets.
_NUM_MINHASHES = 128
_NEAR_DUPLICATE_THRESHOLD = 0.8

# Longer words are still tagged, but are excluded from training to bound the sample size in bytes.
_MAX_WORD_LENGTH = 64

# Lower marginals don't count toward a score, so that noise doesn't accumulate over a long text.
_MIN_MARGINAL = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger and the logistic regression weights that map a text's marginals to its score.

    The weights apply to the intercept, the maximum marginal, the log of the expected toxic word
    count, and the log of that count per hundred words. By default, one high-probability word makes
    a text toxic.
    """

    tagger: LinearChainCRF
    weights: tuple[float, ...] = (-4.0, 8.0, 0.0, 0.0)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> ToxicityModel:
    """Fit a toxicity model to document-level labels (doc_id, toxic).

    Samples up to ``max_documents`` ids per class by hash, with one text each. Near-duplicates with
    the same label are removed: texts that match on at least 80% of 128 MinHash values of their
    three-word shingles. Null labels and null ids are dropped. An id with both labels is toxic. If
    no word discriminates between the classes, the model flags nothing as toxic.
    """
    doc_labels = aggregate(
        labels.where("doc_id IS NOT NULL"),
        [col("doc_id").cast("long").alias("doc_id")],
        {"blamed": F.max(col("toxic").cast("boolean"))},
    )
    sampled_labels = _stratified_hash_sample(
        doc_labels, "blamed", ["doc_id"], max_documents, max_documents
    )
    labelled = select_texts(documents).join(broadcast(sampled_labels), "doc_id")
    keys = [col("doc_id").alias("sequence"), "blamed"]
    texts = aggregate(labelled, keys, {"text": F.min("text")})
    sample = _drop_near_duplicates(
        texts.repartition(task_count(documents.sparkSession), "sequence")
    )
    tagger = fit_tagger(label_tokens(sample))
    if tagger.features.empty:
        return ToxicityModel(tagger)
    broadcast_tagger = BroadcastModel(documents.sparkSession, tagger)

    def extract_features(texts: pa.Array) -> Sequence:
        return [
            list(
                _compute_document_features(
                    *_compute_marginals(texts, broadcast_tagger.value)
                )
            )
        ]

    table = (
        annotate_texts(sample, extract_features, "summary array<double>")
        .toArrow()
        .sort_by("sequence")
    )
    features = np.stack(values(table["summary"]))
    targets = values(table["blamed"])
    initial_weights = np.array(ToxicityModel.weights)
    weights = fit_logistic(features.dot, features.T.dot, targets, initial_weights)
    return ToxicityModel(tagger, tuple(weights))


def label_tokens(
    sample: DataFrame,
    min_ratio: float = 20.0,
    min_llr: float = 12.0,
    max_words: int = 100_000,
) -> DataFrame:
    """Derive tokens (sequence, position, word, toxic) from texts (sequence, blamed, text).

    A word or stem indicates toxicity if it is at least ``min_ratio`` times as frequent in toxic
    (``blamed``) texts, with a log-likelihood ratio of at least ``min_llr``. The top ``max_words``
    such words are labelled toxic wherever they occur in a toxic text. Occurrences with the same
    neighbouring words count once, so duplicated passages don't inflate the counts.
    """
    sequences = annotate_texts(sample, _to_word_lists, "words array<string>")
    tokens = sequences.select("*", posexplode("words").alias("position", "word"))

    context_hash = F.hash(
        *(get("words", col("position") + offset) for offset in (-1, 1))
    )
    contexts = aggregate(
        tokens, ["word", "blamed", context_hash], {"seen": F.min("sequence")}
    )
    toxic_sequence_id = when(col("blamed"), col("seen"))
    aggregations = {
        "bad": count_if("blamed"),
        "good": count_if(~col("blamed")),
        "one": F.min(toxic_sequence_id),
        "other": F.max(toxic_sequence_id),
    }
    word_stats = materialize(aggregate(contexts, ["word"], aggregations))
    toxic_words = _find_toxic_words(word_stats, min_ratio, min_llr).limit(max_words)
    is_toxic = col("blamed") & isnotnull("evidence")
    joined = tokens.join(broadcast(toxic_words), "word", "left")
    return joined.select("sequence", "position", "word", is_toxic.alias("toxic"))


def fit_tagger(
    tokens: DataFrame, toxic_windows: int = 5000, clean_windows: int = 20_000
) -> LinearChainCRF:
    """Fit the tagger to tokens (sequence, position, word, toxic), dropping rows with nulls.

    Trains on a hash sample of twelve-word windows: at most ``toxic_windows`` with a toxic token and
    ``clean_windows`` without. If there are no toxic tokens, the tagger flags nothing as toxic.
    """
    token = struct(
        "position", lower("word").alias("word"), col("toxic").cast("boolean")
    )
    windows = materialize(
        tokens.select("sequence", "position", "word", "toxic")
        .dropna()
        .where(F.length("word") <= _MAX_WORD_LENGTH)
        .withColumn(
            "token", token.cast("struct<position: long, word: string, toxic: boolean>")
        )
        .groupBy("sequence", floor(col("position") / _WINDOW_WORDS).alias("window"))
        .agg(
            array_sort(collect_set("token")).alias("run"),
            F.max("token.toxic").alias("any"),
        )
        .select("sequence", "window", "any", "run.word", "run.toxic")
    )
    sample = _stratified_hash_sample(
        windows, "any", ["sequence", "window"], toxic_windows, clean_windows
    )
    table = sample.toArrow().sort_by(
        [("sequence", "ascending"), ("window", "ascending")]
    )
    words, tags = (table[name].combine_chunks() for name in ("word", "toxic"))
    offsets = lengths_to_offsets(values(words.value_lengths()))
    return LinearChainCRF.fit(words.flatten(), values(tags.flatten()), offsets)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, score and spans for each input row. Score and spans depend only on the text.

    A span (start, end, probability) covers consecutive words with marginals of at least 0.5; its
    offsets are in code points, end-exclusive. A null or wordless text has no spans and the same low
    score as any text without toxic words. Null and duplicate ids pass through unchanged.
    """
    broadcast_tagger = BroadcastModel(documents.sparkSession, model.tagger)
    weights = np.array(model.weights)

    def score_batch(texts: pa.Array) -> Sequence:
        words, marginals = _compute_marginals(texts, broadcast_tagger.value)
        return sigmoid(_compute_document_features(words, marginals) @ weights).round(
            9
        ), _extract_spans(words, marginals)

    spans_type = "array<struct<start: long, end: long, probability: double>>"
    return annotate_texts(
        select_texts(documents), score_batch, f"score double, spans {spans_type}"
    )


def _stratified_hash_sample(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    max_positive: int,
    max_negative: int,
) -> DataFrame:
    strata = (df.where(col(label_col)), max_positive), (
        df.where(~col(label_col)),
        max_negative,
    )
    return union_by_name(
        *(
            stratum.orderBy(xxhash64(*keys), *keys).limit(size)
            for stratum, size in strata
        )
    )


def _find_toxic_words(
    word_stats: DataFrame, min_ratio: float, min_llr: float
) -> DataFrame:
    """Rank words overrepresented in toxic texts, directly or by stem, by log-likelihood ratio."""
    toxic_total, clean_total = (
        (n or 0) + 1 for n in word_stats.agg(F.sum("bad"), F.sum("good")).first()
    )
    stems = [substring("word", 1, length) for length in _STEM_LENGTHS]
    features = array_distinct(array(concat("word", lit(" ")), *stems))
    word_features = word_stats.withColumn("cue", explode(features))

    toxic_count = F.sum("bad")
    clean_count = F.sum("good")

    def compute_llr_term(observed: Column, class_total: int) -> Column:
        expected = (
            (toxic_count + clean_count) * class_total / (toxic_total + clean_total)
        )
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    is_discriminative = (
        toxic_count / toxic_total >= min_ratio * clean_count / clean_total
    ) & (F.min("one") < F.max("other"))
    llr = when(
        is_discriminative,
        compute_llr_term(toxic_count, toxic_total)
        + compute_llr_term(clean_count, clean_total),
    )
    feature_scores = word_features.groupBy("cue").agg(llr.alias("evidence"))
    return (
        word_features.where(f"bad > 0 AND length(word) <= {_MAX_WORD_LENGTH}")
        .join(feature_scores.where(col("evidence") >= min_llr), "cue")
        .groupBy("word")
        .agg(F.max("evidence").alias("evidence"))
        .orderBy(desc("evidence"), "word")
    )


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
    return words, pc.utf8_trim(pc.utf8_lower(words.vocabulary), _TRIM_CHARACTERS)


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Drop each text that is a near-duplicate of an earlier retained text with the same label."""
    with_signatures = materialize(
        annotate_texts(
            texts, _compute_minhash_signatures, "signature binary", keep_text=True
        )
    )
    table = with_signatures.drop("text").toArrow().sort_by("sequence")
    duplicate_ids = []
    for label in (False, True):
        class_rows = table.filter(pc.field("blamed") == label)
        unique_signatures = np.empty((len(class_rows), _NUM_MINHASHES), np.uint32)
        count = 0
        for sequence_id, signature_bytes in zip(
            class_rows["sequence"].to_pylist(), values(class_rows["signature"])
        ):
            signature = np.frombuffer(signature_bytes, np.uint32)
            match_counts = (unique_signatures[:count] == signature).sum(
                axis=1, dtype=np.uint16
            )
            if (match_counts >= _NEAR_DUPLICATE_THRESHOLD * _NUM_MINHASHES).any():
                duplicate_ids.append(sequence_id)
            else:
                unique_signatures[count], count = signature, count + 1
    id_table = pa.table({"sequence": pa.array(duplicate_ids, pa.int64())})
    duplicates = broadcast(texts.sparkSession.createDataFrame(id_table))
    return with_signatures.drop("signature").join(duplicates, "sequence", "left_anti")


def _compute_minhash_signatures(texts: pa.Array) -> Sequence:
    """Compute each text's MinHash signature. All texts without words share one signature."""
    shingle_sets = [
        hashes if len(hashes) else np.zeros(1, np.uint64)
        for hashes in build_shingle_sets(texts, 3)
    ]
    shingles = np.concatenate(shingle_sets)
    starts = lengths_to_offsets([len(hashes) for hashes in shingle_sets])[:-1]
    mixed = extend_hash(shingles, np.uint64(0))
    multipliers = (
        np.random.default_rng(0).integers(1 << 64, size=_NUM_MINHASHES, dtype=np.uint64)
        | 1
    )
    minhashes = [
        np.minimum.reduceat(mixed * multiplier, starts) for multiplier in multipliers
    ]
    return [
        [
            signature.tobytes()
            for signature in np.column_stack(minhashes).astype(np.uint32)
        ]
    ]


def _to_word_lists(texts: pa.Array) -> Sequence:
    words, vocabulary = _tokenize(texts)
    return [
        pa.ListArray.from_arrays(
            words.bounds.astype(np.int32), vocabulary.take(words.codes)
        )
    ]


def _compute_marginals(
    texts: pa.Array, tagger: LinearChainCRF
) -> tuple[TokenizedTexts, np.ndarray]:
    words, vocabulary = _tokenize(texts)
    return words, tagger.marginals(vocabulary, words.codes, words.bounds)


def _compute_document_features(
    words: TokenizedTexts, marginals: np.ndarray
) -> np.ndarray:
    """Compute the four ``ToxicityModel`` features for each text."""
    word_indices = np.flatnonzero(marginals >= _MIN_MARGINAL)
    text_indices = words.owners[word_indices]
    max_marginals = np.zeros(len(words.counts))
    np.maximum.at(max_marginals, text_indices, marginals[word_indices])
    expected = np.bincount(text_indices, marginals[word_indices], len(max_marginals))
    toxic_percent = 100 * expected / np.maximum(words.counts, 1)
    return np.column_stack(
        (
            np.ones_like(max_marginals),
            max_marginals,
            np.log1p(expected),
            np.log1p(toxic_percent),
        )
    )


def _extract_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    # Adding the text index to the word index prevents spans from crossing text boundaries.
    span_starts = np.flatnonzero(
        np.diff(toxic_indices + words.owners[toxic_indices], prepend=-2) > 1
    )
    first = toxic_indices[span_starts]
    last = np.maximum.reduceat(toxic_indices, span_starts)
    start, end = words.places(first, last)
    max_marginals = np.maximum.reduceat(marginals[toxic_indices], span_starts)
    return build_struct_lists(
        words.owners[first],
        len(words.counts),
        start=start,
        end=end,
        probability=max_marginals,
    )
