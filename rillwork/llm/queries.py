"""Queries that run each operator with standard parameters on a directory's full documents table.

To keep results compact, output texts and token ids are replaced with their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from rillwork.llm import (
    byte_pairs,
    exact_dedup,
    jaccard,
    language,
    licenses,
    line_dedup,
    packing,
    pii,
    quality,
    toxicity,
)
from rillwork.llm.corpus import in_fold, read_documents, read_labels
from rillwork.llm.license_templates import BASE_NAMES
from rillwork.llm.pii_candidates import BASE_KINDS
from rillwork.llm.vocabularies import (
    load_byte_pair_vocabulary,
    load_sentencepiece_vocabulary,
)


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's licenses and best coverage, breaking out the four base licenses."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_NAMES)
    )

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    scanned = licenses.scan_licenses(read_documents(spark, source))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first").alias("first_word"),
        array_max("base.first").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels."""
    documents = read_documents(spark, source)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(
        documents, read_labels(spark, source).where(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded text."""
    vocabulary = load_byte_pair_vocabulary()
    encoded = byte_pairs.encode(read_documents(spark, source), vocabulary)
    return byte_pairs.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "n_reused",
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_documents(spark, source)
    held_out = in_fold(2, 4)
    model = language.fit_language_model(documents.where(~held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.85 on 4-word shingles)."""
    components = jaccard.jaccard_join(
        read_documents(spark, source), jaccard.JaccardThreshold(4, 85)
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep per group."""
    return exact_dedup.group_exact_duplicates(read_documents(spark, source)).drop(
        "row_key"
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document segment's position in the packed, mixed-source 2048-token sequences."""
    return compute_piece_checksums(
        packing.pack_documents(
            read_documents(spark, source), load_byte_pair_vocabulary()
        )
    ).drop("ids")


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    documents = read_documents(spark, source)
    detections = pii.detect_pii(documents, pii.fit_classifier(documents))

    def count_base_spans(kind: str) -> Column:
        matches = F.filter("base.kind", lambda span_kind: span_kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    return detections.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(_format_spans(col("base"), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text counts, quality filter result and tokenizer fertility metrics."""
    documents = read_documents(spark, source)
    metrics = quality.compute_quality_metrics(
        documents, load_sentencepiece_vocabulary(), load_byte_pair_vocabulary()
    )
    return quality.apply_quality_rules(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "script", "chars_per_token", "chars_per_byte_pair"),
        *(
            "fallback_share",
            "token_entropy",
            array_join("outside", ",").alias("outside"),
        ),
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's boilerplate line count and a digest of the remaining lines."""
    documents = read_documents(spark, source)
    deduplicated = line_dedup.apply_bitmaps(
        documents, line_dedup.compute_keep_bitmaps(documents)
    )
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def compute_piece_checksums(segments: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each packed segment's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    document_columns = "doc_id", "start", "length", checksum, "doc_tokens"
    return segments.select(*document_columns, "sequence_id", "offset", "source", "ids")


def _format_spans(spans: Column, *fields: str) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(parts, ",")
