"""Turn raw documents into training sequences: filter, deduplicate, redact and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rillwork.llm import exact_dedup, jaccard, packing, pii, quality
from rillwork.llm.corpus import read_documents
from rillwork.llm.queries import compute_piece_checksums
from rillwork.llm.scratch import materialize
from rillwork.llm.vocabularies import (
    load_byte_pair_vocabulary,
    load_sentencepiece_vocabulary,
)
from rillwork.session import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or atypical for its language."""
    return quality.drop_low_quality(
        docs, load_sentencepiece_vocabulary(), load_byte_pair_vocabulary()
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 80% Jaccard similarity over five-word shingles.

    Keeps the smallest id in each cluster. Documents with no words are always kept.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.JaccardThreshold(width=5, percent=80)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute n_chars. No rows are dropped."""
    return pii.redact(docs, pii.fit_classifier(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 2048-token sequences that each mix all sources, and return their pieces with ids."""
    return compute_piece_checksums(
        packing.pack_documents(docs, load_byte_pair_vocabulary())
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index > 0:
            release(previous_docs)
    return docs
