"""Readers and row key helpers for the document table.

Operators select only the columns they need, so extra columns never collide with internal ones.
Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Each text is processed in
a single task regardless of its length. Empty input produces empty output. A ``doc_id`` may be null
or duplicated, so results are joined back to input rows on a composite key of the ID and a hash of
the text.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from rillwork.session import configure_session


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document table (doc_id, text, lang, source, n_chars) from ``data_dir``."""
    return configure_session(spark).read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label table (doc_id, quality, toxic), which covers a subset of the documents."""
    return configure_session(spark).read.parquet(f"{data_dir}/labels.parquet")


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, any extra columns and ``text``, treating null text as empty."""
    configure_session(documents.sparkSession)
    return documents.select(
        _id().alias("doc_id"), *extra_cols, _sanitized_text().alias("text")
    )


def row_key() -> Column:
    """Return a null-safe join key built from the document ID and a hash of the text."""
    # Parquet fields are read back as nullable. If the types differed, a join with stored keys would
    # cast this side and trigger another shuffle.
    key = struct(_id(), xxhash64(_sanitized_text())).cast(
        "struct<doc_id: long, text_hash: long>"
    )
    return key.alias("row_key")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null IDs match no fold."""
    return coalesce(crc32(_id().cast("string")) % num_folds == fold, lit(False))


def filter_by_row_key(
    documents: DataFrame, selected_keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``selected_keys``, preserving all columns.

    If ``once`` is true, also deduplicate rows with the same ID and text.
    """
    join_key = f"key_{uuid.uuid4().hex}"
    keyed = documents.withColumn(join_key, row_key())
    if once:
        keyed = keyed.dropDuplicates([join_key])
    return keyed.join(
        selected_keys.select(col("row_key").alias(join_key)), join_key, "left_semi"
    ).drop(join_key)


def _id() -> Column:
    return col("doc_id").cast("long")


def _sanitized_text() -> Column:
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))
