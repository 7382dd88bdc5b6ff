"""Materialize intermediate tables in the shared directory, with eager shuffle file cleanup."""

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from rillwork import session

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_writers: Counter[tuple[SparkSession, str]] = Counter()
_lock = Lock()


def materialize(
    df: DataFrame, compression: str | None = None, bucket_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to disk for reuse and delete the shuffle files used to compute it.

    Spark would otherwise keep them until the next garbage collection, and they add up to several
    times the corpus size.
    """
    spark = df.sparkSession
    with _enable_shuffle_cleanup(spark), (
        _enable_concurrent_writers(spark) if bucket_by else nullcontext()
    ):
        return session.materialize(df, compression, bucket_by)


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    return _temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def _enable_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let a task keep the files of a few buckets open, instead of sorting all its rows first."""
    return _temporary_setting(spark, _MAX_WRITERS_SETTING, "8")


@contextmanager
def _temporary_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Apply a Spark setting while any thread is writing, unless the session already sets it."""
    with _lock:
        is_managed = (spark, setting) in _writers or spark.conf.get(
            setting, None
        ) is None
        if is_managed:
            _writers[spark, setting] += 1
            spark.conf.set(setting, value)
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _writers[spark, setting] -= 1
                if not _writers[spark, setting]:
                    del _writers[spark, setting]
                    spark.conf.unset(setting)
