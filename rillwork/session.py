"""Spark session configuration and shared scratch storage for the library."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rillwork.storage import Folder

T = TypeVar("T")

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Correctness depends on these, so they override any existing session values.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These keep streaming state off-heap and cheap to commit. They are skipped when the
# session already configures a state store provider.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    STATE_STORE_SETTING: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_materialized: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. Jobs call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        for key, value in STATE_STORE_DEFAULTS.items():
            _set_default(spark, key, value)
    # Spark's default timestamp encoding (INT96) has no statistics for skipping old data.
    _set_default(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if _is_local_mode(spark):
        num_partitions = max(spark.sparkContext.defaultParallelism, 8)
        _set_default(spark, "spark.sql.shuffle.partitions", str(num_partitions))
    # Pickle task functions by value so that executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def configure_checkpoints(checkpoint: Folder) -> None:
    """On a mounted disk, rename checkpoint files directly instead of forking a shell for each."""
    if checkpoint.mounted_path is not None:
        _set_default(
            checkpoint.spark,
            "spark.sql.streaming.checkpointFileManagerClass",
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
        )


def task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets to use for bucketed writes."""
    return min(
        task_count(spark), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a scratch folder that all executors can access until the application ends.

    It is created under ``spark.checkpoint.dir``, which may only be unset in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillwork-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).make_temporary(f"rillwork-{uuid.uuid4().hex}")


def materialize(
    df: DataFrame, compression: str | None = None, bucket_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it on reuse.

    A join on the ``bucket_by`` column shuffles only the other side. Each task writes one file per
    bucket it has rows for, so that column should have low cardinality within each partition.
    """
    folder = create_scratch_folder(df.sparkSession) / "rows"
    if bucket_by is None:
        df.write.parquet(folder.path, compression=compression)
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    else:
        materialized_df = _write_buckets(df, folder, compression, bucket_by)
    _materialized[materialized_df] = folder
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result. It must not be read afterwards."""
    _materialized.pop(materialized_df).remove()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and raise the first error.

    They inherit the caller's job group, so stopping a streaming query cancels them.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _write_buckets(
    df: DataFrame, folder: Folder, compression: str | None, bucket_col: str
) -> DataFrame:
    """Write bucketed Parquet through a temporary table, since bucket metadata needs the catalog.

    The files and the returned DataFrame remain valid after the table is dropped.
    """
    spark = df.sparkSession
    table = f"spark_catalog.default.rillwork_{uuid.uuid4().hex}"
    codec = compression or spark.conf.get("spark.sql.parquet.compression.codec")
    writer = df.write.bucketBy(bucket_count(spark), bucket_col)
    writer.saveAsTable(table, "parquet", path=folder.uri, compression=codec)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _set_default(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
