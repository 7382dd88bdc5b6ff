"""Ingest plain text files, whether newly added to a directory or modified in place."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from rillwork.frames import aggregate, cached, empty
from rillwork.operators.upserts import diff_tables, live
from rillwork.plans.broadcast import count_if_broadcastable
from rillwork.sources.tables import TEXT_LINES
from rillwork.streaming.job import Job, Run

_BLOCK_KEYS = ["arrived_at", "path", "block"]
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def receive_text_files(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Ingest new text files, numbering their lines both per file and globally in arrival order.

    Files are ordered by modification time, then path. Lines are delimited by LF, CR or CRLF and
    appended to the ``text_lines`` table, with the file's modification time as the arrival time
    and its directory (``<feed>`` or ``feed=<feed>``) as the feed. This job's output directory
    can therefore be the source for jobs that read feeds in order.
    """
    job = Job(spark, source, run)
    lines_table = job.append_table(f"{TEXT_LINES.name}.parquet")
    counter_state = job.state_table("counter")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = counter_state.before(batch_id)
        previous_count = (
            0 if previous_state is None else previous_state.first()["lines"]
        )
        # A file may be split across tasks. Sort only the per-block line counts, not the lines.
        lines = batch.withColumn("place", monotonically_increasing_id())
        block_sizes = aggregate(
            lines, _BLOCK_KEYS, {"first": F.min("place"), "size": count("*")}
        )

        def compute_offset(*partition_cols: str) -> Column:
            cumulative_size = F.sum("size").over(
                Window.partitionBy(*partition_cols).orderBy(*_BLOCK_KEYS)
            )
            return cumulative_size - col("size") - col("first") + 1

        with cached(
            block_sizes.withColumns(
                {"in_all": compute_offset(), "in_file": compute_offset("path")}
            )
        ) as blocks:
            offsets = (
                blocks if count_if_broadcastable(blocks) is None else broadcast(blocks)
            )
            numbered = lines.join(offsets, _BLOCK_KEYS).select(
                (col("place") + col("in_all") + previous_count).alias("seq"),
                *("arrived_at", "feed", "line", "file_name"),
                (col("place") + col("in_file")).alias("line_no"),
            )
            total = aggregate(
                blocks, [], {"lines": coalesce(F.sum("size"), lit(0)) + previous_count}
            )
            job.commit(batch_id, {lines_table: numbered}, {counter_state: total})

    # By default, Spark skips files more than a week older than the newest file.
    reader = job.reader().options(recursiveFileLookup=True, maxFileAge="1000000d")
    lines = (
        reader.format("text")
        .load(job.source)
        .selectExpr(
            "value AS line",
            "_metadata.file_modification_time AS arrived_at",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            f"{_decode_uri_path('_metadata.file_name')} AS file_name",
            f"regexp_extract({_decode_uri_path('_metadata.file_path')}, '([^/=]*)/[^/]*$') AS feed",
        )
    )
    job.each_batch("lines", lines, process_batch)
    return job.result(lines_table).selectExpr(
        "seq AS arrival_no", "file_name", "line_no", "line"
    )


def rescan_changed_files(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Re-emit all lines of a text file whenever its size or modification time changes.

    Spark's built-in file source never rereads a file. ``source`` is a file or directory, polled
    once per run or, in a live run, at every interval. ``scan_no`` increases with each poll, so a
    file's current content is the lines with its highest ``scan_no``.
    """
    job = Job(spark, source, run)
    lines_table = job.append_table("lines")
    file_versions = job.state_table("versions", ["path"])

    def detect_changes(_: DataFrame, batch_id: int) -> None:
        file_listing = spark.read.format("binaryFile").load(job.source).drop("content")
        file_versions.write(
            diff_tables(file_versions.before(batch_id), file_listing, ["path"]),
            batch_id,
        )

    # Changes are persisted before the files are read, so a replayed batch reads the same files.
    def read_changed_files(changes: DataFrame, batch_id: int) -> None:
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in live(changes).collect()
        ]
        if paths:
            file_name_expr = f"{_decode_uri_path('_metadata.file_name')} AS file_name"
            lines = spark.read.text(paths).selectExpr(file_name_expr, "value AS line")
        else:
            lines = empty(spark, StructType.fromDDL("file_name string, line string"))
        lines_table.write(
            lines.select(lit(batch_id).cast("long").alias("scan_no"), "*"), batch_id
        )

    file_versions.follow(read_changed_files)
    job.each_batch("looks", job.ticks(), detect_changes)
    return job.result(lines_table)


def _decode_uri_path(column: str) -> str:
    """Return SQL that percent-decodes a file name or path, preserving literal plus signs."""
    return f"url_decode(replace({column}, '+', '%2B'))"
