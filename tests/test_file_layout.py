"""Test file counts and completion marker placement for partitioned outputs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from rillwork.sinks.files import FileArchive
from rillwork.sinks.partitioned import PartitionedTable
from rillwork.storage import Folder
from tests.support import create_df, collect_sorted_rows


def archive_and_count_files_by_hour(
    spark, tmp_path, num_hours: int, streaming: bool
) -> Counter:
    """Archive six input partitions that each span all hours, and count output files per hour."""
    landing_path = str(tmp_path / "landed")
    archive_path = tmp_path / "archive"
    df = spark.range(6000, numPartitions=6).withColumn("hour", col("id") % num_hours)
    df.write.parquet(landing_path)
    archive = FileArchive(
        Folder(spark, archive_path), df.schema, partition_by=["hour"], gather=True
    )
    if streaming:
        writer = archive.stream_writer(
            spark.readStream.schema(df.schema).parquet(landing_path)
        )
        writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        archive.write_once(spark.read.parquet(landing_path))
    assert collect_sorted_rows(archive.read(), "id") == [(n,) for n in range(6000)]
    return Counter(file.parent.name for file in archive_path.glob("hour=*/*.parquet"))


@pytest.mark.parametrize("streaming", [False, True])
def test_small_partition_is_written_as_one_file(spark, tmp_path, streaming):
    assert archive_and_count_files_by_hour(spark, tmp_path, 3, streaming) == {
        "hour=0": 1,
        "hour=1": 1,
        "hour=2": 1,
    }


@pytest.mark.parametrize("streaming", [False, True])
def test_large_partition_is_written_by_multiple_tasks(
    spark, tmp_path, setting, streaming
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    assert archive_and_count_files_by_hour(spark, tmp_path, 1, streaming)["hour=0"] > 1


def test_mark_complete_handles_special_characters_without_listing_files(
    spark, tmp_path, monkeypatch
):
    names = ["plain", "a b+c", "x\t\"#%'*/:=?[\\]^{}\x7f"]
    table = PartitionedTable(
        Folder(spark, tmp_path / "t"), "n int, name string", ["name"], "json"
    )
    table.write(
        create_df(
            spark, [(1, name) for name in [*names, "open"]], "n int, name string"
        ),
        0,
    )
    with monkeypatch.context() as patch:
        patch.setattr(table.folder, "glob", None)
        table.mark_complete(
            create_df(spark, [(name,) for name in [*names, "absent"]], "name string")
        )
    assert set(collect_sorted_rows(table.complete_partitions())) == {
        (name,) for name in names
    }
