from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count, count_if

from rillwork.llm.scratch import materialize
from rillwork.plans.blocks import BLOCK, with_block_ids, join_by_block
from rillwork.session import release


def test_materialize_preserves_spark_conf(spark):
    before = spark.conf.getAll
    assert materialize(spark.range(10).repartition(2, "id")).count() == 10
    assert spark.conf.getAll == before


def test_release_accepts_only_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(1, numPartitions=1))
    (file,) = (Path(urlparse(uri).path) for uri in materialized_df.inputFiles())
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(file)))
    assert file.exists()
    release(materialized_df)
    assert not file.exists()


def test_bucketed_materialize_preserves_spark_conf_and_catalog(spark):
    before = spark.conf.getAll, spark.catalog.listTables()
    assert materialize(with_block_ids(spark.range(10)), bucket_by=BLOCK).count() == 10
    assert (spark.conf.getAll, spark.catalog.listTables()) == before


@pytest.mark.parametrize("tasks", [1, 7])
def test_join_by_block_matches_rows_with_multiple_blocks_per_task(spark, tasks):
    materialized_df = materialize(
        with_block_ids(spark.range(700_000, numPartitions=tasks)), bucket_by=BLOCK
    )
    assert materialized_df.select(BLOCK).distinct().count() > tasks
    result_df = materialized_df.repartition("id").withColumn("triple", col("id") * 3)
    joined_df = join_by_block(materialized_df, result_df, "triple")
    correct_count = count_if(col("triple") == col("id") * 3)
    assert tuple(joined_df.agg(count("*"), correct_count).first()) == (700_000, 700_000)
