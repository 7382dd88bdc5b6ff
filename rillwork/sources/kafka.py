"""Kafka source for log records. Requires the ``spark-sql-kafka-0-10`` package."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillwork.sources.logs import Offsets, StartingOffsets


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic that can replace a log table in ``Run.inputs``.

    Attributes:
        options: Additional options for Spark's Kafka reader, such as authentication settings.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self, spark: SparkSession, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream. Checkpointed offsets take precedence over ``start``."""
        reader = spark.readStream.format("kafka").options(**self.reader_options(start))
        return as_records(reader.load())

    def read(self, spark: SparkSession, start: Offsets, stop: Offsets) -> DataFrame:
        """Read the given partitions from ``start`` (inclusive) to ``stop`` (exclusive)."""
        reader = spark.read.format("kafka").options(**self.reader_options(start, stop))
        return as_records(reader.load())

    def reader_options(
        self, start: StartingOffsets, stop: Offsets | None = None
    ) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers, "includeHeaders": "true"}
        if isinstance(start, str):
            options.update(subscribe=self.topic, startingOffsets=start)
        else:
            options["assign"] = json.dumps({self.topic: sorted(start)})
            options["startingOffsets"] = json.dumps({self.topic: dict(start)})
        if stop is not None:
            # The Kafka reader treats -1 as the partition's latest offset.
            ending_offsets = {partition: stop.get(partition, -1) for partition in start}
            options["endingOffsets"] = json.dumps({self.topic: ending_offsets})
        return {**options, **self.options}


def as_records(df: DataFrame) -> DataFrame:
    """Convert the output of Spark's Kafka reader to the log table schema."""
    return df.select(
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("rec_ts"),
        col("key").cast("string").alias("rec_key"),
        col("value").cast("string").alias("rec_value"),
        col("headers").cast("array<struct<name: string, payload: binary>>"),
    )
