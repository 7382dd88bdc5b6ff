"""Kafka sink for log records. Requires the ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

# Maps log record columns to the names that Spark's Kafka writer expects.
_KAFKA_COLUMN_MAPPING = {
    "topic": "topic",
    "partition_no": "partition",
    "rec_key": "key",
    "rec_value": "value",
}


@dataclass(frozen=True, eq=False)
class KafkaTopic:
    """A Kafka sink with at-least-once delivery.

    Attributes:
        topic: Destination topic for all records. If None, each record's ``topic`` column is used.
        options: Additional options for Spark's Kafka writer, such as authentication settings.
    """

    servers: str
    topic: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def records(self, df: DataFrame) -> DataFrame:
        """Convert rows to the Kafka writer's schema. Only ``rec_value`` is required."""
        if self.topic is not None:
            df = df.withColumn("topic", lit(self.topic))
        columns = [column for column in _KAFKA_COLUMN_MAPPING if column in df.columns]
        return df.select(
            [col(column).alias(_KAFKA_COLUMN_MAPPING[column]) for column in columns]
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        self.records(df).write.format("kafka").options(**options).save()
