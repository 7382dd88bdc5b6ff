"""Input table definitions. Each is a Parquet file or landing folder named ``<name>.parquet``.

``seq`` is the ingestion sequence number and defines arrival order, ``arrived_at`` is the
ingestion time, and ``bigint`` timestamps are epoch milliseconds from the producer's clock.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rillwork.storage import Folder


@dataclass(frozen=True)
class Table:
    """A table name and schema. The source location is supplied at read time."""

    name: str
    schema: str

    def path(self, source: str) -> str:
        return f"{source}/{self.name}.parquet"

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(source))

    def stream(
        self, spark: SparkSession, source: str, **options: str | int
    ) -> DataFrame:
        path = self.path(source)
        if Folder(spark, path).is_file():
            # Streaming file sources require a folder or a glob pattern.
            path = f"{source}/{{{self.name}}}.parquet"
        return spark.readStream.schema(self.schema).options(**options).parquet(path)


_ARRIVAL_FIELDS = "seq bigint, arrived_at timestamp"
_RECORD_FIELDS = "partition_no int, offset_no bigint, rec_ts timestamp, rec_key string, rec_value string"
_SCORE_TYPE = "struct<name: string, gender: string, score: double>"

APP_EVENTS = Table(
    "app_events",
    f"{_ARRIVAL_FIELDS}, guid bigint, session_id string, event_name string, event_ts bigint, "
    "page_id string, duration_ms int, properties map<string, string>",
)
CLICK_LOG = Table(
    "click_log",
    f"{_RECORD_FIELDS}, headers array<struct<name: string, payload: binary>>",
)
PERSON_LOG = Table("person_log", _RECORD_FIELDS)
FRIEND_LINES = Table("friend_lines", "seq bigint, line string")
TEXT_LINES = Table("text_lines", f"{_ARRIVAL_FIELDS}, feed string, line string")
USER_UPDATES = Table(
    "user_updates",
    f"{_ARRIVAL_FIELDS}, guid bigint, name string, gender string, age int, city string",
)
EVENT_COUNTS = Table(
    "event_counts", f"{_ARRIVAL_FIELDS}, guid bigint, event_name string, cnt int"
)
MEMBERS = Table(
    "members",
    "guid bigint, name string, gender string, age int, tags array<string>, phone_numbers string",
)
BIDS = Table("bids", "bidtime string, price double, item string, supplier_id string")
FX_ORDERS = Table(
    "fx_orders", "order_id bigint, currency string, price double, order_time bigint"
)
RATE_CHANGES = Table(
    "rate_changes",
    "change_no bigint, op string, currency string, rate double, update_time bigint",
)
SCORE_CHANGES = Table(
    "score_changes",
    "change_no bigint, changed_at timestamp, op string, score_id bigint, "
    f"before_row {_SCORE_TYPE}, after_row {_SCORE_TYPE}",
)
DOCUMENTS = Table("documents", "doc_id bigint, text string")
