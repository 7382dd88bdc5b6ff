"""Jobs that ingest and route raw text feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    lower,
    split,
    substring,
    upper,
)

from rillwork.frames import (
    aggregate,
    cached,
    filter_not_null,
    create_single_row_df,
    union_by_name,
    sum_by,
)
from rillwork.functions.delimited import Dialect, parse_lines
from rillwork.functions.times import parse_date
from rillwork.operators.custom import RowProcessor, process_rows
from rillwork.operators.rows import RoutingStrategy, route, unnest
from rillwork.sinks.partitioned import PartitionedTable
from rillwork.sources.tables import APP_EVENTS, EVENT_COUNTS, TEXT_LINES
from rillwork.streaming.job import Job, Run
from rillwork.streaming.outputs import SplitOutputs

ACTION_SCHEMA = (
    "guid bigint, event_name string, event_ts bigint, page_id string, duration_ms int"
)
ORDER_SCHEMA = "user_id string, order_amount double, dt string, hour string"
PEOPLE_SCHEMA = "id bigint, name string, age string"


def feed(lines: DataFrame, name: str) -> DataFrame:
    return lines.where(col("feed") == name)


def action_lines_ingest(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Ingest action lines from the landing directory into ``actions``, and return each line's status.

    Lines that fail strict schema validation are written unchanged to ``rejected_lines``.
    """
    job = Job(spark, source, run)
    lines = feed(job.stream(TEXT_LINES), "actions").select("seq", "line")
    transforms = {
        "actions": lambda df: df.where("is_valid").drop("line", "is_valid"),
        "rejected_lines": _select_rejected_lines,
    }
    outputs = SplitOutputs(job, transforms)
    job.each_batch("actions", parse_lines(lines, "line", ACTION_SCHEMA), outputs.write)
    actions = job.result(outputs.tables["actions"])
    return union_by_name(
        actions.withColumn("is_valid", lit(True)),
        outputs.tables["rejected_lines"].read().withColumn("is_valid", lit(False)),
    ).select("seq", "is_valid", *actions.drop("seq").columns)


def quoted_csv_load(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    quote: str = "|",
    comment: str = "#",
    null_literal: str = r"\N",
) -> DataFrame:
    """Load the people feed as CSV with a custom quote character, comment prefix and null literal.

    Lines that are malformed or have no ID are written to ``rejected_lines``.
    """
    job = Job(spark, source, run)
    dialect = Dialect(quote=quote, comment=comment, nulls=("", null_literal))
    lines = feed(job.read(TEXT_LINES), "people").where(
        dialect.holds_record(col("line"))
    )
    people = parse_lines(lines, "line", PEOPLE_SCHEMA, dialect, check=isnotnull("id"))
    job.export("rejected_lines", _select_rejected_lines(people))
    return job.report("people", people.where("is_valid").select("id", "name", "age"))


def hourly_orders_commit(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    delay: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Load order lines into a JSON table partitioned by day and hour, and summarize each partition.

    A partition's success marker is written once the feed's latest arrival time is more than
    ``delay`` past the partition's first arrival. Late records are still appended to committed
    partitions. Invalid lines are written to ``rejected_lines``.
    """
    job = Job(spark, source, run)
    partition_cols = ["dt", "hour"]
    orders_table = PartitionedTable(
        job.output / "orders", ORDER_SCHEMA, partition_cols, "json"
    )
    rejected_table = job.append_table("rejected_lines")
    arrival_state = job.state_table("arrivals")

    def get_ready_partitions(arrival_ranges: DataFrame) -> DataFrame:
        latest_arrival = arrival_ranges.agg(F.max("last_at")).scalar()
        return (
            filter_not_null(arrival_ranges, "dt")
            .where(col("first_at") + delay < latest_arrival)
            .select(partition_cols)
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Rejected lines also advance the latest arrival time. They are grouped under a null partition.
        previous_ranges = arrival_state.before(batch_id)
        arrival_times = batch.selectExpr(
            *partition_cols, "arrived_at AS first_at", "arrived_at AS last_at"
        )
        range_aggregations = {
            "first_at": F.min("first_at"),
            "last_at": F.max("last_at"),
        }
        arrival_ranges = aggregate(
            union_by_name(previous_ranges, arrival_times),
            partition_cols,
            range_aggregations,
        )
        newly_ready = (
            get_ready_partitions(arrival_ranges)
            if previous_ranges is None
            else get_ready_partitions(arrival_ranges).subtract(
                get_ready_partitions(previous_ranges)
            )
        )
        with cached(batch):
            valid_orders = batch.where("is_valid").select(
                "user_id", "order_amount", *partition_cols
            )
            job.commit(
                batch_id,
                {
                    orders_table: valid_orders,
                    rejected_table: _select_rejected_lines(batch),
                },
                {arrival_state: arrival_ranges},
            )
            orders_table.mark_complete(newly_ready)

    is_valid_partition = parse_date(col("dt")).isNotNull() & col("hour").rlike(
        r"\A([01]\d|2[0-3])\z"
    )
    lines = feed(job.stream(TEXT_LINES), "orders").select("seq", "arrived_at", "line")
    job.each_batch(
        "orders",
        parse_lines(lines, "line", ORDER_SCHEMA, check=is_valid_partition),
        write_batch,
    )

    aggregations = {"order_count": count("*"), "total_amount": F.sum("order_amount")}
    partition_totals = aggregate(job.result(orders_table), partition_cols, aggregations)
    committed_partitions = orders_table.complete_partitions().withColumn(
        "committed", lit(True)
    )
    return partition_totals.join(committed_partitions, partition_cols, "left").fillna(
        {"committed": False}
    )


def code_prefix_routing(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    initial: str = "b",
    channels: int = 4,
    spread: RoutingStrategy = "key",
) -> DataFrame:
    """Normalize codes that start with ``initial``, and route them to channels by prefix.

    Set ``spread`` to ``random`` to balance the channels, or to ``none`` to use a single channel.
    """
    job = Job(spark, source, run)
    lines = feed(job.stream(TEXT_LINES), "codes")
    code = lower("piece")
    tokens = unnest(lines, split(upper("line"), ","), "piece_no", "piece")
    codes = tokens.where(code.startswith(initial) & (length(code) >= 2)).select(
        "seq",
        "piece_no",
        substring(code, 1, 2).alias("prefix"),
        concat(code, lit(">")).alias("marked"),
    )
    routed = route(codes, "prefix", channels, spread)
    return job.result(job.archive("codes", routed, partition_by=["channel"])).drop(
        "channel"
    )


def metered_upper_lines(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    logic: RowProcessor | None = None,
) -> DataFrame:
    """Write uppercased lines to ``lines``, and return the total input and output metrics.

    Metrics are collected during the write to avoid a second pass. Each batch appends one row to
    ``metrics``, which can be queried while the job runs. Pass ``logic`` to replace the uppercase
    transform; the rows it yields must include a ``line`` column.
    """
    job = Job(spark, source, run)
    # An Observation only covers the first attempt, so failed batches are replayed rather than retried.
    lines_table = job.append_table("lines", retries=0)
    metrics_table = job.append_table("metrics")

    def transform_lines(lines: DataFrame) -> DataFrame:
        if logic is not None:
            return process_rows(lines, logic)
        return filter_not_null(lines, "line").withColumn("line", upper("line"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        input_observation = Observation()
        output_observation = Observation()
        results = transform_lines(
            batch.observe(input_observation, count("*").alias("lines_in"))
        ).observe(
            output_observation,
            count("*").alias("lines_out"),
            F.sum(length("line")).alias("chars_out"),
        )
        lines_table.write(results, batch_id)
        metrics = {**input_observation.get, **output_observation.get}
        metrics_table.write(
            create_single_row_df(
                spark, {name: value or 0 for name, value in metrics.items()}
            ),
            batch_id,
        )

    job.each_batch("lines", job.stream(TEXT_LINES).select("seq", "line"), write_batch)
    batch_metrics = job.result(metrics_table)
    return sum_by([], *batch_metrics.columns)(batch_metrics)


def merged_activity_feed(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Map three streams to a common schema, and union them into a single feed."""
    job = Job(spark, source, run)
    message_exprs = {
        EVENT_COUNTS: (col("cnt").cast("long") * 10).cast("string"),
        APP_EVENTS: upper("event_name"),
        TEXT_LINES: col("line"),
    }
    streams = [
        job.stream(table).select(
            lit(table.name).alias("source"),
            "seq",
            "arrived_at",
            concat(lit("app_"), message).alias("message"),
        )
        for table, message in message_exprs.items()
    ]
    return job.result(job.archive("activity", union_by_name(*streams)))


def _select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~col("is_valid")).select("seq", "line")
