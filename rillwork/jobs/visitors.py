"""Unique visitor counts and audience segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
)

from rillwork.frames import aggregate, cached, filter_not_null, union_by_name, sum_by
from rillwork.functions.times import HOUR, millis, period_number
from rillwork.jobs.events import filter_by_event_name
from rillwork.operators.audiences import (
    overlaps,
    with_running_distinct_count,
    with_membership,
)
from rillwork.sources.tables import APP_EVENTS, MEMBERS
from rillwork.streaming.distinct import deduplicate_stream
from rillwork.streaming.groups import maintain_aggregate
from rillwork.streaming.job import Job, Run
from rillwork.streaming.progress import HighWaterMark
from rillwork.streaming.two_streams import split_tagged_union, tagged_union

# Conversion funnel stages, from page view to payment.
FUNNEL_EVENTS = ("pageload", "adClick", "addcart", "submitOrder", "payOrder")


def visitors_over_time(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """For each event, emit the exact running count of distinct users."""
    job = Job(spark, source, run)
    counts = job.append_table("visitors")
    counter_state = job.state_table("so_far")
    high_water_mark = HighWaterMark(job, "visitors", "seq", ordered=True)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = counter_state.before(batch_id)
        previous_count = (
            0 if previous_state is None else previous_state.first()["visitors"]
        )
        with cached(batch):
            events, new_visitors = split_tagged_union(batch)
            high_water_mark.advance(events, batch_id)
            running_counts = with_running_distinct_count(
                events, new_visitors, "seq", "newcomers"
            )
            job.commit(
                batch_id,
                {
                    counts: running_counts.select(
                        "seq", (col("newcomers") + previous_count).alias("visitors")
                    )
                },
                {
                    counter_state: aggregate(
                        new_visitors, [], {"visitors": count("*") + previous_count}
                    )
                },
            )

    events = job.stream(APP_EVENTS)
    first_visits = deduplicate_stream(filter_not_null(events, "guid"), ["guid"], "seq")
    job.each_batch(
        "visitors",
        tagged_union(events.select("seq"), first_visits),
        process_batch,
        "update",
    )
    return job.result(counts)


def page_visitors_estimate(
    spark: SparkSession, source: str, run: Run | None = None, *, precision: int = 13
) -> DataFrame:
    """Maintain each page's exact view count and approximate distinct visitor count.

    The state per page is a HyperLogLog sketch of ``2 ** precision`` registers. The default uses at
    most 8 kB and has a standard error of about 1.2%.
    """
    job = Job(spark, source, run)
    approx_visitors = hll_sketch_estimate(hll_sketch_agg("guid", precision))
    page_views = filter_by_event_name(job.stream(APP_EVENTS), "pageload")
    page_stats = aggregate(
        page_views, ["page_id"], {"views": count("*"), "visitors": approx_visitors}
    )
    return job.result(maintain_aggregate(job, "page_visitors", page_stats, ["page_id"]))


def audience_overlap(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Compute exact audience union and intersection sizes for each pair of event types."""
    job = Job(spark, source, run)
    overlap_sizes = overlaps(job.read(APP_EVENTS), "event_name", "guid")
    event_overlaps = overlap_sizes.withColumnsRenamed(
        {"first": "event_a", "second": "event_b"}
    )
    return job.report("overlaps", event_overlaps)


def audience_membership(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Flag whether each member has ever added to a cart and whether they have ever paid."""
    job = Job(spark, source, run)
    audiences = {
        "in_cart_audience": col("event_name") == "addcart",
        "in_payer_audience": col("event_name") == "payOrder",
    }
    members = job.read(MEMBERS).select("guid")
    return job.report(
        "members", with_membership(members, job.read(APP_EVENTS), "guid", audiences)
    )


def event_hour_grid(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    names: tuple[str, ...] = FUNNEL_EVENTS,
) -> DataFrame:
    """Count the given event types by hour of day, zero-filling missing combinations."""
    job = Job(spark, source, run)
    hours = spark.range(24, numPartitions=1).select(
        col("id").cast("int").alias("hour_of_day")
    )
    grid = hours.withColumn("event_name", explode(lit(list(names))))
    events = filter_not_null(
        filter_by_event_name(job.read(APP_EVENTS), *names), "event_ts"
    )
    hour = pmod(period_number(col("event_ts"), millis(HOUR)), lit(24)).cast("int")
    event_hours = events.select("event_name", hour.alias("hour_of_day"))
    counts = union_by_name(
        grid.withColumn("event_count", lit(0)),
        event_hours.withColumn("event_count", lit(1)),
    )
    return job.report("grid", sum_by(event_hours.columns, "event_count")(counts))
