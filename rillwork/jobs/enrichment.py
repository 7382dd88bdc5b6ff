"""Jobs that enrich events with user attributes.

Each event is buffered until the profile stream advances past its arrival time. Live runs can set
``max_wait`` to limit the delay when the profile stream is idle. Both streams must be ordered by
arrival time. A profile is evicted from state once no event can match it.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_trunc, desc, isnotnull, isnull, lit

from rillwork.frames import aggregate, cached, filter_not_null, union_by_name
from rillwork.functions.numbers import deterministic_randint
from rillwork.functions.times import HOUR, hour_bucket
from rillwork.jobs.events import prepare_window_events, filter_by_event_name
from rillwork.operators.as_of import as_of_join
from rillwork.operators.ranking import RANK, top_n
from rillwork.operators.rows import explode_range
from rillwork.operators.upserts import live
from rillwork.plans.salting import lookup_join
from rillwork.sources.tables import APP_EVENTS, EVENT_COUNTS, MEMBERS, USER_UPDATES
from rillwork.streaming.groups import merge_groups
from rillwork.streaming.job import Job, Run
from rillwork.streaming.two_streams import JoinSide, when_caught_up

_ARRIVAL_TIME_COLUMNS = ("arrived_at", "arrived_at")

_enrich_with_profiles = partial(
    when_caught_up, keys=["guid"], times=_ARRIVAL_TIME_COLUMNS, newest_by="seq"
)


def with_profile(
    df: DataFrame, profiles: DataFrame, fields: Sequence[Column | str]
) -> DataFrame:
    """Add ``fields`` from the user's latest profile as of each row's arrival time."""
    return as_of_join(df, profiles, ["guid"], _ARRIVAL_TIME_COLUMNS, "seq", fields)


def event_member_lookup(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Join events to the member table, dropping events from non-members.

    The table is reloaded for every micro-batch, so changes apply to subsequent events but not to
    rows already written.
    """
    job = Job(spark, source, run)
    enriched_table = job.append_table("member_events")

    def enrich_batch(events: DataFrame, batch_id: int) -> None:
        matched = lookup_join(events, job.read(MEMBERS), ["guid"], "inner")
        enriched_table.write(
            matched.select(*events.columns, "name", "gender"), batch_id
        )

    events = filter_not_null(job.stream(APP_EVENTS), "guid").select(
        "seq", "guid", "event_name"
    )
    job.each_batch("member_events", events, enrich_batch)
    return job.result(enriched_table)


def event_user_enrichment(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    max_wait: timedelta | None = None,
) -> DataFrame:
    """Enrich each event with the latest user profile as of its arrival time."""
    job = Job(spark, source, run)
    enriched_table = job.append_table("enriched_events")

    def enrich_batch(events: DataFrame, profiles: JoinSide, batch_id: int) -> None:
        fields = [col("seq").alias("update_seq"), "age", "city"]
        enriched_table.write(
            with_profile(events, profiles.whole, fields).drop("arrived_at"), batch_id
        )

    events = job.stream(APP_EVENTS).select("seq", "arrived_at", "guid", "event_name")
    updates = job.stream(USER_UPDATES).select(
        "seq", "arrived_at", "guid", "age", "city"
    )
    _enrich_with_profiles(
        job, "enriched_events", events, updates, handle=enrich_batch, max_wait=max_wait
    )
    return job.result(enriched_table)


def city_top_pages(
    spark: SparkSession, source: str, run: Run | None = None, *, n: int = 2
) -> DataFrame:
    """Return the ``n`` most viewed pages per city and hour, using the user's city at arrival time."""
    job = Job(spark, source, run)
    hour_start = date_trunc("hour", "event_at").alias("hour_start")
    page_views = prepare_window_events(
        job,
        filter_not_null(
            filter_by_event_name(job.read(APP_EVENTS), "pageload"), "page_id"
        ),
        HOUR,
    )
    page_views = page_views.select("seq", "arrived_at", "guid", hour_start, "page_id")
    views_with_city = with_profile(page_views, job.read(USER_UPDATES), ["city"])
    counts = aggregate(
        views_with_city, ["hour_start", "city", "page_id"], {"views": count("*")}
    )
    top_pages = top_n(counts, ["hour_start", "city"], [desc("views"), "page_id"], n)
    return job.report(
        "top_pages", top_pages.select("hour_start", "city", RANK, "page_id", "views")
    )


def enrich_and_rank_events(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    seed: int = 0,
    max_wait: timedelta | None = None,
) -> DataFrame:
    """Explode each event into ``cnt`` randomly scored copies, and flag the top copy per gender.

    Copies with a matching profile go to ``matched``; the rest go to ``unmatched``, partitioned by
    arrival hour. The current top copy per gender is upserted into ``best_by_user``, keyed by user.
    """
    job = Job(spark, source, run)
    matched_table = job.append_table("matched")
    unmatched_table = job.append_table("unmatched", partition_by=["bucket"])
    best_by_user = job.keyed_table("best_by_user", ["guid"])
    copy_cols = ["seq", "copy_no", "guid", "event_name", "draw"]

    def enrich_and_explode(
        counts: DataFrame, profiles: JoinSide, batch_id: int
    ) -> None:
        # Join before exploding so the profile is looked up only once per source row.
        fields = [col("seq").alias("update_seq"), "gender", "city"]
        with cached(with_profile(counts, profiles.whole, fields)) as enriched:
            matched = _explode_copies(filter_not_null(enriched, "update_seq"), seed)
            unmatched = enriched.where(isnull("update_seq"))
            unmatched = unmatched.withColumn("bucket", hour_bucket("arrived_at"))
            unmatched = _explode_copies(unmatched.hint("rebalance", "bucket"), seed)
            outputs = {
                matched_table: matched.select(*copy_cols, "gender", "city"),
                unmatched_table: unmatched.select(*copy_cols, "bucket"),
            }
            job.commit(batch_id, outputs)

    best_by_gender = merge_groups(
        job,
        "best_by_gender",
        matched_table,
        ["gender"],
        merge=lambda copies: _select_top_copy_per_key(copies, "gender"),
        summarize=lambda copies: filter_not_null(copies, "gender"),
    )
    best_by_gender.follow(
        lambda df, batch_id: best_by_user.write(
            _select_top_copy_per_key(live(df), "guid"), batch_id
        )
    )

    counts = job.stream(EVENT_COUNTS).where(col("cnt") >= 1)
    updates = job.stream(USER_UPDATES).select(
        "seq", "arrived_at", "guid", "gender", "city"
    )
    _enrich_with_profiles(
        job, "copies", counts, updates, handle=enrich_and_explode, max_wait=max_wait
    )
    job.finish()

    copies = union_by_name(
        matched_table.read().withColumn("matched", lit(True)),
        unmatched_table.read().withColumn("matched", lit(False)),
    )
    top_copies = best_by_gender.read().select(
        "seq", "copy_no", lit(True).alias("is_best")
    )
    return copies.join(top_copies, ["seq", "copy_no"], "left").select(
        *copy_cols, "matched", "gender", "city", isnotnull("is_best").alias("is_best")
    )


def _explode_copies(counts: DataFrame, seed: int) -> DataFrame:
    copies = explode_range(counts, "copy_no", lit(1), col("cnt"))
    random_score = deterministic_randint(10, 100, seed, "seq", "copy_no")
    return copies.withColumns(
        {"copy_no": col("copy_no").cast("int"), "draw": random_score}
    )


def _select_top_copy_per_key(copies: DataFrame, key: str) -> DataFrame:
    return top_n(copies, [key], [desc("draw"), "seq", "copy_no"], 1).drop(RANK)
