"""Event-time joins of ad impressions and ad clicks.

By default, late rows are always processed. Streaming runs can pass ``close_after`` to evict state
and drop late rows once the maximum event time is that far past their window. Events whose window
bounds are outside the timestamp range are written to the ``unwindowed`` output.

The two inner joins salt the skewed user keys detected in their first input. Pass any other hot
keys, such as the id shared by logged-out devices on a topic, as ``busy_users`` in the first run.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, date_trunc

from rillwork.frames import aggregate, filter_not_null
from rillwork.functions.times import HOUR, format_duration
from rillwork.jobs.events import prepare_window_events, filter_by_event_name
from rillwork.operators.joins import (
    flag_followed_within,
    interval_join,
    not_in_window,
    window_join,
)
from rillwork.operators.windows import assign_windows
from rillwork.sources.tables import APP_EVENTS
from rillwork.streaming.job import Job, Run
from rillwork.streaming.two_streams import get_or_create_salt_grid
from rillwork.streaming.windows import recompute_windows

SHOW, CLICK = "adShow", "adClick"
WINDOW = timedelta(seconds=10)
REACTION_TIME = timedelta(seconds=2)

_EVENT_TIME_COLUMNS = ("shown_at", "clicked_at")


def split_shows_and_clicks(
    events: DataFrame, *shared_columns: str, close_after: timedelta | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split timestamped events into impressions and clicks, aliasing columns to avoid join ambiguity."""

    def select_side(
        event_name: str, prefix: str, time_column: str, *extra_columns: str
    ) -> DataFrame:
        df = filter_by_event_name(events, event_name).select(
            "guid",
            col("seq").alias(f"{prefix}_seq"),
            col("event_ts").alias(f"{prefix}_ts"),
            col("event_at").alias(time_column),
            *extra_columns,
            *shared_columns,
        )
        return (
            df
            if close_after is None
            else df.withWatermark(time_column, format_duration(close_after))
        )

    return select_side(SHOW, "show", "shown_at", "page_id"), select_side(
        CLICK, "click", "clicked_at"
    )


def ad_window_join(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    close_after: timedelta | None = None,
    busy_users: tuple[int, ...] = (),
) -> DataFrame:
    """Inner-join ad impressions and clicks on user and window."""
    job = Job(spark, source, run)
    events = prepare_window_events(
        job, filter_not_null(_read_ad_events(job), "guid"), size
    )
    shows, clicks = split_shows_and_clicks(events, close_after=close_after)
    salt_grid = get_or_create_salt_grid(job, [APP_EVENTS], "guid", busy_users)
    pairs = window_join(
        shows, clicks, ["guid"], _EVENT_TIME_COLUMNS, size, grid=salt_grid
    ).select(
        "show_seq",
        "click_seq",
        "guid",
        "window_start",
        "show_ts",
        "click_ts",
        "page_id",
    )
    return job.result(job.archive("ad_pairs", pairs))


def ad_click_interval_join(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    within: timedelta = REACTION_TIME,
    close_after: timedelta | None = None,
    busy_users: tuple[int, ...] = (),
) -> DataFrame:
    """Join each ad click to the same user's impressions at most ``within`` before it.

    Event times only need to be within the timestamp range when ``close_after`` is set.
    """
    job = Job(spark, source, run)
    events = filter_not_null(_read_ad_events(job), "guid", "event_ts")
    if close_after is None:
        events = events.withColumn("event_at", col("event_ts"))
    else:
        events = prepare_window_events(job, events, within + HOUR)
    shows, clicks = split_shows_and_clicks(events, close_after=close_after)
    delay = (col("click_ts") - col("show_ts")).alias("delay_ms")
    salt_grid = get_or_create_salt_grid(job, [APP_EVENTS], "guid", busy_users)
    pairs = interval_join(
        shows, clicks, ["guid"], _EVENT_TIME_COLUMNS, timedelta(0), within, salt_grid
    ).select("show_seq", "click_seq", "guid", "show_ts", delay, "page_id")
    return job.result(job.archive("ad_pairs", pairs))


def ad_window_full_join(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    how: str = "full",
    close_after: timedelta | None = None,
) -> DataFrame:
    """Full-outer-join ad impressions and clicks on user and window.

    ``how`` may also be ``left`` or ``right``, to keep unmatched rows from only the impression
    side or the click side.
    """

    def join(shows: DataFrame, clicks: DataFrame) -> DataFrame:
        return window_join(
            shows, clicks, ["guid"], _EVENT_TIME_COLUMNS, size, how
        ).select("show_seq", "click_seq", "guid", "window_start", "show_ts", "click_ts")

    job = Job(spark, source, run)
    return _maintain_window_join(job, "ad_pairs", ["guid"], join, size, close_after)


def ads_clicked_in_window(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Return the impressions whose user clicked any ad in the same window (semi join)."""

    def join(shows: DataFrame, clicks: DataFrame) -> DataFrame:
        return _shows_to_events(
            window_join(shows, clicks, ["guid"], _EVENT_TIME_COLUMNS, size, "left_semi")
        )

    job = Job(spark, source, run)
    return _maintain_window_join(
        job, "clicked_views", ["guid"], join, size, close_after
    )


def ads_unclicked_in_window(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Return the impressions whose user clicked no ad in the same window (null-aware anti join).

    As with SQL ``NOT IN``, one click with a null user excludes every impression in its window.
    """

    def join(shows: DataFrame, clicks: DataFrame) -> DataFrame:
        return _shows_to_events(
            not_in_window(shows, clicks, "guid", _EVENT_TIME_COLUMNS, size)
        )

    job = Job(spark, source, run)
    return _maintain_window_join(job, "unclicked_views", [], join, size, close_after)


def ad_click_through(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    within: timedelta = REACTION_TIME,
) -> DataFrame:
    """Compute hourly click-through rate per ad, attributing a user's clicks up to ``within`` after an impression."""
    job = Job(spark, source, run)
    events = job.read(APP_EVENTS).withColumn("ad_id", col("properties")["adId"])
    events = prepare_window_events(
        job, filter_not_null(filter_by_event_name(events, SHOW, CLICK), "ad_id"), HOUR
    )
    shows, clicks = split_shows_and_clicks(events, "ad_id")
    flagged_shows = flag_followed_within(
        shows, clicks, ["guid", "ad_id"], _EVENT_TIME_COLUMNS, within, "clicked"
    )
    counts = aggregate(
        flagged_shows,
        ["ad_id", date_trunc("hour", "shown_at").alias("hour_start")],
        {"show_count": count("*"), "clicked_count": count_if("clicked")},
    )
    rates = counts.withColumn("click_rate", col("clicked_count") / col("show_count"))
    return job.report("click_through", rates)


def _read_ad_events(job: Job) -> DataFrame:
    return filter_by_event_name(job.stream(APP_EVENTS), SHOW, CLICK)


def _maintain_window_join(
    job: Job,
    name: str,
    keys: Sequence[str],
    join: Callable[[DataFrame, DataFrame], DataFrame],
    size: timedelta,
    close_after: timedelta | None,
) -> DataFrame:
    """Maintain a window join by recomputing affected windows, since a late click can retract output rows."""
    events = prepare_window_events(job, _read_ad_events(job), size)
    join_input = events.select(
        "seq", "guid", "event_name", "event_ts", "event_at", "page_id"
    )
    table = recompute_windows(
        job,
        name,
        assign_windows(join_input, "event_at", size),
        [*keys, "window_start"],
        compute=lambda df: join(*split_shows_and_clicks(df)),
        time="event_at",
        close_after=close_after,
    )
    return job.result(table)


def _shows_to_events(shows: DataFrame) -> DataFrame:
    renamed = shows.withColumnsRenamed({"show_seq": "seq", "show_ts": "event_ts"})
    return renamed.select("seq", "guid", "page_id", "event_ts", "window_start")
