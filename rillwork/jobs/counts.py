"""Stream-stream joins of event counts and profile updates, keyed by user."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.frames import filter_not_null
from rillwork.operators.custom import GroupProcessor, apply_to_groups
from rillwork.operators.windows import WINDOW_BOUND_COLUMNS, assign_windows
from rillwork.plans.salting import pair_join, stream_join
from rillwork.sources.tables import EVENT_COUNTS, USER_UPDATES
from rillwork.streaming.job import Job, Run
from rillwork.streaming.two_streams import (
    JoinSide,
    get_or_create_salt_grid,
    left_join_changes,
    split_tagged_union,
    tagged_union,
    when_caught_up,
)
from rillwork.streaming.windows import recompute_windows


def counts_updates_join(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    busy_users: tuple[int, ...] = (),
) -> DataFrame:
    """Inner-join counts and updates on user, regardless of arrival time.

    The join is unbounded, so Spark retains both streams in state indefinitely. Skewed user keys
    detected in the first input are salted; pass any other hot keys as ``busy_users`` in the first run.
    """
    job = Job(spark, source, run)
    counts = filter_not_null(_read_event_counts(job, "event_name", "cnt"), "guid")
    updates = filter_not_null(_read_user_updates(job, "gender", "city"), "guid")
    salt_grid = get_or_create_salt_grid(
        job, [EVENT_COUNTS, USER_UPDATES], "guid", busy_users
    )
    joined = stream_join(counts, updates, ["guid"], salt_grid).select(
        "count_seq", "update_seq", "guid", "event_name", "cnt", "gender", "city"
    )
    pairs = job.append_table("pairs")
    job.each_batch("pairs", joined, pairs.write)
    return job.result(pairs)


def counts_left_join_changelog(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    max_wait: timedelta | None = None,
) -> DataFrame:
    """Left-join the streams as a changelog: an unmatched count is emitted, then retracted if a match arrives.

    The streams are merged by arrival time. ``max_wait`` limits how long a count is buffered while
    the update stream catches up.
    """
    job = Job(spark, source, run)
    changelog = job.append_table("changelog")
    counts_state = job.state_log("counts", ["guid"])
    time_columns = ("counted_at", "updated_at")

    def join_batch(new_counts: DataFrame, updates: JoinSide, batch_id: int) -> None:
        counts = JoinSide(
            new_counts, counts_state.before(batch_id, among=updates.new.select("guid"))
        )
        changes = left_join_changes(counts, updates, ["guid"], time_columns).select(
            "count_seq",
            "update_seq",
            "kind",
            "emitted_at",
            "guid",
            "event_name",
            "city",
        )
        job.commit(batch_id, {changelog: changes}, {counts_state: new_counts})

    counts = _read_event_counts(job, "arrived_at AS counted_at", "event_name")
    updates = _read_user_updates(job, "arrived_at AS updated_at", "city")
    when_caught_up(
        job,
        "changelog",
        counts,
        updates,
        ["guid"],
        time_columns,
        join_batch,
        max_wait=max_wait,
    )
    return job.result(changelog)


def arrival_window_cogroup(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    size: timedelta = timedelta(seconds=20),
    logic: GroupProcessor | None = None,
    close_after: timedelta | None = None,
) -> DataFrame:
    """Left-join counts and updates on user and arrival-time window.

    Matched rows are also written to the ``pairs`` output. ``logic`` replaces the join with a custom
    cogroup processor, which receives the user and window bounds, a table of counts and a table of updates.
    """
    job = Job(spark, source, run)
    group_keys = ["guid", *WINDOW_BOUND_COLUMNS]
    counts = _read_event_counts(job, "arrived_at", "event_name", "cnt")
    updates = filter_not_null(
        _read_user_updates(job, "arrived_at", "age", "city"), "guid"
    )
    windowed_streams = [
        assign_windows(stream, "arrived_at", size) for stream in (counts, updates)
    ]

    def cogroup(df: DataFrame) -> DataFrame:
        left, right = split_tagged_union(df)
        if logic is not None:
            return apply_to_groups(logic, group_keys, left, right)
        return pair_join(left, right.drop("arrived_at"), group_keys, "left").select(
            "count_seq",
            "update_seq",
            "window_start",
            "guid",
            "event_name",
            "age",
            "city",
        )

    unioned = tagged_union(*windowed_streams, [*group_keys, "arrived_at"])
    keys = ["guid", "window_start"]
    cogrouped = recompute_windows(
        job, "groups", unioned, keys, cogroup, "arrived_at", close_after
    )
    if logic is None:
        pairs = job.keyed_table("pairs", ["count_seq", "update_seq"])
        cogrouped.follow(
            lambda batch, batch_id: pairs.write(
                filter_not_null(batch, "update_seq"), batch_id
            )
        )
    return job.result(cogrouped)


def _read_event_counts(job: Job, *columns: str) -> DataFrame:
    return job.stream(EVENT_COUNTS).selectExpr("guid", "seq AS count_seq", *columns)


def _read_user_updates(job: Job, *columns: str) -> DataFrame:
    return job.stream(USER_UPDATES).selectExpr("guid", "seq AS update_seq", *columns)
