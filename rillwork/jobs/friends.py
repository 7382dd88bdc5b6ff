"""Jobs that process friend lists: JSON Lines records, each a user with an array of friends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, struct, when

from rillwork.frames import aggregate, filter_not_null
from rillwork.functions import json
from rillwork.operators import running as fold
from rillwork.operators.rows import unnest
from rillwork.session import materialize
from rillwork.sources.tables import FRIEND_LINES
from rillwork.streaming.job import Job, Run
from rillwork.streaming.ordered import maintain_running_aggregates

# friend_count is null for invalid lines (not a JSON object, or no friends array).
USER_FIELDS = {
    "uid": json.integer("uid"),
    "name": json.text("name"),
    "gender": json.text("gender"),
    "friends": json.array_elements("friends"),
    "friend_count": json.length("friends"),
}


def friend_pairs(
    spark: SparkSession, source: str, run: Run | None = None, *, max_friends: int = 3
) -> DataFrame:
    """Explode friend lists with at most ``max_friends`` entries into one row per friendship."""
    job = Job(spark, source, run)
    users = json.decode(job.read(FRIEND_LINES), "line", USER_FIELDS)
    eligible_users = users.where(col("friend_count") <= max_friends)
    friend_id = expr(json.integer("fid", within="friend")).alias("fid")
    friend_name = expr(json.text("name", within="friend")).alias("fname")
    exploded = unnest(eligible_users, "friends", "friend_no", "friend")
    pairs = exploded.select(
        "seq", "friend_no", "uid", "name", "gender", friend_id, friend_name
    )
    return job.report("friendships", pairs)


def first_two_friends(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Extract each user's first two friends into columns, using null for missing values."""
    job = Job(spark, source, run)
    json_paths = {"name": "name", "addr": "info.addr", "gender": "info.gender"}
    friend_fields = {
        f"{column}{index + 1}": json.text(f"friends[{index}].{path}")
        for index in range(2)
        for column, path in json_paths.items()
    }
    fields = {**USER_FIELDS, **friend_fields, "is_object": json.is_valid_document()}
    users = json.decode(job.read(FRIEND_LINES), "line", fields).where("is_object")
    return job.report(
        "first_friends", users.select("seq", "uid", "friend_count", *friend_fields)
    )


def friend_stats_by_gender(
    spark: SparkSession, source: str, run: Run | None = None, *, small_circle: int = 3
) -> DataFrame:
    """Report friend totals per gender, and the users with the most and the fewest friends.

    Invalid lines are written to ``rejected_lines``.
    """
    job = Job(spark, source, run)
    friend_count = col("friend_count")
    decoded = json.decode(job.read(FRIEND_LINES), "line", USER_FIELDS)
    rejected_line = when(friend_count.isNull(), col("line")).alias("line")
    users = materialize(
        decoded.select("seq", "uid", "gender", friend_count, rejected_line)
    )
    job.export(
        "rejected_lines", users.where(friend_count.isNull()).select("seq", "line")
    )
    aggregations = {
        "total_friends": F.sum(friend_count),
        "small_circle_friends": F.sum(
            when(friend_count <= small_circle, friend_count).otherwise(0)
        ),
        "max_friends": F.max(friend_count),
        "min_friends": F.min(friend_count),
        "first_max_uid": F.max(_friend_count_sort_key(bitwise_not("seq")))["uid"],
        "last_max_uid": F.max(_friend_count_sort_key(col("seq")))["uid"],
        "first_min_uid": F.min(_friend_count_sort_key(col("seq")))["uid"],
    }
    return job.report(
        "stats",
        aggregate(users.where(friend_count.isNotNull()), ["gender"], aggregations),
    )


def friend_running_stats(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Emit per-gender running stats for each user: friend total, min, max, and first and top users."""
    job = Job(spark, source, run)
    users = filter_not_null(
        json.decode(job.stream(FRIEND_LINES), "line", USER_FIELDS), "friend_count"
    )
    friend_count = col("friend_count")
    count_aggregations = {
        "running_total": fold.total(friend_count),
        "running_max": fold.max_fold(friend_count),
        "running_min": fold.min_fold(friend_count),
    }
    uid_aggregations = {
        "first_uid": fold.min_fold(struct("seq", "uid")),
        "first_max_uid": fold.max_fold(_friend_count_sort_key(bitwise_not("seq"))),
        "last_max_uid": fold.max_fold(_friend_count_sort_key(col("seq"))),
    }
    stats = maintain_running_aggregates(
        job,
        "running_stats",
        users.select("seq", "uid", "gender", "friend_count"),
        ["gender"],
        ["seq"],
        {**count_aggregations, **uid_aggregations},
        report=lambda df: df.withColumns(
            {name: col(name)["uid"] for name in uid_aggregations}
        ),
    )
    return job.result(stats)


def _friend_count_sort_key(tiebreaker: Column) -> Column:
    return struct("friend_count", tiebreaker.alias("tie_break"), "uid")
