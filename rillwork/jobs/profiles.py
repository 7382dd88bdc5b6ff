"""Jobs that rank, count and sync the user profile stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from rillwork.frames import aggregate, filter_not_null, union_by_name
from rillwork.operators.changelog import top_n_changelog
from rillwork.operators.ranking import RANK, top_n
from rillwork.operators.upserts import latest
from rillwork.sinks.tables import KeyedTable
from rillwork.sources.tables import MEMBERS, USER_UPDATES
from rillwork.streaming.groups import derive_groups, merge_groups
from rillwork.streaming.job import Job, Run
from rillwork.streaming.ordered import foreach_ordered_batch
from rillwork.streaming.two_streams import foreach_batch_pair


def rank_oldest_by_gender(profiles: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by age for each gender.

    Rows aren't deduplicated by user, and ties are broken by earliest ``seq``.
    """
    return top_n(profiles, ["gender"], [desc("age"), "seq"], n)


def oldest_users_per_gender(
    spark: SparkSession, source: str, run: Run | None = None, *, n: int = 3
) -> DataFrame:
    """Incrementally maintain the ``n`` oldest users per gender."""
    job = Job(spark, source, run)
    return job.result(
        _maintain_ranking(job, filter_not_null(job.stream(USER_UPDATES), "age"), n)
    )


def oldest_users_changelog(
    spark: SparkSession, source: str, run: Run | None = None, *, n: int = 3
) -> DataFrame:
    """Emit a changelog of inserts and updates so that consumers can replicate the ranking."""
    job = Job(spark, source, run)
    changelog = job.append_table("changelog")
    ranking_state = job.state_table("ranking", ["gender"])

    def emit_changes(batch_df: DataFrame, batch_id: int) -> None:
        prior_top_n = ranking_state.before(batch_id, among=batch_df.select("gender"))
        candidates = union_by_name(prior_top_n, batch_df)
        profile_exprs = ["holder.seq AS holder_seq", "holder.guid", "holder.age"]
        changes = top_n_changelog(candidates, ["gender"], "seq", "age", n)
        changes = changes.selectExpr(
            "cause AS cause_seq", RANK, "kind", "gender", *profile_exprs
        )
        if prior_top_n is not None:
            changes = changes.join(
                prior_top_n.selectExpr("seq AS cause_seq"), "cause_seq", "left_anti"
            )
        job.commit(
            batch_id,
            {changelog: changes},
            {ranking_state: rank_oldest_by_gender(candidates, n).drop(RANK)},
        )

    profiles = filter_not_null(job.stream(USER_UPDATES), "age").select(
        "gender", "seq", "guid", "age"
    )
    foreach_ordered_batch(job, "changelog", profiles, "seq", emit_changes)
    return job.result(changelog)


def oldest_users_odd_age_max(
    spark: SparkSession, source: str, run: Run | None = None, *, n: int = 3
) -> DataFrame:
    """Publish the ranked users with an odd age to an upsert log, then aggregate it by gender.

    When a user with an even age takes over a rank, a tombstone deletes that rank's previous row.
    """
    job = Job(spark, source, run)
    ranking = _maintain_ranking(
        job, filter_not_null(job.stream(USER_UPDATES), "gender", "age"), n
    )

    def filter_odd_ages(ranked_users: DataFrame) -> DataFrame:
        ranked_users.createOrReplaceTempView("oldest_users")
        spark.sql(
            "CREATE OR REPLACE TEMPORARY VIEW oldest_users_of_odd_age AS "
            "SELECT * FROM oldest_users WHERE age % 2 = 1"
        )
        return spark.table("oldest_users_of_odd_age")

    keys = ["gender", RANK]
    schema = (
        f"gender string, {RANK} bigint, seq bigint, guid bigint, name string, age int"
    )
    upsert_log = job.upsert_log("odd_age_log", keys, schema, "csv")
    derive_groups(
        job, "odd_age_ranks", ranking, ["gender"], filter_odd_ages, keys
    ).follow(upsert_log.write)
    aggregations = {"max_age": F.max("age"), "kept_count": count("*")}
    return aggregate(job.result(upsert_log), ["gender"], aggregations)


def gender_counts_upsert_log(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Publish the running row count per gender to a CSV upsert log, and read it back."""
    job = Job(spark, source, run)
    profiles = filter_not_null(job.stream(USER_UPDATES), "gender")
    counts = aggregate(profiles, ["gender"], {"cnt": count("*")})
    upsert_log = job.upsert_log(
        "gender_counts", ["gender"], "gender string, cnt bigint", "csv"
    )
    job.each_batch("gender_counts", counts, upsert_log.write, "update")
    return job.result(upsert_log)


def user_name_join_sync(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Join each user's latest gender to their member name, and sync to a table and an upsert log.

    Either side may arrive first. A user written without a name is updated when the name arrives.
    """
    job = Job(spark, source, run)
    users_table = job.keyed_table("users", ["guid"])
    schema = "guid bigint, gender string, name string"
    users_table.follow(job.upsert_log("users_log", ["guid"], schema, "csv").write)
    gender_state = job.state_table("genders", ["guid"])
    name_state = job.state_table("names", ["guid"])

    def upsert_users(
        new_genders: DataFrame, new_names: DataFrame, batch_id: int
    ) -> None:
        affected_keys = union_by_name(new_genders, new_names).select("guid")
        known_genders = union_by_name(
            gender_state.before(batch_id, among=affected_keys), new_genders
        )
        latest_genders = latest(known_genders, ["guid"], ["seq"])
        prior_names = name_state.before(batch_id, among=affected_keys)
        if prior_names is not None:
            prior_names = prior_names.join(new_names, "guid", "left_anti")
        joined = latest_genders.join(
            union_by_name(prior_names, new_names), "guid", "left"
        ).drop("seq")
        job.commit(
            batch_id,
            {users_table: joined},
            {gender_state: latest_genders, name_state: new_names},
        )

    updates = filter_not_null(job.stream(USER_UPDATES), "guid").select(
        "guid", "seq", "gender"
    )
    foreach_batch_pair(
        job, "users", updates, job.stream(MEMBERS).select("guid", "name"), upsert_users
    )
    return job.result(users_table)


def _maintain_ranking(job: Job, profiles: DataFrame, n: int) -> KeyedTable:
    profile_columns = ["seq", "guid", "name", "age"]
    return merge_groups(
        job,
        "oldest_users",
        profiles.select("gender", *profile_columns),
        ["gender"],
        merge=lambda df: rank_oldest_by_gender(df, n).select(
            "gender", RANK, *profile_columns
        ),
    )
