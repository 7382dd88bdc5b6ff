"""A stateful job in which any lost or repeated line shows, and a drill that crashes it."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, percentile_approx, upper

from rillwork.frames import filter_not_null, sum_by
from rillwork.jobs.feeds import feed
from rillwork.operators import running as fold
from rillwork.operators.running import final, with_running_aggregates
from rillwork.sources.tables import TEXT_LINES
from rillwork.streaming.groups import merge_into
from rillwork.streaming.job import Job, Run
from rillwork.streaming.ordered import foreach_ordered_batch


class PlannedFailure(RuntimeError):
    """The crash that a recovery drill causes on purpose."""


class FailingSink:
    """As a mirror, crashes a job after its output is written but before its progress is saved."""

    def write(self, rows: DataFrame, batch_id: int) -> None:
        raise PlannedFailure(f"Recovery drill: failing on purpose in batch {batch_id}.")


def line_pairs(spark: SparkSession, source: str, run: Run | None = None) -> DataFrame:
    """Count how often each line of the codes feed follows each other, as ``previous:THIS``."""
    job = Job(spark, source, run)
    pairs = job.keyed_table("pairs", ["pair"])
    last_line = job.state_table("last_line")

    def update(lines: DataFrame, batch_id: int) -> None:
        folds = {"previous": fold.last(col("line"))}
        seeds = last_line.before(batch_id)
        linked = with_running_aggregates(
            lines, [], ["seq"], folds, seeds=seeds, include_current=False
        )
        pair = concat(coalesce("previous", lit("")), lit(":"), upper("line"))
        tallies = linked.select(pair.alias("pair"), lit(1).alias("times"))
        job.commit(
            batch_id, {}, {last_line: final(lines, [], ["seq"], folds, seeds=seeds)}
        )
        merge_into(pairs, tallies, sum_by(["pair"], "times"), batch_id)

    lines = _filter_codes_feed(job.stream(TEXT_LINES)).select("seq", "line")
    foreach_ordered_batch(job, "pairs", lines, "seq", update)
    return job.result(pairs)


def exactly_once_line_pairs(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Run ``line_pairs`` through a crash and a restart, to prove exactly-once on your storage.

    The feed is delivered in two halves. The first is committed. The job is crashed in the second at
    the worst moment, with its output written and its progress not yet saved. The restart must
    replay that half without counting it twice, and pair the feed's last line, which comes only
    then, with the remembered one.
    """
    job = Job(spark, source, run)
    if job.run.as_batch or job.checkpoint.exists():
        raise ValueError(
            "A recovery drill needs a streaming run with a new checkpoint folder."
        )
    lines = _filter_codes_feed(job.read(TEXT_LINES))
    middle, last = lines.agg(percentile_approx("seq", 0.5, 100), F.max("seq")).first()
    landing = (job.checkpoint / "landing").path
    drill = replace(job.run, inputs={}, files_per_batch=None)
    interim = replace(drill, every=None, end_of_input=False)

    def deliver(part: Column) -> None:
        lines.where(part).write.parquet(TEXT_LINES.path(landing), mode="append")

    seq = col("seq")
    deliver(seq < middle)
    line_pairs(spark, landing, interim)
    deliver((seq >= middle) & (seq < last))
    try:
        line_pairs(spark, landing, replace(interim, mirrors={"pairs": FailingSink()}))
    except StreamingQueryException as crash:
        if PlannedFailure.__name__ not in str(crash):
            raise
    else:
        raise RuntimeError(
            "The recovery drill proves nothing: its planned crash didn't happen."
        )
    deliver(seq >= last)
    return line_pairs(spark, landing, drill)


def _filter_codes_feed(lines: DataFrame) -> DataFrame:
    return filter_not_null(feed(lines, "codes"), "line")
