"""Word count jobs. Text is tokenized on ASCII whitespace only, so tokens keep their punctuation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, explode, lit, upper, when

from rillwork.frames import aggregate, filter_not_null
from rillwork.functions.text import tokens
from rillwork.jobs.feeds import feed
from rillwork.operators import running as fold
from rillwork.operators.rows import unnest
from rillwork.sinks.console import ConsoleSink
from rillwork.sinks.files import export_text
from rillwork.sources.tables import DOCUMENTS, TEXT_LINES
from rillwork.streaming.groups import maintain_aggregate
from rillwork.streaming.job import Job, Run
from rillwork.streaming.ordered import maintain_running_aggregates


def count_words(lines: DataFrame, text_col: Column | str) -> DataFrame:
    """Return each distinct ``word`` and its count ``cnt`` for a batch or streaming DataFrame."""
    words = lines.select(explode(tokens(text_col)).alias("word"))
    return aggregate(words, ["word"], {"cnt": count("*")})


def count_words_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Count the words in a UTF-8 text file or a directory of such files."""
    return count_words(spark.read.text(path), "value")


def word_count_files(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Export the documents as text files to the ``texts`` directory and count their words."""
    job = Job(spark, source, run)
    export_dir = job.output / "texts"
    text = col("text")
    # A BOM at the start of a file is stripped on read, so prepend a newline to preserve it.
    bom_safe_text = when(
        text.startswith("\N{BYTE ORDER MARK}"), concat(lit("\n"), text)
    )
    export_text(
        filter_not_null(job.read(DOCUMENTS), "text").select(
            bom_safe_text.otherwise(text)
        ),
        export_dir,
    )
    return job.report("word_counts", count_words_in_files(spark, export_dir.path))


def word_count_stream(
    spark: SparkSession,
    source: str,
    run: Run | None = None,
    *,
    preview: str | None = None
) -> DataFrame:
    """Maintain case-insensitive word counts for the chat feed, in streaming or batch mode.

    If ``preview`` is set, a sample of each batch's updated counts is printed under that label.
    """
    job = Job(spark, source, run)
    counts = count_words(feed(job.stream(TEXT_LINES), "chat"), upper("line"))
    table = maintain_aggregate(job, "word_counts", counts, ["word"])
    if preview is not None:
        table.follow(ConsoleSink(preview).write)
    return job.result(table)


def word_occurrence_numbers(
    spark: SparkSession, source: str, run: Run | None = None
) -> DataFrame:
    """Emit each word in the chat feed with its running occurrence count."""
    job = Job(spark, source, run)
    lines = feed(job.stream(TEXT_LINES), "chat")
    words = unnest(lines, tokens("line"), "token_no", "word").select(
        "seq", "token_no", "word"
    )
    occurrences = maintain_running_aggregates(
        job,
        "occurrences",
        words,
        ["word"],
        ["seq", "token_no"],
        {"occurrence": fold.count()},
    )
    return job.result(occurrences)
