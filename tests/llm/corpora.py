"""Small synthetic corpora for tests. Some texts are deliberately malformed."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti vu we".split(),
    "bb": "sch ei au ü ber keit pf ung ö tz".split(),
    "cc": "да не по ко ли ст ов ра жи му".split(),
}

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ONE",
    "o n e",
    "É é \u00a0 \u2003 \u0085 ß İ",
    "😀😀 e\u0301 \ufeff\ufffd \x00 \x1f",
    "12345 !!! ...",
    "没有空格的一句话。" * 40,
    "a<|endoftext|>b  <|endoftext|> it's  \n\n  we'll",
    "x" * 5000,
]


def generate_prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_prose(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return create_text_df(spark, enumerate(texts))


def create_text_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def generate_mixed_texts(seed: int = 0) -> list[str | None]:
    """Generate texts with exact and near duplicates, boilerplate, repetition and edge cases."""
    rng = random.Random(seed)
    boilerplate = [generate_prose(rng, size) for size in (3, 12, 12, 60)] + [
        "Under the MIT license, CC BY."
    ]
    texts = [
        "\n".join(
            [
                generate_prose(rng, rng.randint(5, 200)),
                *rng.choices(boilerplate, k=n % 3),
            ]
        )
        for n in range(40)
    ]
    texts += [apply_random_edits(rng, text, n % 4) for n, text in enumerate(texts[:20])]
    texts += [text.upper() for text in texts[:4]] + [
        f" {text}\t" for text in texts[2:6]
    ]
    texts += [f"{text}\n{text}" for text in texts[:3]] + [
        generate_prose(rng, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    return rng.sample(texts, len(texts))


def write_tables(
    folder: Path, rows: Iterable[dict], labels: Iterable[dict] = ()
) -> str:
    """Write documents and labels as Parquet files. Missing fields are written as null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records, schema in (
        ("documents", rows, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ):
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), folder / f"{name}.parquet"
        )
    return str(folder)
