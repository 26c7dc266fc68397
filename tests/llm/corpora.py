"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row ROW_ key size copies kept part chunk words a.b spans at".split()
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def table(spark, rows, **columns: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in columns.items()}
    )
    records = [dict(zip(columns, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema))
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def make_documents_df(spark, rows) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1), 50
        )
    return edited


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return edge-case document rows.

    Covers null, empty and very long text, unusual whitespace, duplicate rows,
    and null and duplicate IDs.
    """
    rng = random.Random(7)
    long_text = " ".join(generate_words(rng, 30_000))
    duplicate_text = " ".join(generate_words(rng, 60))
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "Één twee",
        "één\x0btwee",
        "a\u00a0b c\x1cd\x00 😀",
    ]
    texts += [long_text, long_text + " end", "x" * 100_000, "la " * 500]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-5, "same id"),
        (None, duplicate_text),
        (None, "no id"),
    ]
