"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "count",
    "row",
    "score",
    "spans",
    "size",
    "label",
    "component_id",
    "start",
    "bucket",
    "shard",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "...",
    "\x00\x00\x00",
    "Ünï çödé 字字 🙂",
    "one two",
    "ONE  two",
]


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu ze bé dö",
) -> str:
    """Generate sentences of random words built from `syllables`."""
    syllable_list = syllables.split()
    return (
        "".join(
            "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
            + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 5, 1])[0]
            for _ in range(num_words)
        ).rstrip(" ,.\n")
        + "."
    )


def assign_doc_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign random, non-contiguous ids to the texts, including negative and large values."""
    ids = random.Random(seed).sample(range(-len(texts), 2 * len(texts)), len(texts))
    return {
        doc_id * 10**10 if doc_id % 7 == 0 else doc_id: text
        for doc_id, text in zip(ids, texts)
    }


def make_docs_df(
    spark: SparkSession, texts: dict[int, str | None], awkward: bool = True
) -> DataFrame:
    """Build a DataFrame of documents. With `awkward`, add duplicate rows, null ids and conflicting column names."""
    rows = list(texts.items())
    if awkward and rows:
        rows += [*rows[:3], (rows[0][0], None), (None, rows[-1][1]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return (
        docs.select(
            *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS), "doc_id", "text"
        )
        if awkward
        else docs
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by `doc_id`, asserting that each document has exactly one row."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
