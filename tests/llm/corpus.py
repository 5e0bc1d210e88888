"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.workspace import small_table

SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu ça ñé".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "naïve 漢字 😀   ſ K",
    "\x00\x7f",
    "a" * 3000,
    "tie tie tie tie tie",
]
# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = "key row rank score spans words size n first offset slot epoch kept label draw part bits origin".split()


def random_text(rng: Random, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    def random_word() -> str:
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else synthetic_word
        )

    return " ".join(random_word() for _ in range(n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns to test name collisions. Ids default to a sequence from 0."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return with_conflicting_columns(
        small_table(spark, rows, "doc_id long, text string")
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )
