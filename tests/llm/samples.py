"""Helpers for building small document DataFrames. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names of intermediate and output columns, plus one that Spark would parse as a struct field.
CONFLICTING_COLUMNS = (
    "row_key digest keep_id place label score words node kept count hash a.b".split()
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` rows, plus ``CONFLICTING_COLUMNS``."""
    docs_df = make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_kept_rows(filtered_df: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` from a filter's output, asserting that its columns are unchanged."""
    rows = filtered_df.collect()
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return [tuple(row[:2]) for row in rows]


def generate_words(
    seed: int, count: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def prose(seed: int, count: int, letters: str = "abcdefghijklmnop") -> str:
    """Return the output of ``generate_words`` joined with spaces."""
    return " ".join(generate_words(seed, count, letters))


def plain_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "?! ..."),
    (9005, "İstanbul ΣΑΣ K 日本語 \U0001f600 a b \x00"),
    (9006, "x" * 30_000),
    (9007, prose(9007, 120_000)),
    (9008, "One row twice"),
    (9008, "One row twice"),
    (9009, "one id"),
    (9009, "two texts"),
    (None, "no id at all"),
    (None, None),
]
