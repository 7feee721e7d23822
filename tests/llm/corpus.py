"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row key node size range place content number origin unit stratum copies block position words ids score "
    "language threshold rejected notices shard document count digest"
).split()


def generate_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


LONG_TEXT = generate_text(Random(0), 150_000)

# Covers nulls in every column, blank and very long texts, a duplicate row, and a duplicate ID with different texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n", "en", None),
    (4, LONG_TEXT, "en", "books"),
    (5, "x" * 300_000, "en", "books"),
    (6, "said twice over", "en", "web"),
    (6, "said twice over", "en", "web"),
    (7, "one version", "de", "web"),
    (7, "another version", "de", "web"),
    (None, "nameless é 😀", None, None),
]
