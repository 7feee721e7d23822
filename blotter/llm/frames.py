"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Broadcasting this many rows of a few numeric columns takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000

# Keep batches small: each is copied several times on its way to Python, and idle workers retain their peak memory.
BATCH_BYTES = 1 << 22


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def lean_steps(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> Iterator[None]:
    """Temporarily cap Arrow batch size and clean up shuffle files eagerly. Materialize results inside the block."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a materialized table of fixed-width rows if it is small enough, to avoid shuffling the texts."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def unpack_struct(df: DataFrame, struct_col: str, **extra_cols: Column) -> DataFrame:
    """Select the fields of `struct_col` followed by `extra_cols`, which replace fields of the same name.

    Operators pack the caller's columns into one struct to avoid name collisions with intermediate columns.
    """
    field_names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col(struct_col)[name].alias(name) for name in field_names),
        *(col.alias(name) for name, col in extra_cols.items()),
    )
