"""Unpivot columns or union tables into one long table that can be processed in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stack(output_cols: Sequence[str], entries: Iterable[Sequence[object]]) -> Column:
    """Return a generator column that emits one row of `output_cols` per entry. Entries contain columns or literals."""
    entries = list(entries)
    return F.stack(
        F.lit(len(entries)), *(F.lit(item) for entry in entries for item in entry)
    ).alias(*output_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column position."""
    return reduce(lambda left, right: left.union(right), dfs)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike createDataFrame, this starts no Python workers."""
    return spark.range(0, 1, numPartitions=1).select(stack(columns, rows))


def pad_missing_groups(
    counts: DataFrame, placeholder_rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Append zero-count placeholder rows so that groups with no data still appear in the output."""
    return counts.union(
        create_literal_df(counts.sparkSession, counts.columns, placeholder_rows)
    )
