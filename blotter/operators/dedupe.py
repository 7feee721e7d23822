"""Deduplicate batch and streaming DataFrames by key."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the highest `order_col` per key, breaking ties by the greatest values in column order.

    The result does not depend on row order. Each task partially aggregates before the shuffle, so
    skewed keys are safe. Null is treated as a regular key value. If `count_as` is set, a column
    with that name is added containing each key's input row count.
    """
    value_cols = sorted(
        (name for name in df.columns if name not in keys),
        key=lambda name: name != order_col,
    )
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*value_cols)).alias("_row"), F.count("*").alias("_n")
    )
    count_cols = [F.col("_n").alias(count_as)] if count_as else []
    return deduplicated_df.select(*keys, "_row.*", *count_cols)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first occurrence of each key in a stream. `keys` must be non-null.

    A streaming dropDuplicates shuffles all duplicates of a key to one task, so each Arrow batch is
    deduplicated first. Only the key columns are sent to Python for that step.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(key: pa.Array) -> pa.Array:
        return pa.array(~pa.RecordBatch.from_struct_array(key).to_pandas().duplicated())

    return stream.where(
        is_first_occurrence.asNondeterministic()(F.struct(*keys))
    ).dropDuplicates(list(keys))
