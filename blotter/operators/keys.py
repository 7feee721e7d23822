"""Surrogate keys for the distinct values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import prefilter_by_keys
from blotter.operators.ordering import with_row_number, with_exclusive_running_total


def assign_rank_keys(rows: DataFrame, value: str, key: str) -> DataFrame:
    """Return one row per distinct non-null value, keyed by its rank among all rows with nulls first.

    This equals rank() over the whole table, including gaps. Ranks shift when rows are added, so
    they only suit an initial load; use `stable_keys` for incremental loads.
    """
    ranked_df = with_exclusive_running_total(
        rows.groupBy(value).count(), [value], "count", "_earlier"
    )
    return ranked_df.filter(F.isnotnull(value)).select(
        (F.col("_earlier") + 1).alias(key), value
    )


def stable_keys(
    rows: DataFrame, known: DataFrame, value: str, key: str, highest: int | None = None
) -> DataFrame:
    """Return each distinct non-null value in `rows` with its surrogate key and an `is_new` flag.

    A value in `known` keeps its existing key, or the smallest if it has several. New values are numbered
    in ascending order after `highest`, which defaults to the maximum key in `known`.
    """
    is_key_null = F.isnull(key)
    values_df = (
        rows.select(value)
        .unionByName(
            prefilter_by_keys(known.select(value, key), rows, [value]),
            allowMissingColumns=True,
        )
        .groupBy(value)
        .agg(
            F.min(key).alias(key),
            F.bool_or(is_key_null & F.isnotnull(value)).alias("_wanted"),
        )
        .filter("_wanted")
    )
    if highest is None:
        (highest,) = known.agg(F.max(key)).first()
    # New values have a null key, so they sort first and their row numbers start at 1.
    numbered_df = with_row_number(values_df, [key, value], "_position")
    new_key = F.col("_position") + (highest or 0)
    return numbered_df.select(
        value, F.coalesce(key, new_key).alias(key), is_key_null.alias("is_new")
    )
