"""Extract dimension tables and many-to-many bridge tables from a flat table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import as_text
from blotter.operators.constraints import raise_on_violations
from blotter.operators.reshape import stack

CodeColumns = Mapping[str, tuple[str, str]]


def count_descriptions(df: DataFrame, dimensions: CodeColumns) -> DataFrame:
    """Count rows by table_name, non-null code (as a string) and description, for all dimensions in one scan.

    `dimensions` maps each table name to its code column and its description column.
    """
    entries = (
        (name, as_text(code), F.col(description))
        for name, (code, description) in dimensions.items()
    )
    return (
        df.select(stack(["table_name", "code", "description"], entries))
        .filter("code IS NOT NULL")
        .groupBy("table_name", "code", "description")
        .agg(F.count("*").alias("n_rows"))
    )


def extract_dimensions(
    df: DataFrame, dimensions: CodeColumns, on_conflict: Literal["max", "raise"] = "max"
) -> DataFrame:
    """Return one row per table_name and code, with a single description.

    If a code has conflicting descriptions, "max" keeps the greatest non-null one and "raise" raises ConstraintViolation.
    """
    if on_conflict not in ("max", "raise"):
        raise ValueError(f"on_conflict must be max or raise, not {on_conflict}")
    # max() on a string uses a sort-based aggregate. The filter drops nothing, but it stops Spark from
    # optimising away the counts and sorting every row instead of the few distinct ones.
    by_code = (
        count_descriptions(df, dimensions)
        .filter("n_rows > 0")
        .groupBy("table_name", "code")
    )
    if on_conflict == "raise":
        raise_on_violations(
            by_code.count().filter("count > 1"), "codes with several descriptions"
        )
    return by_code.agg(F.max("description").alias("description"))


def build_bridge_table(
    df: DataFrame,
    key: str,
    code_cols: Sequence[str],
    output_cols: Sequence[str],
    distinct: bool = True,
) -> DataFrame:
    """Unpivot `code_cols` into (key, code) pairs named `output_cols`, dropping null keys and codes.

    If `distinct` is true, codes are deduplicated within each input row.
    """
    codes = F.array_distinct(F.array(*code_cols)) if distinct else F.array(*code_cols)
    return df.select(key, F.explode(codes)).toDF(*output_cols).dropna()
