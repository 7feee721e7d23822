"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from blotter.schema import CSV_LINES, EXTRACT, FEED, KEY_REQUESTS, TABLES, Table, Tables
from blotter.sources.parquet import table_path

INPUT_TABLES = (EXTRACT, FEED, CSV_LINES, KEY_REQUESTS, *TABLES)

# Disable automatic broadcast joins and partition coalescing so a few hundred rows exercise large-table query plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_dir(name: str) -> str:
    """Return the path to a sample dataset. The sf* datasets are required; skip the test if any other is missing."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"], name)
    if not name.startswith("sf") and not data_dir.exists():
        pytest.skip(f"there is no {data_dir}")
    return str(data_dir)


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[SparkSession]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield spark
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, with the scans listed last."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def to_arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples containing every column, or from dicts where missing columns become null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(table.columns) for record in records)
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, table: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """A DataFrame with the columns of a table, or of a text such as "id bigint, name string"."""
    if isinstance(table, str):
        table = Table("rows", dict(column.split() for column in table.split(",")))
    return spark.createDataFrame(to_arrow_table(table, rows), table.ddl)


def write_data_dir(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping | tuple]]
) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            table_path(str(data_dir), table),
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(table_path(data_dir, table))
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple("NaN" if value != value else value for value in row) for row in rows]


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison, treating NaN values as equal."""
    return Counter(_to_tuples(rows))


def collect_tables(tables: Tables) -> dict[Table, Counter]:
    return {table: to_multiset(df) for table, df in tables.items()}


def _close(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-12) if both_floats else left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(
            rows.elements(),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    rows_match = len(extra) == len(missing) and all(
        all(map(_close, left, right)) for left, right in zip(extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} extra rows, such as {extra[:2]}; {len(missing)} missing, such as {missing[:2]}"
