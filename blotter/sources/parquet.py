"""Read and write the named Parquet tables in a data folder using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from blotter.concurrency import map_concurrently
from blotter.schema import TABLES, Table, Tables


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's path in a data folder. The eight relational tables use the stored_ prefix."""
    prefix = "stored_" if table in TABLES else ""
    return f"{data_dir}/{prefix}{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_stored(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = TABLES
) -> Tables:
    """Read the given tables of the stored database, or all of them by default."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def write_table(
    df: DataFrame, data_dir: str, table: Table, sort: bool = False
) -> DataFrame:
    """Write a table, optionally sorted by key, and read it back. The table must not already exist."""
    df = table.conform(df)
    (df.sort(*table.key) if sort else df).write.parquet(table_path(data_dir, table))
    return read_table(df.sparkSession, data_dir, table)


def write_tables(spark: SparkSession, tables: Tables, data_dir: str) -> Tables:
    """Write all tables concurrently and read them back. If any write fails, its error is raised."""
    return map_concurrently(
        spark, tables, lambda table: write_table(tables[table], data_dir, table)
    )
