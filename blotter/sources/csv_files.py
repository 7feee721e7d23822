"""Read and write well-formed CSV files with the publisher's header names, preserving all text as is."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.logic import any_of
from blotter.operators.reshape import union_all
from blotter.schema import EXTRACT, COLUMN_TO_HEADER
from blotter.sources.csv_layout import CsvFiles, layout

# Multi-line reads can't split a file, so keep each file small enough for one task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def has_line_break() -> Column:
    """Return whether any string column of an extract row contains a line break."""
    return F.concat_ws(
        "", *(name for name, dtype in EXTRACT.columns.items() if dtype == "string")
    ).rlike("[\r\n]")


def needs_strict_reading() -> Column:
    """Return whether a row needs `read_by_header`: the line-based reader rejects line breaks, NaN and infinity."""
    return any_of(
        [has_line_break(), F.abs("lat") >= math.inf, F.abs("lon") >= math.inf]
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV to a new folder using the publisher's header names. Nulls and empty strings are written identically."""
    renamed_df = df.toDF(*(COLUMN_TO_HEADER.get(name, name) for name in df.columns))
    renamed_df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(folder)


def read_by_header(
    spark: SparkSession, folder: str, multi_line: bool = False
) -> DataFrame:
    """Read the extract columns and file_path from all files under `folder`, resolving columns by each file's header.

    Extra columns are ignored. Large files are split across tasks, unless `multi_line` allows line breaks inside
    quotes. A malformed record fails the job. Raises HeaderError if a required column is missing or duplicated.
    """
    paths_by_header = CsvFiles.under(spark, folder).all_usable().by_header
    if not paths_by_header:
        return EXTRACT.empty(spark).withColumn("file_path", F.lit(""))
    return union_all(
        spark.read.options(**_CSV_OPTIONS, multiLine=multi_line, mode="FAILFAST")
        .csv(paths, layout(header).ddl)
        .select(*EXTRACT.columns, "_metadata.file_path")
        for header, paths in paths_by_header.items()
    )
