"""Restore downloaded CSV files from an archive table with one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.joins import lookup, materialize_if_overestimated
from blotter.schema import CSV_LINES, Table
from blotter.sources.csv_layout import HEADER
from blotter.sources.parquet import read_table
from blotter.sources.scratch import resolve_output_folder

LINES_PER_PART = 1_000_000


def restore_files(lines: DataFrame, output_dir: str, header: str | None = None) -> None:
    """Append the lines to `output_dir` under file_name=<name>, splitting large files into ordered parts.

    Every part starts with its file's first line, or with `header` if the archive's schema is known.
    """
    line_id = F.col("line_id")
    first_id = F.col("first_id")
    n_parts = F.col("n_parts")
    file_metadata = materialize_if_overestimated(
        lines.groupBy("file_name").agg(
            (F.lit(header) if header else F.min_by("line", line_id)).alias("header"),
            F.min(line_id).alias("first_id"),
            (F.max(line_id).cast("double") - F.min(line_id) + 1).alias("span"),
            F.ceil(F.count("*") / LINES_PER_PART).alias("n_parts"),
        )
    )
    part_index = F.least(
        F.floor((line_id.cast("double") - first_id) / F.col("span") * n_parts),
        n_parts - 1,
    )
    data_lines = lookup(lines, file_metadata, "file_name").filter(
        (line_id != first_id) | (F.col("line") != F.col("header"))
    )
    header_lines = file_metadata.select(
        "file_name", F.explode(F.sequence(F.lit(0), n_parts - 1)), F.lit(None), "header"
    )
    partitioned_lines = (
        data_lines.select("file_name", part_index.alias("part"), line_id, "line")
        .union(header_lines)
        .repartition("file_name", "part")
    )
    sorted_lines = partitioned_lines.sortWithinPartitions(
        "file_name", "part", line_id
    ).drop("line_id")
    sorted_lines.write.mode("append").partitionBy("file_name", "part").text(output_dir)


def restore_download(
    spark: SparkSession, data_dir: str, archive: Table = CSV_LINES
) -> str:
    """Restore an archived download from `data_dir` as files in a new folder and return the folder's path."""
    output_dir = resolve_output_folder(spark)
    restore_files(
        read_table(spark, data_dir, archive),
        output_dir,
        HEADER if archive is CSV_LINES else None,
    )
    return output_dir


def get_source_file_name(uri: Column) -> Column:
    """Extract the file name from a URI. For a restored part, return the name of the original file."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    partition_value = F.regexp_extract(uri, r"/file_name=([^/]+)/part=\d+/[^/]+$", 1)
    return (
        F.when(partition_value == "", percent_decode(F.substring_index(uri, "/", -1)))
        .when(partition_value == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(percent_decode(percent_decode(partition_value)))
    )
