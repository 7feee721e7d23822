"""Denormalize the warehouse tables for reporting and for export to downstream systems."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import concat_key
from blotter.functions.times import format_time_of_day, format_date
from blotter.jobs import job
from blotter.operators.joins import lookup, with_sort_merge_hint
from blotter.operators.reshape import union_all
from blotter.plans.normalize import NAMED_REPORT_COLUMNS, FLAT_TO_REPORT_COLUMNS
from blotter.schema import (
    CODE_COLUMNS,
    CODE_TABLES,
    CRIME,
    CRIME_COLUMNS,
    EXTRACT,
    LINK,
    LOCATION,
    REPORT,
    Table,
    Tables,
)
from blotter.sources.csv_files import needs_strict_reading, read_by_header, write_csv
from blotter.sources.parquet import read_stored
from blotter.sources.scratch import materialize, resolve_output_folder, scratch_scope

logger = logging.getLogger(__name__)


def with_label(
    rows: DataFrame, column: str, parent: Table, parent_rows: DataFrame
) -> DataFrame:
    """Add the parent's description or name by looking up the foreign key `column`; null if unmatched."""
    return lookup(
        rows, parent_rows.select(F.col(parent.id).alias(column), parent.label), column
    )


def union_labelled_keys(tables: Tables, selected_tables: Iterable[Table]) -> DataFrame:
    """Union the selected tables into table_name, row_key (as a string) and label."""
    return union_all(
        tables[table].select(
            F.lit(table.name),
            concat_key(table.key),
            table.label or F.lit(None).cast("string"),
        )
        for table in selected_tables
    ).toDF("table_name", "row_key", "label")


def union_code_tables(tables: Tables) -> DataFrame:
    """Union the five code tables into table_name, code (as a string) and description."""
    return union_labelled_keys(tables, CODE_TABLES).toDF(
        "table_name", "code", "description"
    )


def get_reports_with_address(tables: Tables) -> DataFrame:
    """Return the reports with the location id replaced by its address."""
    return with_label(
        tables[REPORT], "location_id_fk", LOCATION, tables[LOCATION]
    ).select(*NAMED_REPORT_COLUMNS)


def with_crimes(reports: DataFrame, links: DataFrame, element: Column) -> DataFrame:
    """Add `crimes`, a sorted array with one `element` per link. A report has at most one link per crime."""
    by_report = links.groupBy(F.col("report_id_fk").alias(REPORT.id))
    crime_arrays = by_report.agg(F.sort_array(F.collect_list(element)).alias("crimes"))
    return reports.join(with_sort_merge_hint(crime_arrays), REPORT.id, "left")


def with_crime_ids(
    reports: DataFrame, links: DataFrame, distinct: bool = False
) -> DataFrame:
    """Add crime_ids, the comma-separated linked codes in ascending order. `distinct` deduplicates them."""
    codes = F.array_distinct("crimes") if distinct else F.col("crimes")
    reports_with_crimes = with_crimes(reports, links, F.col("crime_id_fk"))
    return reports_with_crimes.withColumn(
        "crime_ids", F.concat_ws(",", codes.cast("array<string>"))
    ).drop("crimes")


def get_reports_with_crime_ids(tables: Tables, distinct: bool = False) -> DataFrame:
    """Return each report with its address and crime_ids."""
    return with_crime_ids(get_reports_with_address(tables), tables[LINK], distinct)


def get_labelled_reports(tables: Tables) -> DataFrame:
    """Return the reports enriched with names and descriptions from the five dimensions they reference."""
    reports = tables[REPORT]
    for column, parent in REPORT.references.items():
        reports = with_label(reports, column, parent, tables[parent])
    return reports


def _pivot_crime_codes(links: DataFrame) -> DataFrame:
    """Pivot each linked report's lowest crime codes into CRIME_COLUMNS, one code per column."""
    rank = F.col("place")
    columns = (
        F.max(F.when(rank == i, links.crime_id_fk)).alias(name)
        for i, name in enumerate(CRIME_COLUMNS, 1)
    )
    return (
        links.withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("report_id_fk").orderBy("crime_id_fk")
            ),
        )
        .filter(rank <= len(CRIME_COLUMNS))
        .groupBy(F.col("report_id_fk").alias(REPORT.id))
        .agg(*columns)
    )


def build_flat_rows(tables: Tables) -> DataFrame:
    """Build one row per report in the source schema, which only fits the report's four lowest crime codes."""
    column_mapping = {
        report_col: flat_col for flat_col, report_col in FLAT_TO_REPORT_COLUMNS.items()
    }
    column_mapping |= {
        table.label: CODE_COLUMNS[table.name][1] for table in CODE_TABLES
    }
    derived_columns = {
        "date_rptd": format_date(F.col("date_reported")),
        "date_occ": format_date(F.col("date_occured")),
        "time_occ": format_time_of_day(F.col("date_occured")),
        "crm_cd": F.col("crm_cd_1"),
        "location": F.col(LOCATION.label),
    }
    return (
        get_labelled_reports(tables)
        .join(with_sort_merge_hint(_pivot_crime_codes(tables[LINK])), REPORT.id, "left")
        .withColumns(derived_columns)
        .transform(with_label, "crm_cd", CRIME, tables[CRIME])
        .withColumnsRenamed(column_mapping)
        .select(*EXTRACT.columns)
    )


def export_csv(tables: Tables, folder: str) -> int:
    """Write the flat rows as CSV. Return the number of rows that require a strict load, warning if there are any."""
    with scratch_scope(tables[REPORT].sparkSession):
        rows = materialize(build_flat_rows(tables))
        write_csv(rows, folder)
        n_strict_only = rows.filter(needs_strict_reading()).count()
    if n_strict_only:
        logger.warning(
            "%d records hold line breaks, NaN or infinity; load %s with --strict",
            n_strict_only,
            folder,
        )
    return n_strict_only


def build_readable_reports(tables: Tables) -> DataFrame:
    """Build one row per report, with descriptions in place of codes and crimes ordered by id."""
    links = with_label(tables[LINK], "crime_id_fk", CRIME, tables[CRIME])
    return with_crimes(
        get_labelled_reports(tables), links, F.struct("crime_id_fk", CRIME.label)
    ).select(
        "report_id_pk",
        "date_reported",
        "date_occured",
        "victim_age",
        "victim_sex",
        "victim_decent",
        "area_name",
        "premisis_desc",
        "weapon",
        "location_name",
        "status_desc",
        "latitude",
        "longitude",
        F.zeroifnull(F.array_size("crimes")).cast("bigint").alias("n_crimes"),
        F.concat_ws("; ", "crimes.crime_desc").alias("crime_descs"),
    )


@job
def report_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per stored report, with descriptions in place of codes."""
    return build_readable_reports(read_stored(spark, data_dir))


@job
def export_flat_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the stored tables as reloadable CSV files and return the rows read back from them."""
    folder = f"{resolve_output_folder(spark, target)}/incidents"
    n_strict_only = export_csv(read_stored(spark, data_dir), folder)
    return read_by_header(spark, folder, multi_line=n_strict_only > 0).drop("file_path")
