"""Remove withdrawn reports and duplicate locations, which accumulate because merges never delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs import job
from blotter.operators.constraints import ConstraintViolation
from blotter.operators.joins import lookup
from blotter.operators.merge import get_rows_to_insert
from blotter.plans.maintenance import fold_locations
from blotter.plans.warehouse import Warehouse
from blotter.schema import (
    EXTRACT,
    LINK,
    LOCATION,
    REPORT,
    WITHDRAWN_LINKS,
    WITHDRAWN_REPORTS,
)
from blotter.sources.parquet import read_table
from blotter.sources.scratch import materialize, resolve_output_folder


def find_duplicate_locations(locations: DataFrame) -> DataFrame:
    """Map each duplicate id (old_key) to the lowest id for its location_name (new_key), which loads use."""
    duplicate_names = (
        locations.groupBy(LOCATION.label)
        .agg(F.min(LOCATION.id).alias("new_key"), F.count("*").alias("n_ids"))
        .filter("n_ids > 1")
    )
    key_mapping = lookup(
        locations.withColumnRenamed(LOCATION.id, "old_key"),
        duplicate_names,
        LOCATION.label,
        "inner",
    )
    return key_mapping.filter("old_key != new_key").drop("n_ids")


def purge(warehouse: Warehouse, download: DataFrame) -> DataFrame:
    """Delete reports missing from a full download, along with their links, and return the deleted reports.

    Deleted rows are archived in the warehouse, so an incomplete download causes no data loss.
    A download with no report numbers raises ConstraintViolation instead of purging every report.
    """
    reports = warehouse.read(REPORT)
    links = warehouse.read(LINK)
    source_ids = download.select(download.dr_no.alias(REPORT.id)).dropna()
    if warehouse.latest.rows_after[REPORT.name] and source_ids.isEmpty():
        raise ConstraintViolation("the download has no report numbers")
    withdrawn_reports = materialize(get_rows_to_insert(source_ids, reports, REPORT.key))
    withdrawn_ids = withdrawn_reports.select(F.col(REPORT.id).alias("report_id_fk"))
    withdrawn_links = links.join(withdrawn_ids, "report_id_fk", "semi")
    retained_tables = {
        REPORT: reports.join(withdrawn_reports, REPORT.id, "anti"),
        LINK: links.join(withdrawn_ids, "report_id_fk", "anti").distinct(),
    }
    warehouse.rewrite(
        retained_tables,
        {WITHDRAWN_REPORTS: withdrawn_reports, WITHDRAWN_LINKS: withdrawn_links},
    ).publish("purge")
    link_counts = withdrawn_links.groupBy(
        F.col("report_id_fk").alias(REPORT.id)
    ).count()
    return withdrawn_reports.join(link_counts, REPORT.id, "left").select(
        REPORT.id,
        "date_reported",
        "status_code",
        F.zeroifnull("count").alias("n_links"),
    )


def deduplicate_locations(warehouse: Warehouse) -> DataFrame:
    """Deduplicate locations by name, remap the reports' foreign keys, and return the removed ids."""
    tables = warehouse.tables()
    key_mapping = materialize(find_duplicate_locations(tables[LOCATION]))
    warehouse.rewrite(fold_locations(tables, key_mapping)).publish("fold locations")
    report_counts = (
        tables[REPORT].groupBy(F.col("location_id_fk").alias("old_key")).count()
    )
    return key_mapping.join(report_counts, "old_key", "left").select(
        F.col("old_key").alias("location_id"),
        F.col("new_key").alias("kept_id"),
        LOCATION.label,
        F.zeroifnull("count").alias("n_reports"),
    )


@job
def purge_withdrawn_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive and return the reports missing from a full download, using a copy of the stored tables."""
    return purge(
        Warehouse.copy_of(spark, data_dir, resolve_output_folder(spark, target)),
        read_table(spark, data_dir, EXTRACT),
    )


@job
def fold_duplicate_locations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate locations by name in a copy of the stored tables and return the removed ids."""
    return deduplicate_locations(
        Warehouse.copy_of(spark, data_dir, resolve_output_folder(spark, target))
    )
