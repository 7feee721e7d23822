"""Retract a faulty delivery after later deliveries have been merged.

No delivery is reloaded. The affected reports, their links and the code tables are recomputed from
the base version that precedes all deliveries and from the saved rows of the remaining deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.concurrency import map_concurrently
from blotter.jobs import job
from blotter.operators.constraints import validate_rewrite
from blotter.operators.dedupe import deduplicate_by_key
from blotter.operators.joins import lookup, materialize_if_overestimated
from blotter.operators.merge import get_rows_to_insert, upsert
from blotter.plans.cleanse import cleanse
from blotter.plans.deliveries import apply_deliveries
from blotter.plans.denormalize import get_reports_with_crime_ids
from blotter.plans.normalize import to_named_reports, with_location_ids
from blotter.plans.warehouse import COMPACTION, DELIVERED, Warehouse
from blotter.schema import (
    CODE_COLUMNS,
    CODE_TABLES,
    CRIME_COLUMNS,
    FEED,
    LINK,
    LOCATION,
    REPORT,
    TABLES,
    Table,
    Tables,
)
from blotter.sources.parquet import read_table
from blotter.sources.ranges import TouchedRanges
from blotter.sources.scratch import materialize, resolve_output_folder, scratch_scope


class RetractionConflictError(ValueError):
    """Raised when a non-delivery write has modified the tables since the delivery being retracted."""


def retract(warehouse: Warehouse, load_no: int) -> None:
    """Revert a delivery's changes to the code tables, reports and links. All location ids are preserved.

    The delivery stays marked as completed in the log, which also records the retraction, so a restart
    does not reapply it. This is a no-op if the delivery is unknown or already retracted.
    """
    log = (
        warehouse.log()
        .select("number", "label", "facts.load_no", "facts.retracted")
        .collect()
    )
    retracted_loads = [entry.retracted for entry in log if entry.retracted is not None]
    faulty_version = next(
        (entry.number for entry in log if entry.load_no == load_no), None
    )
    if faulty_version is None or load_no in retracted_loads:
        return
    base_version = max(
        entry.number
        for entry in log
        if entry[2:] == (None, None) and entry.label != COMPACTION
    )
    if base_version > faulty_version:
        raise RetractionConflictError(
            f"version {base_version} came after delivery {load_no} and is no delivery"
        )

    base_tables = warehouse.tables(warehouse.version(base_version))
    delivered_df = warehouse.read(DELIVERED)
    other_deliveries = delivered_df.filter(
        (delivered_df.version > base_version)
        & ~delivered_df.load_no.isin([*retracted_loads, load_no])
    )
    draft = warehouse.draft()
    with scratch_scope(warehouse.spark):
        affected_ids = materialize(
            delivered_df.filter(delivered_df.version == faulty_version)
            .select("dr_no")
            .dropna()
            .distinct()
        )
        report_versions = to_named_reports(
            cleanse(lookup(other_deliveries, affected_ids, "dr_no", "semi")),
            "version",
            "change_id",
            *CRIME_COLUMNS,
        )
        report_versions = materialize(
            deduplicate_by_key(report_versions, [REPORT.id, "version"], "change_id")
        )
        restored_tables = {
            REPORT: upsert(
                base_tables[REPORT],
                _get_latest_reports(report_versions, warehouse.read(LOCATION)),
                REPORT.key,
                check=False,
            ),
            LINK: base_tables[LINK].union(
                get_rows_to_insert(
                    base_tables[LINK],
                    _get_earliest_links(report_versions, other_deliveries),
                    ["report_id_fk"],
                )
            ),
        }

        def restore_table(table: Table) -> None:
            if table in CODE_TABLES:
                draft.replace(
                    table,
                    upsert(
                        base_tables[table],
                        _get_latest_code_entries(table, other_deliveries),
                        table.key,
                        check=False,
                    ),
                )
                return
            touched_ranges = TouchedRanges(warehouse, table, affected_ids)
            keys = affected_ids.toDF(table.key[0])
            unaffected_df = touched_ranges.rows.join(keys, table.key[0], "anti")
            touched_ranges.replace(
                draft,
                unaffected_df.unionByName(
                    restored_tables[table].join(keys, table.key[0], "semi")
                ),
            )

        map_concurrently(
            warehouse.spark, (*CODE_TABLES, *restored_tables), restore_table
        )
        validate_rewrite(
            base_tables,
            {table: draft.read(table) for table in TABLES},
            (*CODE_TABLES, REPORT),
        )
        draft.publish(f"delivery {load_no} retracted", {"retracted": load_no})


def _get_latest_code_entries(table: Table, deliveries: DataFrame) -> DataFrame:
    """Return each code with its description from the latest delivery that contains it."""
    code_col, description_col = CODE_COLUMNS[table.name]
    entries = (
        deliveries.filter(F.isnotnull(code_col))
        .groupBy(code_col, "version")
        .agg(F.max(description_col).alias(description_col))
    )
    return (
        entries.groupBy(code_col)
        .agg(F.max_by(description_col, "version"))
        .toDF(*table.columns)
    )


def _get_latest_reports(report_versions: DataFrame, locations: DataFrame) -> DataFrame:
    location_ids = locations.groupBy(LOCATION.label).agg(
        F.min(LOCATION.id).alias(LOCATION.id)
    )
    return REPORT.conform(
        with_location_ids(
            deduplicate_by_key(report_versions, REPORT.key, "version"), location_ids
        )
    )


def _get_earliest_links(report_versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each report's links from the earliest delivery that has links for that report."""
    pairs = report_versions.select(
        REPORT.id, F.explode(F.array_distinct(F.array(*CRIME_COLUMNS))), "version"
    )
    primary_crimes = materialize_if_overestimated(
        deliveries.select(deliveries.crm_cd.alias("crime_id_fk"), "version").distinct()
    )
    links = lookup(
        pairs.toDF(*LINK.key, "version"),
        primary_crimes,
        ["crime_id_fk", "version"],
        "semi",
    )
    earliest_version = F.min("version").over(Window.partitionBy("report_id_fk"))
    return (
        links.withColumn("first", earliest_version)
        .filter("version = first")
        .select(*LINK.key)
    )


@job
def retract_load(
    spark: SparkSession, data_dir: str, target: str | None = None, load_no: int = 3
) -> DataFrame:
    """Apply all deliveries, retract one, and return the outcome for each affected report."""
    warehouse = Warehouse.copy_of(spark, data_dir, resolve_output_folder(spark, target))
    apply_deliveries(warehouse, read_table(spark, data_dir, FEED))
    tables_before = warehouse.tables()
    retract(warehouse, load_no)

    def get_report_structs(alias: str, tables: Tables) -> DataFrame:
        return get_reports_with_crime_ids(tables).select(
            REPORT.id, F.struct("*").dropFields(REPORT.id).alias(alias)
        )

    load_col = F.col("load_no")
    old = F.col("old")
    new = F.col("new")
    outcome = (
        F.when(new.isNull(), "removed")
        .when(new == old, "unchanged")
        .otherwise("corrected")
    )
    return (
        warehouse.read(DELIVERED)
        .groupBy(F.col("dr_no").alias(REPORT.id))
        .agg(
            F.bool_or(load_col == load_no).alias("touched"),
            F.max(F.when(load_col != load_no, load_col)).alias("last_load"),
        )
        .filter(F.col("touched") & F.isnotnull(REPORT.id))
        .join(get_report_structs("old", tables_before), REPORT.id, "left")
        .join(get_report_structs("new", warehouse.tables()), REPORT.id, "left")
        .select(REPORT.id, "new.*", "last_load", outcome.alias("outcome"))
    )
