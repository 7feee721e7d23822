"""Load a flat download atomically into the eight warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.functions.text import as_text
from blotter.jobs import job
from blotter.operators.reshape import union_all, pad_missing_groups
from blotter.plans.cleanse import (
    TOO_LONG_ROWS,
    get_accepted_rows,
    is_too_long,
    too_long_rows,
)
from blotter.plans.denormalize import union_labelled_keys, get_reports_with_crime_ids
from blotter.plans.normalize import (
    LocationKeys,
    locations_after,
    normalize,
    ranked_locations,
)
from blotter.plans.warehouse import (
    LINK_UNLINKED_REPORTS,
    MergeRules,
    TierListener,
    Warehouse,
)
from blotter.schema import ENTITIES, EXTRACT, LOCATION, REPORT, WIDE_CSV_LINES, Tables
from blotter.sources.csv_archive import restore_download
from blotter.sources.csv_layout import CsvFiles
from blotter.sources.csv_lines import (
    BAD_LINES,
    REJECTED_FILES,
    read_files,
    get_rejected_files,
)
from blotter.sources.parquet import read_table
from blotter.sources.scratch import resolve_output_folder, scratch_scope
from blotter.sources.store import Version


def load_download(
    warehouse: Warehouse,
    rows: DataFrame,
    label: str,
    *,
    newest_by: str | None = None,
    location_keys: LocationKeys | None = None,
    rules: MergeRules = LINK_UNLINKED_REPORTS,
    also_append: Tables | None = None,
    facts: Mapping[str, int] | None = None,
    after_tier: TierListener | None = None,
) -> Version:
    """Upsert raw flat rows into the warehouse. Existing rows are never deleted.

    Rows that exceed a length limit are quarantined. Reports are deduplicated by the highest `newest_by`.
    Addresses keep their stored ids unless `location_keys` overrides key assignment. `label` and
    `facts` are written to the log. Any failure propagates and leaves the published tables unchanged.
    """
    default_location_keys = locations_after(
        warehouse.highest_location_id, warehouse.read(LOCATION)
    )
    appends = {TOO_LONG_ROWS: too_long_rows(rows, label), **(also_append or {})}
    with scratch_scope(warehouse.spark):
        staged_tables = normalize(
            get_accepted_rows(rows), location_keys or default_location_keys, newest_by
        )
        return warehouse.merge(staged_tables, rules, appends, after_tier).publish(
            label, facts
        )


def run_initial_load(warehouse: Warehouse, rows: DataFrame) -> Version:
    """Populate an empty warehouse, using each address's rank among the accepted rows as its id."""
    if warehouse.highest_location_id is not None or any(
        warehouse.latest.rows_after[table.name] for table in ENTITIES
    ):
        raise ValueError(
            f"{warehouse.root} isn't empty, and ranked location ids would clash with its own"
        )
    return load_download(warehouse, rows, "first load", location_keys=ranked_locations)


def load_csv_folder(
    warehouse: Warehouse,
    folder: str,
    rules: MergeRules = LINK_UNLINKED_REPORTS,
    skip_unusable: bool = False,
) -> DataFrame:
    """Load a folder of mixed-layout CSV files as one batch, quarantine malformed lines, and return the load audit.

    A file with a missing or duplicate required header column raises HeaderError. With `skip_unusable`,
    the file and its rejection reason are recorded in the warehouse instead, and the other files are loaded.
    """
    files = CsvFiles.under(warehouse.spark, folder)
    with scratch_scope(warehouse.spark):
        _load_files(
            warehouse,
            files if skip_unusable else files.all_usable(),
            f"load {folder}",
            rules,
        )
    return build_load_audit(warehouse, warehouse.latest)


def _load_files(
    warehouse: Warehouse,
    files: CsvFiles,
    label: str,
    rules: MergeRules = LINK_UNLINKED_REPORTS,
) -> DataFrame:
    """Load the files and return the parsed records, which are only available within the current scratch scope."""
    records, bad_lines = read_files(warehouse.spark, files)
    quarantine_tables = {
        BAD_LINES: bad_lines,
        REJECTED_FILES: get_rejected_files(warehouse.spark, files),
    }
    load_download(warehouse, records, label, rules=rules, also_append=quarantine_tables)
    return records


def build_load_audit(warehouse: Warehouse, version: Version) -> DataFrame:
    """Return a load's before, staged, inserted and after row counts. Quarantine tables count only new rows."""
    table_name = F.col("table_name")
    before, staged, after = (
        F.col(metric)[table_name]
        for metric in ("rows_before", "rows_staged", "rows_after")
    )
    inserted = after - before
    baseline = F.when(table_name.isin(BAD_LINES.name, TOO_LONG_ROWS.name), 0).otherwise(
        before
    )
    return (
        warehouse.log()
        .filter(F.col("number") == version.number)
        .withColumn(
            "table_name",
            F.explode(
                F.lit([table.name for table in (*ENTITIES, BAD_LINES, TOO_LONG_ROWS)])
            ),
        )
        .select(
            table_name,
            baseline.alias("rows_before"),
            F.coalesce(staged, inserted).alias("rows_staged"),
            inserted.alias("rows_inserted"),
            (baseline + inserted).alias("rows_after"),
        )
    )


@job
def csv_load_job(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load a download's CSV files into a copy of the stored tables and return the load audit."""
    warehouse, folder = run_concurrently(
        spark,
        lambda: Warehouse.copy_of(
            spark, data_dir, resolve_output_folder(spark, target)
        ),
        lambda: restore_download(spark, data_dir),
    )
    return load_csv_folder(warehouse, folder)


@job
def first_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a new warehouse from one download and return the loaded keys and labels."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, target))
    run_initial_load(warehouse, read_table(spark, data_dir, EXTRACT))
    return union_labelled_keys(warehouse.tables(), ENTITIES)


@job
def refresh_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge a full download into a copy of the stored tables and return each report with its merge action."""
    warehouse = Warehouse.copy_of(spark, data_dir, resolve_output_folder(spark, target))
    extract = read_table(spark, data_dir, EXTRACT)
    previous_version = warehouse.latest
    load_download(warehouse, extract, "refresh")
    return _reports_with_actions(warehouse, previous_version, extract).drop("n_records")


@job
def load_wide_download(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load CSV files with extra or reordered columns and return each report with its merge action."""
    warehouse, folder = run_concurrently(
        spark,
        lambda: Warehouse.copy_of(
            spark, data_dir, resolve_output_folder(spark, target)
        ),
        lambda: restore_download(spark, data_dir, WIDE_CSV_LINES),
    )
    previous_version = warehouse.latest
    records = _load_files(warehouse, CsvFiles.under(spark, folder), f"load {folder}")
    return _reports_with_actions(warehouse, previous_version, records)


def _reports_with_actions(
    warehouse: Warehouse, previous_version: Version, records: DataFrame
) -> DataFrame:
    """Return each report with its action (inserted, matched or kept) and n_records, its count of accepted `records`."""
    stored_ids = warehouse.read(REPORT, previous_version).select(
        REPORT.id, F.lit(True).alias("stored")
    )
    accepted_ids = records.filter(records.dr_no.isNotNull() & ~is_too_long()).select(
        "dr_no", F.lit(False)
    )
    action = (
        F.when(F.bool_and("stored"), "kept")
        .when(F.bool_or("stored"), "matched")
        .otherwise("inserted")
    )
    by_report = stored_ids.union(accepted_ids).groupBy(REPORT.id)
    actions = by_report.agg(
        action.alias("action"), F.count_if(~F.col("stored")).alias("n_records")
    )
    return get_reports_with_crime_ids(warehouse.tables()).join(
        actions, REPORT.id, "left"
    )


@job
def truncate_and_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Truncate a copy of the stored tables, reload it from a download, and count rows and lost keys per table."""
    warehouse = Warehouse.copy_of(spark, data_dir, resolve_output_folder(spark, target))
    versions = {
        "rows_before": warehouse.latest,
        "rows_when_emptied": warehouse.truncate(),
    }
    versions["rows_after"] = run_initial_load(
        warehouse, read_table(spark, data_dir, EXTRACT)
    )

    keys_by_state = union_all(
        _get_natural_keys(warehouse.tables(version)).withColumn("state", F.lit(state))
        for state, version in versions.items()
    )
    is_lost = F.isnotnull("key") & (F.col("rows_after") == 0)
    return (
        pad_missing_groups(
            keys_by_state, ((table.name, None, None) for table in ENTITIES)
        )
        .groupBy("table_name", "key")
        .agg(*(F.count_if(F.col("state") == state).alias(state) for state in versions))
        .groupBy("table_name")
        .agg(
            *(F.sum(state).alias(state) for state in versions),
            F.count_if(is_lost).alias("keys_lost"),
        )
    )


def _get_natural_keys(tables: Tables) -> DataFrame:
    """Return table_name and key for each row. Locations are keyed by name because a reload reassigns their ids."""
    return union_all(
        tables[table].select(
            F.lit(table.name), as_text(table.label if table is LOCATION else table.id)
        )
        for table in ENTITIES
    ).toDF("table_name", "key")
