"""Merge into individual stored tables and report the applied or previewed changes per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.jobs import job
from blotter.operators.dedupe import deduplicate_by_key
from blotter.operators.joins import prefilter_by_keys
from blotter.operators.merge import (
    get_field_changes,
    validate_merge_keys,
    get_rows_to_insert,
    upsert,
    upsert_with_actions,
)
from blotter.plans.cleanse import cleanse
from blotter.plans.denormalize import union_code_tables, get_reports_with_address
from blotter.plans.normalize import (
    build_code_tables,
    to_named_reports,
    get_latest_links,
    assign_stable_location_ids,
    with_location_ids,
)
from blotter.schema import CODE_TABLES, EXTRACT, FEED, LINK, LOCATION, REPORT, Tables
from blotter.sources.parquet import (
    read_stored,
    read_table,
    read_tables,
    write_table,
    write_tables,
)
from blotter.sources.scratch import materialize, resolve_output_folder


def get_latest_reports(feed: DataFrame) -> DataFrame:
    """Return the latest version of each report in the feed, with NAMED_REPORT_COLUMNS and change_id."""
    return deduplicate_by_key(
        to_named_reports(cleanse(feed), "change_id"), REPORT.key, "change_id"
    )


def stage_reports(
    named_reports: DataFrame, stored_tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Return the named reports conformed to the report schema, and the new locations to insert for them.

    Raises ConstraintViolation if a report number is null or duplicated.
    """
    _, locations = run_concurrently(
        named_reports.sparkSession,
        lambda: validate_merge_keys(named_reports, REPORT.key),
        lambda: assign_stable_location_ids(
            named_reports, stored_tables[LOCATION], stored_tables[REPORT]
        ),
    )
    return REPORT.conform(
        with_location_ids(named_reports, locations)
    ), LOCATION.conform(locations.filter("is_new"))


def classify_links(stored_links: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the deduplicated union of the stored links and the feed's latest links, each with its state.

    An inserted link is `new`, or `late` if its report already had links. A stored link is `kept`, or
    `stale` if its report was redelivered without it.
    """
    true_lit, false_lit = F.lit(True), F.lit(False)
    # A sentinel row with a null crime id marks each report in the feed. A report has at most one row
    # per code, which bounds the window partition size.
    flagged_links = (
        stored_links.withColumns({"is_stored": true_lit, "is_staged": false_lit})
        .union(get_latest_links(feed).select("*", false_lit, true_lit))
        .union(
            feed.filter("dr_no IS NOT NULL").select(
                "dr_no", F.lit(None), false_lit, true_lit
            )
        )
        .groupBy(*LINK.key)
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.bool_or("is_staged").alias("is_staged"),
        )
    )
    is_stored = F.col("is_stored")
    is_staged = F.col("is_staged")
    report_window = Window.partitionBy("report_id_fk")
    state = (
        F.when(~is_stored & F.bool_or(is_stored).over(report_window), "late")
        .when(~is_stored, "new")
        .when(~is_staged & F.bool_or(is_staged).over(report_window), "stale")
        .otherwise("kept")
    )
    return flagged_links.select(*LINK.key, state.alias("state")).filter(
        "crime_id_fk IS NOT NULL"
    )


@job
def merge_code_dimensions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the download's five code tables into the stored ones and return each code with its merge action."""
    stored_tables = read_stored(spark, data_dir, CODE_TABLES)
    staged_tables = build_code_tables(read_table(spark, data_dir, EXTRACT))
    merged_tables = {
        table: upsert(
            stored_tables[table], staged_tables[table], table.key, check=False
        )
        for table in CODE_TABLES
    }
    write_tables(spark, merged_tables, resolve_output_folder(spark, target))
    return upsert_with_actions(
        union_code_tables(stored_tables),
        union_code_tables(staged_tables),
        ["table_name", "code"],
    )


@job
def merge_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each report in the feed and return every report with its merge action."""
    stored_tables = read_stored(spark, data_dir, (REPORT, LOCATION))
    latest_reports = materialize(get_latest_reports(read_table(spark, data_dir, FEED)))
    staged_reports, new_locations = stage_reports(latest_reports, stored_tables)
    merged_tables = {
        LOCATION: stored_tables[LOCATION].union(new_locations),
        REPORT: upsert(stored_tables[REPORT], staged_reports, REPORT.key, check=False),
    }
    write_tables(spark, merged_tables, resolve_output_folder(spark, target))
    return upsert_with_actions(
        get_reports_with_address(stored_tables), latest_reports, REPORT.key
    )


@job
def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the feed: return one row per stored report field that would be filled, cleared or updated."""
    stored_tables = read_stored(spark, data_dir, (REPORT, LOCATION))
    latest_reports = get_latest_reports(read_table(spark, data_dir, FEED))
    stored_reports = get_reports_with_address(
        {
            **stored_tables,
            REPORT: prefilter_by_keys(
                stored_tables[REPORT], latest_reports, REPORT.key
            ),
        }
    )
    changes = get_field_changes(
        stored_reports, latest_reports, REPORT.key, keep=["change_id"]
    )
    return changes.select(
        REPORT.id, "column_name", "change_id", "kind", "old_value", "new_value"
    )


def _write_links(merged_links: DataFrame, folder: str) -> DataFrame:
    """Write the link table without the merge status column, and return the rows with that column included."""
    merged_links = materialize(merged_links)
    write_table(merged_links, folder, LINK)
    return merged_links


@job
def merge_bridge_insert_only(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the link table, inserting the feed's links only for reports that have none yet."""
    feed, stored_links = read_tables(spark, data_dir, FEED, LINK)
    new_links = get_rows_to_insert(
        stored_links, get_latest_links(feed), ["report_id_fk"]
    )
    merged_links = (
        stored_links.distinct()
        .withColumn("is_new", F.lit(False))
        .unionByName(new_links.withColumn("is_new", F.lit(True)))
    )
    return _write_links(merged_links, resolve_output_folder(spark, target))


@job
def merge_bridge_by_pair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the link table, inserting every missing (report, crime) pair to capture late-arriving codes."""
    merged_links = classify_links(*read_tables(spark, data_dir, LINK, FEED))
    return _write_links(merged_links, resolve_output_folder(spark, target))
