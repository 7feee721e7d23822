"""Normalize cleansed flat rows into five code tables, locations, reports and report-crime links."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.jobs import job
from blotter.operators.dedupe import deduplicate_by_key
from blotter.operators.dimensions import build_bridge_table, extract_dimensions
from blotter.operators.joins import lookup, materialize_if_overestimated
from blotter.operators.keys import assign_rank_keys, stable_keys
from blotter.plans.cleanse import cleanse
from blotter.schema import (
    CODE_COLUMNS,
    CODE_TABLES,
    CRIME,
    CRIME_COLUMNS,
    EXTRACT,
    FEED,
    LINK,
    LOCATION,
    REPORT,
    Tables,
)
from blotter.sources.parquet import read_table, read_tables, write_table
from blotter.sources.scratch import materialize, resolve_output_folder

LocationKeys = Callable[[DataFrame], DataFrame]

# Maps cleansed flat column names to report column names, where they differ.
FLAT_TO_REPORT_COLUMNS = {
    "dr_no": "report_id_pk",
    "vict_age": "victim_age",
    "vict_sex": "victim_sex",
    "vict_descent": "victim_decent",
    "area": "area_id_fk",
    "premis_cd": "premisis_id_fk",
    "weapon_used_cd": "weapon_id_fk",
    "status": "status_code",
    "lat": "latitude",
    "lon": "longitude",
}

# A "named report" has its address (location_name) in place of the location foreign key.
NAMED_REPORT_COLUMNS = tuple(
    "location_name" if name == "location_id_fk" else name for name in REPORT.columns
)


def to_named_reports(cleansed_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Project rows with a non-null report number to NAMED_REPORT_COLUMNS, followed by `extra_columns`."""
    return (
        cleansed_rows.filter("dr_no IS NOT NULL")
        .withColumnsRenamed(FLAT_TO_REPORT_COLUMNS)
        .select(*NAMED_REPORT_COLUMNS, *extra_columns)
    )


def deduplicate_reports(
    cleansed_rows: DataFrame, newest_by: str | None = None
) -> DataFrame:
    """Return one named report per report number, with the crime columns from the same source row.

    If `newest_by` is omitted or tied, the most recently reported row is kept.
    """
    versions = to_named_reports(
        cleansed_rows, *CRIME_COLUMNS, *([newest_by] if newest_by else [])
    )
    return deduplicate_by_key(versions, REPORT.key, newest_by)


def build_code_tables(cleansed_rows: DataFrame) -> Tables:
    """Build the five code tables in a single scan."""
    codes = materialize(extract_dimensions(cleansed_rows, CODE_COLUMNS))
    return {
        table: codes.filter(codes.table_name == table.name)
        .select(codes.code.try_cast(table.columns[table.id]), "description")
        .toDF(*table.columns)
        for table in CODE_TABLES
    }


def ranked_locations(rows: DataFrame) -> DataFrame:
    """Build a location table from these rows alone, using each address's rank as its surrogate key."""
    return assign_rank_keys(rows, LOCATION.label, LOCATION.id)


def assign_stable_location_ids(
    rows: DataFrame, locations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each address in `rows` with its existing or newly assigned id and an is_new flag.

    New ids also skip any id referenced by `reports`, so an orphaned foreign key never resolves to
    an unrelated address.
    """
    used_ids = locations.select(LOCATION.id).union(reports.select("location_id_fk"))
    return locations_after(used_ids.agg(F.max(LOCATION.id)).first()[0], locations)(rows)


def locations_after(max_id: int | None, locations: DataFrame) -> LocationKeys:
    """Return a function like `assign_stable_location_ids` that uses a known maximum id to avoid a scan."""
    return partial(
        stable_keys,
        known=locations,
        value=LOCATION.label,
        key=LOCATION.id,
        highest=max_id or 0,
    )


def with_location_ids(named_reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Add location_id_fk, which is null for a null address. `locations` must have one row per name."""
    return lookup(
        named_reports,
        locations.select(LOCATION.label, F.col(LOCATION.id).alias("location_id_fk")),
        LOCATION.label,
    )


def build_crime_links(reports: DataFrame, crimes: DataFrame) -> DataFrame:
    """Build one link per distinct code in each report's crime columns, keeping only codes found in `crimes`."""
    pairs = build_bridge_table(reports, REPORT.id, CRIME_COLUMNS, LINK.key)
    return lookup(
        pairs, crimes.select(CRIME.id).toDF("crime_id_fk"), "crime_id_fk", "semi"
    ).select(*LINK.key)


def normalize(
    cleansed_rows: DataFrame,
    location_keys: LocationKeys = ranked_locations,
    newest_by: str | None = None,
) -> Tables:
    """Split cleansed rows into the eight tables. A report's columns and links come from the same source row."""
    code_tables, locations, latest_reports = run_concurrently(
        cleansed_rows.sparkSession,
        lambda: build_code_tables(cleansed_rows),
        lambda: location_keys(cleansed_rows),
        lambda: materialize(deduplicate_reports(cleansed_rows, newest_by)),
    )
    return {
        **code_tables,
        LOCATION: locations,
        REPORT: with_location_ids(latest_reports, locations),
        LINK: build_crime_links(latest_reports, code_tables[CRIME]),
    }


def get_latest_links(feed: DataFrame) -> DataFrame:
    """Return the links of each report's latest version, limited to codes used as a primary crime in the feed."""
    versions = feed.filter("dr_no IS NOT NULL").select(
        feed.dr_no.alias(REPORT.id), "change_id", *CRIME_COLUMNS
    )
    crimes = materialize_if_overestimated(
        feed.select(feed.crm_cd.alias(CRIME.id)).distinct()
    )
    return build_crime_links(
        deduplicate_by_key(versions, REPORT.key, "change_id"), crimes
    )


@job
def code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the download's five code tables, keeping the maximum description when a code has several."""
    return extract_dimensions(read_table(spark, data_dir, EXTRACT), CODE_COLUMNS)


@job
def location_rank_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a location table built from the download alone, using each address's global rank as its id."""
    locations = ranked_locations(cleanse(read_table(spark, data_dir, EXTRACT)))
    return write_table(
        locations, resolve_output_folder(spark, target), LOCATION, sort=True
    )


@job
def stable_location_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign the download's addresses ids that are stable across loads, and write the extended location table."""
    extract, stored_locations = read_tables(spark, data_dir, EXTRACT, LOCATION)
    locations = stable_keys(
        cleanse(extract), stored_locations, LOCATION.label, LOCATION.id
    )
    write_table(
        stored_locations.union(LOCATION.conform(locations.filter("is_new"))),
        resolve_output_folder(spark, target),
        LOCATION,
    )
    return locations


@job
def report_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the download's report fact table: one row per report number, with its source row count."""
    cleansed_rows = cleanse(read_table(spark, data_dir, EXTRACT))
    reports, locations = run_concurrently(
        spark,
        lambda: materialize_if_overestimated(
            deduplicate_by_key(
                to_named_reports(cleansed_rows), REPORT.key, count_as="n_rows"
            )
        ),
        lambda: ranked_locations(cleansed_rows),
    )
    return with_location_ids(reports, locations).select(*REPORT.columns, "n_rows")


@job
def crime_report_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the four crime columns of each report's latest version in the feed into links."""
    return get_latest_links(read_table(spark, data_dir, FEED))
