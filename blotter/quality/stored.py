"""Validate the stored tables and reconcile them with an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import as_text
from blotter.jobs import job
from blotter.operators.bloom import build_filter, probe_filter
from blotter.operators.constraints import audit
from blotter.operators.reshape import create_literal_df, stack, union_all
from blotter.plans.cleanse import cleanse
from blotter.plans.denormalize import union_labelled_keys, get_reports_with_address
from blotter.plans.normalize import (
    NAMED_REPORT_COLUMNS,
    to_named_reports,
    ranked_locations,
)
from blotter.schema import (
    DIMENSIONS,
    EXTRACT,
    LINK,
    LOCATION,
    REPORT,
    TABLES,
    Table,
    Tables,
)
from blotter.sources.parquet import read_stored, read_table, read_tables, write_table
from blotter.sources.scratch import resolve_output_folder

REPORT_KEY_FILTER = Table(
    "report_key_filter", {"word_no": "bigint", "bits": "bigint", "n_words": "bigint"}
)


def find_unreferenced_rows(stored_tables: Tables) -> DataFrame:
    """Return the table_name, row_key and label of unreferenced code table rows and locations."""

    def get_dimension_references(child: Table) -> DataFrame:
        foreign_keys = {
            column: parent
            for column, parent in child.references.items()
            if parent in DIMENSIONS
        }
        entries = (
            (parent.name, as_text(column)) for column, parent in foreign_keys.items()
        )
        return stored_tables[child].select(stack(["table_name", "row_key"], entries))

    referenced_keys = union_all(
        map(get_dimension_references, (REPORT, LINK))
    ).distinct()
    return union_labelled_keys(stored_tables, DIMENSIONS).join(
        referenced_keys, ["table_name", "row_key"], "anti"
    )


def find_mismatched_reports(
    extract_reports: DataFrame, stored_reports: DataFrame
) -> DataFrame:
    """Find report numbers for which no extract row equals the stored row. Both inputs have NAMED_REPORT_COLUMNS.

    Grouping the union by all columns finds equal rows without a join, so a heavily duplicated
    report number does not cause join skew.
    """
    true_lit = F.lit(True)
    false_lit = F.lit(False)
    is_downloaded = F.col("is_downloaded")
    is_stored = F.col("is_stored")
    source_flags = F.bool_or(is_downloaded).alias("is_downloaded"), F.bool_or(
        is_stored
    ).alias("is_stored")
    mismatch_type = (
        F.when(~is_stored, "not_stored")
        .when(~is_downloaded, "withdrawn")
        .otherwise("differs")
    )
    return (
        extract_reports.withColumns({"is_downloaded": true_lit, "is_stored": false_lit})
        .unionByName(
            stored_reports.withColumns(
                {"is_downloaded": false_lit, "is_stored": true_lit}
            )
        )
        .groupBy(*NAMED_REPORT_COLUMNS)
        .agg(*source_flags)
        .groupBy(REPORT.id)
        .agg(*source_flags, F.bool_or(is_downloaded & is_stored).alias("agrees"))
        .filter("NOT agrees")
        .select(F.col(REPORT.id).alias("report_id"), mismatch_type.alias("finding"))
    )


def find_rank_key_collisions(
    extract: DataFrame, locations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Find stored locations whose id equals the rank of a different address in the extract, with report counts."""
    incoming_locations = ranked_locations(cleanse(extract)).withColumnRenamed(
        "location_name", "incoming_name"
    )
    report_counts = (
        reports.join(
            extract.select("dr_no").distinct(),
            F.col(REPORT.id) == F.col("dr_no"),
            "left",
        )
        .groupBy(F.col("location_id_fk").alias(LOCATION.id))
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if(F.isnull("dr_no")).alias("n_stranded"),
        )
    )
    return (
        locations.withColumnRenamed("location_name", "stored_name")
        .join(incoming_locations, LOCATION.id)
        .filter("stored_name IS DISTINCT FROM incoming_name")
        .join(report_counts, LOCATION.id, "left")
        .fillna(0, ["n_reports", "n_stranded"])
    )


@job
def stored_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables' primary key, foreign key and length constraints, which Parquet doesn't enforce."""
    table_names = create_literal_df(
        spark, ["table_name"], ([table.name] for table in TABLES)
    )
    return table_names.join(
        audit(read_stored(spark, data_dir)), "table_name", "left"
    ).fillna(0)


@job
def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unused code table rows and locations, which accumulate because merges never delete."""
    return find_unreferenced_rows(read_stored(spark, data_dir))


@job
def reconcile_extract_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a full extract with the stored reports and list those that are missing, withdrawn or different."""
    extract_reports = to_named_reports(cleanse(read_table(spark, data_dir, EXTRACT)))
    return find_mismatched_reports(
        extract_reports,
        get_reports_with_address(read_stored(spark, data_dir, (REPORT, LOCATION))),
    )


@job
def location_rank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the stored locations and reports that merging on rank-based location ids would corrupt."""
    return find_rank_key_collisions(
        *read_tables(spark, data_dir, EXTRACT, LOCATION, REPORT)
    )


@job
def new_report_prefilter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the stored report numbers and use it to identify reports that are definitely new."""
    extract, reports = read_tables(spark, data_dir, EXTRACT, REPORT)
    bloom_filter = write_table(
        build_filter(reports, REPORT.id),
        resolve_output_folder(spark, target),
        REPORT_KEY_FILTER,
    )
    return probe_filter(bloom_filter, extract, "dr_no", "maybe_stored")
