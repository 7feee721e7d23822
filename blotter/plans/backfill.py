"""Backfill two source columns that regular loads ignore, keeping the stored tables in third normal form.

The nearest corner is an address, so it becomes a second foreign key to location. The method codes are
multi-valued, so they become a bridge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import map_concurrently
from blotter.functions.text import normalize_text
from blotter.jobs import job
from blotter.operators.joins import lookup, with_sort_merge_hint
from blotter.plans.cleanse import (
    ADDRESS_ABBREVIATIONS,
    TOO_LONG_ROWS,
    is_too_long,
    too_long_rows,
)
from blotter.plans.denormalize import with_label
from blotter.plans.normalize import assign_stable_location_ids, with_location_ids
from blotter.schema import (
    LOCATION,
    REPORT,
    MAX_TEXT_LENGTH,
    WIDE_CSV_LINES,
    Table,
    Tables,
)
from blotter.sources.csv_archive import restore_download
from blotter.sources.csv_layout import CsvFiles
from blotter.sources.csv_lines import (
    BAD_LINES,
    REJECTED_FILES,
    read_files,
    get_rejected_files,
)
from blotter.sources.parquet import read_stored
from blotter.sources.scratch import materialize, resolve_output_folder, scratch_scope
from blotter.sources.store import TableStore

EXTRA_COLUMNS = {"corner": "Nearest Corner", "method_codes": "Method Codes"}

REPORT_WITH_CORNER = Table(
    REPORT.name,
    {**REPORT.columns, "corner_id_fk": "bigint"},
    REPORT.key,
    {**REPORT.references, "corner_id_fk": LOCATION},
)
METHOD_LINK = Table(
    "method_report",
    {"report_id_fk": "bigint", "method_code": "string"},
    key=("report_id_fk", "method_code"),
    references={"report_id_fk": REPORT_WITH_CORNER},
)
TOO_LONG_CORNERS = Table(
    "too_long_corner", {"report_id_pk": "bigint", "corner": "string"}
)


def backfill(stored: Tables, csv_folder: str, root: str) -> TableStore:
    """Backfill the `stored` reports and locations from the CSV download and publish atomically under `root`.

    Each report gets the maximum corner value and the distinct method codes across its source records.
    """
    spark = stored[REPORT].sparkSession
    files = CsvFiles.under(spark, csv_folder)
    corner = F.col("corner")
    with scratch_scope(spark):
        records, bad_lines = read_files(spark, files, EXTRA_COLUMNS)
        valid_df = records.filter(~is_too_long()).select(
            "dr_no", normalize_text(corner, ADDRESS_ABBREVIATIONS), "method_codes"
        )
        backfill_df = materialize(
            lookup(
                valid_df.toDF(REPORT.id, *EXTRA_COLUMNS),
                stored[REPORT],
                REPORT.id,
                "semi",
            )
        )
        is_valid_length = F.length(corner) <= MAX_TEXT_LENGTH
        corners = materialize(
            backfill_df.filter(is_valid_length)
            .groupBy(REPORT.id)
            .agg(F.max(corner).alias(LOCATION.label))
        )
        location_ids = assign_stable_location_ids(
            corners, stored[LOCATION], stored[REPORT]
        )
        corner_ids = with_location_ids(corners, location_ids).select(
            REPORT.id, F.col("location_id_fk").alias("corner_id_fk")
        )
        methods = backfill_df.select(
            REPORT.id, F.explode(F.array_remove(F.split("method_codes", " "), ""))
        )
        tables = {
            REPORT_WITH_CORNER: stored[REPORT].join(corner_ids, REPORT.id, "left"),
            LOCATION: stored[LOCATION].union(
                LOCATION.conform(location_ids.filter("is_new"))
            ),
            METHOD_LINK: methods.toDF(*METHOD_LINK.columns).distinct(),
            TOO_LONG_CORNERS: backfill_df.filter(~is_valid_length),
            TOO_LONG_ROWS: too_long_rows(records, "backfill"),
            BAD_LINES: bad_lines,
            REJECTED_FILES: get_rejected_files(spark, files),
        }
        store = TableStore(spark, root, tables)
        draft = store.draft()
        map_concurrently(
            spark, tables, lambda table: draft.replace(table, tables[table])
        )
        draft.publish(f"backfill from {csv_folder}")
    return store


@job
def backfill_further_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Give the stored reports their nearest corner and method codes from a wide download, and show both."""
    stored = read_stored(spark, data_dir, (REPORT, LOCATION))
    store = backfill(
        stored,
        restore_download(spark, data_dir, WIDE_CSV_LINES),
        resolve_output_folder(spark, target),
    )
    by_report = store.read(METHOD_LINK).groupBy(F.col("report_id_fk").alias(REPORT.id))
    methods = by_report.agg(
        F.sort_array(F.collect_list("method_code")).alias("methods")
    )
    return (
        with_label(
            store.read(REPORT_WITH_CORNER),
            "corner_id_fk",
            LOCATION,
            store.read(LOCATION),
        )
        .join(with_sort_merge_hint(methods), REPORT.id, "left")
        .select(REPORT.id, "corner_id_fk", LOCATION.label, F.concat_ws(",", "methods"))
        .toDF(REPORT.id, "corner_id_fk", "corner_name", "method_codes")
    )
