"""Partition the report table by month reported, so that a merge rewrites only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.functions.text import as_text
from blotter.jobs import job
from blotter.operators.joins import prefilter_by_keys
from blotter.operators.merge import upsert
from blotter.operators.reshape import stack
from blotter.plans.merges import get_latest_reports, stage_reports
from blotter.schema import FEED, LOCATION, REPORT, Tables
from blotter.sources.parquet import read_stored, read_table
from blotter.sources.scratch import materialize, resolve_output_folder
from blotter.sources.store import TableStore, Version

MONTH_COLUMN = "report_month"


def _month_reported() -> Column:
    """Return the month reported as yyyy-MM, or `unknown` if the date is null."""
    return F.coalesce(
        F.substring_index(as_text("date_reported"), "-", 2), F.lit("unknown")
    )


class MonthlyReports(TableStore):
    """Store for reports partitioned by month and their locations. Merges are atomic across partitions."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, (REPORT, LOCATION))

    def fill(self, stored_tables: Tables) -> None:
        """Initialize the store from the stored reports and locations. No-op if already initialized."""
        if self.latest.number == 0:
            self._publish(
                "copy", stored_tables[REPORT], stored_tables[LOCATION], replacing=[]
            )

    def merge(self, named_reports: DataFrame) -> DataFrame:
        """Upsert named reports and return rows_inserted, moved_in and moved_out per affected month.

        A partition that becomes empty is dropped.
        """
        tables = {table: self.read(table) for table in (REPORT, LOCATION)}
        (staged_reports, new_locations), month_stats = run_concurrently(
            self.spark,
            lambda: stage_reports(named_reports, tables),
            lambda: materialize(_get_affected_months(tables[REPORT], named_reports)),
        )
        affected_partitions = {
            f"{MONTH_COLUMN}={row[MONTH_COLUMN]}" for row in month_stats.collect()
        }
        old_folders = [
            folder
            for folder in self.latest.folders[REPORT.name]
            if folder.rpartition("/")[2] in affected_partitions
        ]
        self._publish(
            "merge",
            upsert(
                self.scan(REPORT, old_folders), staged_reports, REPORT.key, check=False
            ),
            new_locations,
            old_folders,
        )
        return month_stats

    def _publish(
        self,
        label: str,
        reports: DataFrame,
        new_locations: DataFrame,
        replacing: list[str],
    ) -> None:
        draft = self.draft()
        reports_with_month = reports.withColumn(MONTH_COLUMN, _month_reported())
        run_concurrently(
            self.spark,
            lambda: draft.append(LOCATION, new_locations),
            lambda: draft.replace_partitions(
                REPORT, reports_with_month, MONTH_COLUMN, replacing
            ),
        )
        draft.publish(label)

    def folder_sizes(self, version: Version, count_column: str) -> DataFrame:
        """Return the row count of each month partition at `version`, as `count_column`."""
        file_path = (
            F.col("_metadata.file_path") if version.folders[REPORT.name] else F.lit("")
        )
        rows_per_file = (
            self.read(REPORT, version)
            .select(file_path.alias("file"))
            .groupBy("file")
            .count()
        )
        month = F.regexp_extract("file", f"{MONTH_COLUMN}=([^/]+)/[^/]+$", 1)
        return rows_per_file.groupBy(month.alias(MONTH_COLUMN)).agg(
            F.sum("count").alias(count_column)
        )


def _get_affected_months(
    stored_reports: DataFrame, staged_reports: DataFrame
) -> DataFrame:
    """Return insert and move counts for each month that contains a staged report before or after the merge."""
    old_months = prefilter_by_keys(stored_reports, staged_reports, REPORT.key).select(
        REPORT.id, _month_reported().alias("old")
    )
    old, new = F.col("old"), F.col("new")
    count_columns = ["rows_inserted", "moved_in", "moved_out"]
    new_month_row = (new, old.isNull(), old != new, False)
    old_month_row = (old, False, False, old != new)
    return (
        staged_reports.select(REPORT.id, _month_reported().alias("new"))
        .join(old_months, REPORT.id, "left")
        .select(stack([MONTH_COLUMN, *count_columns], [new_month_row, old_month_row]))
        .filter(F.isnotnull(MONTH_COLUMN))
        .groupBy(MONTH_COLUMN)
        .agg(*(F.count_if(name).alias(name) for name in count_columns))
    )


@job
def merge_touched_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed into a month-partitioned copy of the reports and return row count changes per partition."""
    store = MonthlyReports(spark, resolve_output_folder(spark, target))
    _, latest_reports = run_concurrently(
        spark,
        lambda: store.fill(read_stored(spark, data_dir, (REPORT, LOCATION))),
        lambda: materialize(get_latest_reports(read_table(spark, data_dir, FEED))),
    )
    counts_before = store.folder_sizes(store.latest, "rows_before")
    month_stats = store.merge(latest_reports)
    return (
        counts_before.join(month_stats, MONTH_COLUMN, "full")
        .join(store.folder_sizes(store.latest, "rows_after"), MONTH_COLUMN, "full")
        .withColumn("touched", F.isnotnull("moved_in"))
        .fillna(0)
    )
