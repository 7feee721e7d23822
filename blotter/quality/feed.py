"""Data quality checks for feed deliveries before they are merged."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import as_text
from blotter.jobs import job
from blotter.operators.joins import lookup, materialize_if_overestimated
from blotter.schema import FEED, REPORT
from blotter.sources.parquet import read_table, read_tables

DRIFT_COLUMNS = (
    "area",
    "crm_cd",
    "premis_cd",
    "weapon_used_cd",
    "status",
    "vict_sex",
    "vict_descent",
)


def _deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Return one row per change, with its original row count in `count`."""
    return feed.groupBy("load_no", "dr_no", "change_id").count()


def _aggregate_by_load_and_report(changes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute n_changes, newest_change and newest_before (from prior loads) per load and report.

    Aggregating first limits each window partition to one row per load.
    """
    prior_loads_window = (
        Window.partitionBy("dr_no")
        .orderBy("load_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        changes.groupBy("load_no", "dr_no")
        .agg(
            F.count("*").alias("n_changes"),
            F.max("change_id").alias("newest_change"),
            *extra_aggs,
        )
        .withColumn("newest_before", F.max("newest_change").over(prior_loads_window))
    )


def find_duplicate_merge_keys(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """Find reports with multiple changes in one load and classify each as a double insert or update."""
    failure_type = F.when(
        F.isnull(REPORT.id) & F.isnull("newest_before"), "double_insert"
    ).otherwise("double_update")
    return (
        _aggregate_by_load_and_report(_deduplicate_changes(feed))
        .filter("dr_no IS NOT NULL AND n_changes > 1")
        .join(reports, F.col("dr_no") == F.col(REPORT.id), "left")
        .select(
            "load_no",
            "dr_no",
            "n_changes",
            "newest_change",
            failure_type.alias("failure"),
        )
    )


def _high_water_mark(feed: DataFrame) -> Column:
    """Return the maximum change_id across all loads before each row's load, or null for the first load."""
    max_change_by_load = dict(
        sorted(feed.groupBy("load_no").max("change_id").collect())
    )
    load_numbers = list(max_change_by_load)[1:]
    high_water_marks = list(accumulate(max_change_by_load.values(), max))[:-1]
    marks_by_load = F.map_from_arrays(
        F.lit(load_numbers).cast("array<int>"),
        F.lit(high_water_marks).cast("array<bigint>"),
    )
    return marks_by_load[F.col("load_no")]


def summarize_late_arrivals(feed: DataFrame) -> DataFrame:
    """Count each load's rows, changes, late-arriving changes, reports and reports with only stale changes."""
    is_late = F.col("change_id") < _high_water_mark(feed)
    is_stale = F.isnotnull("dr_no") & (F.col("newest_change") < F.col("newest_before"))
    return (
        _aggregate_by_load_and_report(
            _deduplicate_changes(feed),
            F.sum("count").alias("n_rows"),
            F.count_if(is_late).alias("n_late"),
        )
        .groupBy("load_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_changes", "n_late")),
            F.count("dr_no").alias("n_reports"),
            F.count_if(is_stale).alias("n_set_back"),
        )
    )


def drift(feed: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Measure distribution drift per load and column against all prior loads. Null counts as a value.

    `drift` is the total variation distance: the fraction of the load's changes that would need a
    different value to match the prior distribution. It is null for the first load. `n_new_values`
    counts the values not seen in any prior load.
    """
    prior_loads_window = Window.orderBy("load_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    value_counts = materialize_if_overestimated(
        feed.select("change_id", "load_no", *columns)
        .distinct()
        .unpivot(
            "load_no",
            [as_text(name).alias(name) for name in columns],
            "column_name",
            "value",
        )
        .groupBy("load_no", "column_name", "value")
        .count()
    )
    totals = (
        value_counts.groupBy("load_no", "column_name")
        .agg(F.sum("count").alias("n_changes"))
        .withColumn(
            "n_earlier",
            F.sum("n_changes").over(prior_loads_window.partitionBy("column_name")),
        )
    )
    frequency_diff = F.col("count") / F.col("n_changes") - F.zeroifnull(
        "count_earlier"
    ) / F.col("n_earlier")
    return (
        value_counts.withColumn(
            "count_earlier",
            F.sum("count").over(prior_loads_window.partitionBy("column_name", "value")),
        )
        .transform(lookup, totals, ["load_no", "column_name"], "inner")
        .groupBy("load_no", "column_name", "n_changes")
        .agg(
            F.count_if(F.isnull("count_earlier")).alias("n_new_values"),
            F.sum(F.when(frequency_diff < 0, 0).otherwise(frequency_diff)).alias(
                "drift"
            ),
        )
    )


@job
def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's code distribution drift from prior deliveries, a sign of a faulty export."""
    return drift(read_table(spark, data_dir, FEED))


@job
def merge_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with multiple versions in one delivery, which would fail a plain SQL MERGE."""
    return find_duplicate_merge_keys(*read_tables(spark, data_dir, FEED, REPORT))


@job
def late_changes_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's duplicates, late rows and reports a naive merge would overwrite with stale data."""
    return summarize_late_arrivals(read_table(spark, data_dir, FEED))
