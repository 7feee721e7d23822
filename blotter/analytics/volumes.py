"""Report volumes per area over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.jobs import job
from blotter.operators.joins import materialize_if_overestimated
from blotter.plans.denormalize import with_label
from blotter.schema import AREA, REPORT, Table
from blotter.sources.parquet import read_table, read_tables, write_table
from blotter.sources.scratch import resolve_output_folder

# A sketch of 2**14 buckets takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14
LOCATION_SKETCHES = Table(
    "location_sketches",
    {
        "area_id": "bigint",
        "year_occured": "int",
        "n_reports": "bigint",
        "sketch": "binary",
    },
)


def _area_counts(reports: DataFrame, period: Column) -> DataFrame:
    valid_reports = reports.filter(
        "area_id_fk IS NOT NULL AND date_occured IS NOT NULL"
    )
    return valid_reports.groupBy(valid_reports.area_id_fk.alias("area_id"), period).agg(
        F.count("*").alias("n_reports")
    )


def daily_counts(reports: DataFrame) -> DataFrame:
    """Count reports per area_id and day_occured, omitting days with no reports."""
    return _area_counts(reports, reports.date_occured.cast("date").alias("day_occured"))


def compute_monthly_trend(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute zero-filled monthly counts per area, with a rolling 12-month total and year-over-year ratio."""
    counts = materialize_if_overestimated(
        _area_counts(reports, F.trunc("date_occured", "month").alias("month_start"))
    )
    calendar = counts.agg(
        F.sequence(
            F.min("month_start"), F.max("month_start"), F.expr("INTERVAL 1 MONTH")
        )
    )
    area_window = Window.partitionBy("area_id").orderBy("month_start")
    return (
        with_label(counts.select("area_id").distinct(), "area_id", AREA, areas)
        .withColumn("calendar", calendar.scalar())
        .select("area_id", "area_name", F.explode("calendar").alias("month_start"))
        .join(counts, ["area_id", "month_start"], "left")
        .fillna(0, "n_reports")
        .withColumn(
            "n_last_12",
            F.sum("n_reports").over(area_window.rowsBetween(-11, Window.currentRow)),
        )
        .withColumn("n_year_before", F.lag("n_reports", 12).over(area_window))
        .withColumn("year_ratio", F.try_divide("n_reports", "n_year_before"))
    )


def detect_spikes(
    reports: DataFrame,
    baseline_days: int = 28,
    min_ratio: int = 3,
    min_reports: int = 3,
) -> DataFrame:
    """Find days when an area reaches `min_reports` and `min_ratio` times its mean over the prior `baseline_days`."""
    counts = materialize_if_overestimated(daily_counts(reports))
    baseline_window = (
        Window.partitionBy("area_id")
        .orderBy(F.unix_date("day_occured"))
        .rangeBetween(-baseline_days, -1)
    )
    n_reports = F.col("n_reports")
    n_before = F.col("n_before")
    return (
        counts.withColumn(
            "n_before", F.coalesce(F.sum(n_reports).over(baseline_window), F.lit(0))
        )
        .filter(
            F.datediff("day_occured", counts.agg(F.min("day_occured")).scalar())
            >= baseline_days
        )
        .filter(
            (n_reports >= min_reports)
            & (baseline_days * n_reports >= min_ratio * n_before)
        )
        .withColumn("ratio", F.try_divide(baseline_days * n_reports, n_before))
    )


def location_sketches(reports: DataFrame) -> DataFrame:
    """Compute the report count and a HyperLogLog sketch of locations per area and year."""
    return (
        reports.dropna(subset=["area_id_fk", "date_occured", "location_id_fk"])
        .groupBy(
            reports.area_id_fk.alias("area_id"),
            F.year("date_occured").alias("year_occured"),
        )
        .agg(
            F.count("*").alias("n_reports"),
            F.hll_sketch_agg("location_id_fk", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_locations(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct locations per area and year, with all subtotals."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    subtotals = sketches.cube("area_id", "year_occured")
    return subtotals.agg(
        F.sum("n_reports").alias("n_reports"), estimate.alias("approx_locations")
    )


@job
def area_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly reports per area, with a rolling 12-month total and year-over-year ratio."""
    return compute_monthly_trend(*read_tables(spark, data_dir, REPORT, AREA))


@job
def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in an area's daily report volume, which may indicate real events or faulty loads."""
    return detect_spikes(read_table(spark, data_dir, REPORT))


@job
def approx_distinct_locations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write mergeable sketches per area and year and use them to estimate distinct location counts."""
    sketches = location_sketches(read_table(spark, data_dir, REPORT))
    return estimate_distinct_locations(
        write_table(sketches, resolve_output_folder(spark, target), LOCATION_SKETCHES)
    )
