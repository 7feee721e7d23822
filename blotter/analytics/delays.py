"""Statistics on the delay between an incident and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.analytics.crimes import join_crime_links
from blotter.jobs import job
from blotter.schema import LINK, REPORT
from blotter.sources.parquet import read_table, read_tables

PERCENTS = (50, 90, 99)

# The rank error of an approximate percentile is at most the report count divided by this value.
SKETCH_ACCURACY = 2_000


def with_delay(reports: DataFrame) -> DataFrame:
    """Add `delay` in calendar days, dropping reports with a missing date or a negative delay."""
    delay = F.datediff("date_reported", F.col("date_occured").cast("date"))
    return reports.withColumn("delay", delay).filter("delay >= 0")


def exact_delay_percentiles(reports: DataFrame) -> DataFrame:
    """Compute exact delay statistics per area and year from a histogram with one-day bins."""
    group_window = Window.partitionBy("area_id", "year_reported")
    delay, count = F.col("delay"), F.col("count")
    percentiles = (
        F.min(F.when(100 * F.col("up_to") >= percent * F.col("total"), delay)).alias(
            f"p{percent}_days"
        )
        for percent in PERCENTS
    )
    return (
        with_delay(reports)
        .groupBy(
            F.col("area_id_fk").alias("area_id"),
            F.year("date_reported").alias("year_reported"),
            delay,
        )
        .count()
        .withColumns(
            {
                "up_to": F.sum(count).over(group_window.orderBy(delay)),
                "total": F.sum(count).over(group_window),
            }
        )
        .groupBy("area_id", "year_reported")
        .agg(
            F.sum(count).alias("n_reports"),
            (F.sum(delay * count) / F.sum(count)).alias("mean_days"),
            *percentiles,
            F.max(delay).alias("max_days"),
        )
    )


def estimated_delay_percentiles(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Compute approximate delay percentiles per crime using bounded-size sketches."""
    quantiles = F.percentile_approx(
        "delay", [percent / 100 for percent in PERCENTS], SKETCH_ACCURACY
    )
    estimates = (
        quantiles[index].alias(f"p{percent}_days")
        for index, percent in enumerate(PERCENTS)
    )
    by_crime = join_crime_links(with_delay(reports), links).groupBy("crime_id")
    return by_crime.agg(F.count("*").alias("n_reports"), *estimates)


@job
def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact reporting delay percentiles per area and year."""
    return exact_delay_percentiles(read_table(spark, data_dir, REPORT))


@job
def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate reporting delay percentiles per crime type."""
    return estimated_delay_percentiles(*read_tables(spark, data_dir, REPORT, LINK))
