"""Crime frequency by type, area and time, and crime co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import hour_or_unknown
from blotter.jobs import job
from blotter.operators.dimensions import build_bridge_table, extract_dimensions
from blotter.plans.denormalize import with_label
from blotter.schema import CODE_COLUMNS, CRIME, CRIME_COLUMNS, EXTRACT, LINK, REPORT
from blotter.sources.parquet import read_table, read_tables
from blotter.sources.scratch import materialize


def join_crime_links(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Join reports to the bridge table, returning one row per report and linked crime_id."""
    return reports.join(links.select(*LINK.key).toDF(REPORT.id, "crime_id"), REPORT.id)


def count_reports_by_crime(extract: DataFrame) -> DataFrame:
    """Count distinct reports per crime in a flat extract, using the crime dimension derived from it."""
    dimension_rows = extract_dimensions(extract, {CRIME.name: CODE_COLUMNS[CRIME.name]})
    crimes = CRIME.conform(
        dimension_rows.select("code", "description").toDF(*CRIME.columns)
    )
    return (
        build_bridge_table(
            extract, "dr_no", CRIME_COLUMNS, ["dr_no", CRIME.id], distinct=False
        )
        .groupBy(CRIME.id)
        .agg(F.count_distinct("dr_no").alias("n_reports"))
        .join(crimes, CRIME.id)
        .select(*CRIME.columns, "n_reports")
    )


def rank_crimes_by_area_year(
    reports: DataFrame, links: DataFrame, crimes: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` most reported crimes per area and year, with their share of the group's reports."""
    group_cols = ["area_id", "year_occured"]
    area_reports = (
        reports.select(REPORT.id, "area_id_fk", F.year("date_occured"))
        .toDF(REPORT.id, *group_cols)
        .dropna()
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("n_reports"), "crime_id"
    )
    top_crimes = (
        join_crime_links(area_reports, links)
        .groupBy(*group_cols, "crime_id")
        .agg(F.count("*").alias("n_reports"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(area_reports.groupBy(*group_cols).count(), group_cols)
        .withColumn("share", F.col("n_reports") / F.col("count"))
    )
    labelled = with_label(top_crimes, "crime_id", CRIME, crimes)
    return labelled.select(
        *group_cols, "place", "crime_id", "crime_desc", "n_reports", "share"
    )


def count_by_weekday_hour(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Count reports per crime, weekday (Monday is 1) and hour (-1 if unknown), with the share of the crime's total."""
    occurred_at = F.col("date_occured")
    report_times = reports.filter(occurred_at.isNotNull()).select(
        REPORT.id,
        (F.weekday(occurred_at) + 1).alias("weekday_no"),
        hour_or_unknown(occurred_at).alias("hour_of_day"),
    )
    return (
        join_crime_links(report_times, links)
        .groupBy("crime_id", "weekday_no", "hour_of_day")
        .agg(F.count("*").alias("n_reports"))
        .withColumn(
            "share",
            F.col("n_reports")
            / F.sum("n_reports").over(Window.partitionBy("crime_id")),
        )
    )


def compute_crime_cooccurrence(links: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for each pair of crimes that share a report.

    Reports are first aggregated by their set of crimes, so pairs are generated only once per
    distinct set. Set size is bounded by the size of the crime dimension.
    """
    crime_sets = materialize(
        links.groupBy("report_id_fk")
        .agg(F.sort_array(F.collect_set("crime_id_fk")).alias("crimes"))
        .groupBy("crimes")
        .count()
    )
    exploded = crime_sets.select(
        "*", F.posexplode("crimes").alias("position", "crime_a")
    )
    totals = exploded.groupBy("crime_a").agg(F.sum("count").alias("n_a"))
    greater_codes = F.slice("crimes", F.col("position") + 2, F.size("crimes"))
    expected_count = (
        F.col("n_a").cast("double")
        * F.col("n_b")
        / crime_sets.agg(F.sum("count")).scalar()
    )
    return (
        exploded.withColumn("crime_b", F.explode(greater_codes))
        .groupBy("crime_a", "crime_b")
        .agg(F.sum("count").alias("n_both"))
        .join(totals, "crime_a")
        .join(totals.toDF("crime_b", "n_b"), "crime_b")
        .select(
            "crime_a",
            "crime_b",
            "n_both",
            "n_a",
            "n_b",
            (F.col("n_both") / expected_count).alias("lift"),
        )
    )


@job
def reports_by_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per crime directly from the extract, deriving the crime dimension and bridge table."""
    return count_reports_by_crime(read_table(spark, data_dir, EXTRACT))


@job
def top_crimes_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most reported crimes per area and year."""
    return rank_crimes_by_area_year(*read_tables(spark, data_dir, REPORT, LINK, CRIME))


@job
def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each crime by weekday and hour, treating defaulted midnight times as unknown."""
    return count_by_weekday_hour(*read_tables(spark, data_dir, REPORT, LINK))


@job
def crime_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of crimes that are reported together and compute their lift."""
    return compute_crime_cooccurrence(read_table(spark, data_dir, LINK))
