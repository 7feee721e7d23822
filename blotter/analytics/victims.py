"""Victim demographics and weapon use by premises type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.logic import weighted_mode
from blotter.jobs import job
from blotter.plans.denormalize import with_label
from blotter.schema import ARREST_STATUSES, PREMISES, REPORT, WEAPON
from blotter.sources.parquet import read_table, read_tables


def build_victim_cube(reports: DataFrame) -> DataFrame:
    """Aggregate reports by sex, descent and ten-year age band, with all subtotals. Ages <= 0 are unknown.

    `totals` is the grouping id, a bitmask of rolled-up dimensions: 4 for sex, 2 for descent, 1 for age band.
    Reports are pre-aggregated at the finest grain so the cube doesn't expand each one eight times.
    """
    group_cols = ("victim_sex", "victim_decent", "age_band")
    age = F.when(reports.victim_age > 0, reports.victim_age)
    return (
        reports.withColumn("age_band", age - age % 10)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_reports"),
            F.count("weapon_id_fk").alias("n_armed"),
            F.count(age).alias("n_ages"),
            F.sum(age).alias("age_sum"),
        )
        .cube(*group_cols)
        .agg(
            F.grouping_id().cast("int").alias("totals"),
            F.sum("n_reports").alias("n_reports"),
            F.sum("n_armed").alias("n_armed"),
            F.try_divide(F.sum("age_sum"), F.sum("n_ages")).alias("mean_age"),
        )
        .select("totals", *group_cols, "n_reports", "n_armed", "mean_age")
    )


def summarize_weapon_use(
    reports: DataFrame, premises: DataFrame, weapons: DataFrame
) -> DataFrame:
    """Compute the report count, weapon use rate, arrest rate and most common weapon per premises type."""
    n_reports = F.sum("count")
    usage = (
        reports.groupBy(reports.premisis_id_fk.alias("premisis_id"), "weapon_id_fk")
        .agg(
            F.count("*").alias("count"),
            F.count_if(reports.status_code.isin(*ARREST_STATUSES)).alias("n_arrests"),
        )
        .groupBy("premisis_id")
        .agg(
            n_reports.alias("n_reports"),
            (F.sum(F.nvl2("weapon_id_fk", "count", F.lit(0))) / n_reports).alias(
                "armed_share"
            ),
            (F.sum("n_arrests") / n_reports).alias("arrest_share"),
            weighted_mode("weapon_id_fk").alias("top_weapon_id"),
        )
    )
    labelled = with_label(
        with_label(usage, "premisis_id", PREMISES, premises),
        "top_weapon_id",
        WEAPON,
        weapons,
    )
    return labelled.withColumnRenamed("weapon", "top_weapon").select(
        "premisis_id",
        "premisis_desc",
        "n_reports",
        "armed_share",
        "arrest_share",
        "top_weapon_id",
        "top_weapon",
    )


@job
def victim_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by victim sex, descent and age band, with all subtotals."""
    return build_victim_cube(read_table(spark, data_dir, REPORT))


@job
def weapon_use_by_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare premises types by weapon use, most common weapon and arrest rate."""
    return summarize_weapon_use(*read_tables(spark, data_dir, REPORT, PREMISES, WEAPON))
