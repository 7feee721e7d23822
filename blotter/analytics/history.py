"""Reconstruct the history that upserts overwrite, using the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.jobs import job
from blotter.operators.periods import build_validity_periods
from blotter.operators.reshape import stack
from blotter.schema import FEED, OPEN_STATUS, Table
from blotter.sources.parquet import read_table, write_table
from blotter.sources.scratch import resolve_output_folder

STATUS_HISTORY = Table(
    "status_history",
    {
        "dr_no": "bigint",
        "period_no": "int",
        "status": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "n_changes": "bigint",
    },
    key=("dr_no", "period_no"),
)


def build_status_periods(feed: DataFrame) -> DataFrame:
    """Build each report's status validity periods in change order. The current period has a null valid_to."""
    changes = (
        feed.filter("dr_no IS NOT NULL")
        .select("dr_no", "change_id", "status", "published_at")
        .distinct()
    )
    return build_validity_periods(
        changes, key="dr_no", order="change_id", value="status", time="published_at"
    )


def compute_month_end_backlog(feed: DataFrame) -> DataFrame:
    """Count total and open reports per area as of the end of each month with published changes.

    To avoid replicating reports into every later month, each state change decrements the old
    state's count and increments the new one's. The backlog is the running sum of these deltas.
    """
    changes = feed.withColumn("month_start", F.trunc("published_at", "month"))
    area_window = Window.partitionBy("area").orderBy("month_start")
    since, until = F.col("since"), F.col("until")
    months_in_period = F.filter(
        "months", lambda month: (month >= since) & (until.isNull() | (month < until))
    )
    return (
        _compute_monthly_deltas(changes)
        .select(
            "area",
            F.col("month_start").alias("since"),
            F.lead("month_start").over(area_window).alias("until"),
            F.sum("arrived").over(area_window).alias("n_reports"),
            F.sum("opened").over(area_window).alias("n_open"),
        )
        .filter("n_reports > 0")
        .withColumn("months", changes.agg(F.collect_set("month_start")).scalar())
        .select(
            F.explode(months_in_period).alias("month_start"),
            "area",
            "n_reports",
            "n_open",
        )
    )


def _compute_monthly_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change in reports (`arrived`) and open cases (`opened`) per month_start and area."""
    is_open = F.col("status").eqNullSafe(OPEN_STATUS).cast("int")
    report_window = Window.partitionBy("dr_no").orderBy("month_start")
    return (
        changes.filter("dr_no IS NOT NULL")
        .groupBy("dr_no", "month_start")
        .agg(
            F.max(F.struct("change_id", "area", is_open.alias("is_open"))).alias(
                "newest"
            )
        )
        .withColumn("current", F.max("newest").over(report_window))
        .withColumn("former", F.lag("current").over(report_window))
        .select(
            "month_start",
            stack(["state", "sign"], [(F.col("current"), 1), (F.col("former"), -1)]),
        )
        .filter("state IS NOT NULL")
        .groupBy("month_start", "state.area")
        .agg(
            F.sum("sign").alias("arrived"),
            F.sum(F.col("sign") * F.col("state.is_open")).alias("opened"),
        )
    )


@job
def report_status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table of each report's status."""
    return write_table(
        build_status_periods(read_table(spark, data_dir, FEED)),
        resolve_output_folder(spark, target),
        STATUS_HISTORY,
    )


@job
def backlog_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct month-end counts of total and open cases per area from the change feed."""
    return compute_month_end_backlog(read_table(spark, data_dir, FEED))
