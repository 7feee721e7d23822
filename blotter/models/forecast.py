"""Forecast daily report counts per area as a baseline level times weekday and month seasonal factors.

A single area has too few daily reports to estimate its seasonality, so the factors are fitted on
citywide counts. The level is exponentially weighted towards recent days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.analytics.volumes import daily_counts
from blotter.jobs import job
from blotter.schema import REPORT
from blotter.sources.parquet import read_table
from blotter.sources.scratch import materialize

FIRST_FORECAST_DAY = date(2023, 9, 1)
HORIZON_DAYS = 28
HALF_LIFE_DAYS = 365
SPIKE_FACTOR = 5

# Pseudocount, in reports, that shrinks each seasonal factor towards 1.
_PRIOR_REPORTS = 200


def _fit_seasonal_factor(daily_totals: DataFrame) -> Column:
    """Fit the combined weekday and month factor and return it as an expression on `day`.

    `daily_totals` must contain the citywide count `n` for every training day.
    """
    # The zero-based position and period of each seasonal cycle.
    seasonalities = (F.weekday("day"), 7), (F.month("day") - 1, 12)
    by_position = daily_totals.groupBy(*(position for position, _ in seasonalities))
    seasonal_totals = by_position.agg(
        F.sum("n").alias("n"), F.count("*").alias("n_days")
    ).collect()
    daily_mean = sum(row.n for row in seasonal_totals) / max(
        1, sum(row.n_days for row in seasonal_totals)
    )

    factor = F.lit(1.0)
    for index, (position, period) in enumerate(seasonalities):
        observed, expected = [_PRIOR_REPORTS] * period, [_PRIOR_REPORTS] * period
        for row in seasonal_totals:
            observed[row[index]] += row.n
            expected[row[index]] += row.n_days * daily_mean
        factor *= F.lit(
            [
                n_observed / n_expected
                for n_observed, n_expected in zip(observed, expected)
            ]
        )[position]
    return factor


def forecast_volume(
    reports: DataFrame,
    start_date: date = FIRST_FORECAST_DAY,
    horizon_days: int = HORIZON_DAYS,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Return `n_forecast` and `n_actual` per area and `forecast_day`, training only on days before `start_date`.

    Daily training counts are capped at `spike_factor` times the area's mean over days with reports, so
    an outlier such as a riot or a faulty load doesn't inflate the forecast.
    """
    counts = materialize(daily_counts(reports).toDF("area_id", "day", "n"))
    outlier_cap = spike_factor * F.avg("n").over(Window.partitionBy("area_id"))
    training = counts.filter(counts.day < start_date).withColumn(
        "n", F.least("n", outlier_cap)
    )
    training_days = F.sequence("earliest", F.lit(start_date - timedelta(days=1)))
    date_spine = training.agg(F.min("day").alias("earliest")).select(
        F.explode(training_days).alias("day")
    )
    daily_totals = (
        training.select("day", "n")
        .union(date_spine.select("day", F.lit(0)))
        .groupBy("day")
        .agg(F.sum("n").alias("n"))
    )

    seasonal_factor = _fit_seasonal_factor(daily_totals)
    decay_weight = F.pow(0.5, F.datediff(F.lit(start_date), "day") / HALF_LIFE_DAYS)
    exposure = date_spine.agg(F.sum(decay_weight * seasonal_factor)).scalar()
    forecast_days = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=horizon_days - 1))
    )
    return (
        training.groupBy("area_id")
        .agg(F.sum(decay_weight * F.col("n")).alias("recent"))
        .withColumn("day", F.explode(forecast_days))
        .join(counts, ["area_id", "day"], "left")
        .select(
            "area_id",
            F.col("day").alias("forecast_day"),
            F.zeroifnull("n").alias("n_actual"),
            (F.col("recent") / exposure * seasonal_factor).alias("n_forecast"),
        )
    )


@job
def forecast_area_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily report counts per area for the first four weeks of September 2023, alongside the actuals."""
    return forecast_volume(read_table(spark, data_dir, REPORT))
