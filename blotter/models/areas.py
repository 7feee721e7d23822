"""Predict police areas from coordinates by majority vote over a multi-resolution grid.

The area map is a DataFrame, so it scales with the data. Each point gets the area of its highest-confidence
block: a large one in an area's interior, which is robust to mislabelled reports, or a small one near a boundary.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import is_known_point
from blotter.functions.logic import weighted_mode
from blotter.jobs import job
from blotter.operators.joins import lookup, materialize_if_overestimated
from blotter.schema import REPORT
from blotter.sources.parquet import read_table

TRAINING_CUTOFF = date(2023, 1, 1)

# A cell spans about 50 m north to south. Block widths are in cells; the largest covers the globe.
_CELLS_PER_DEGREE = 2048
_BLOCK_WIDTHS = (1, 4, 16, 64, 256, 1024, 2**20)

_CELL_KEY = ("cell_y", "cell_x")
_BLOCK_KEY = ("width", "block_y", "block_x")


def _with_cell(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {
            "cell_y": F.floor((points.latitude + 90) * _CELLS_PER_DEGREE),
            "cell_x": F.floor((points.longitude + 180) * _CELLS_PER_DEGREE),
        }
    )


def _explode_blocks(cells: DataFrame) -> DataFrame:
    width = F.col("width")
    block_cols = {
        "block_y": F.floor(cells.cell_y / width),
        "block_x": F.floor(cells.cell_x / width),
    }
    return cells.withColumn("width", F.explode(F.lit(list(_BLOCK_WIDTHS)))).withColumns(
        block_cols
    )


def fit_area_map(training: DataFrame) -> DataFrame:
    """Return each block's most frequent `area`, with a `certainty` that increases with its vote share and count."""
    confidence = F.max("votes") / (F.sum("votes") + 0.5)
    return (
        _explode_blocks(_with_cell(training).groupBy(*_CELL_KEY, "area_id_fk").count())
        .groupBy(*_BLOCK_KEY, "area_id_fk")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*_BLOCK_KEY)
        .agg(
            weighted_mode("area_id_fk", "votes").alias("area"),
            confidence.alias("certainty"),
        )
    )


def with_predicted_area(points: DataFrame, area_map: DataFrame) -> DataFrame:
    """Add `predicted_area` to rows with known coordinates. It is null only if `area_map` is empty."""
    gridded_points = _with_cell(points)
    votes = lookup(
        _explode_blocks(gridded_points.select(*_CELL_KEY).distinct()),
        materialize_if_overestimated(area_map),
        _BLOCK_KEY,
    )
    best_area = F.max_by("area", F.struct("certainty", -F.col("width")))
    return lookup(
        gridded_points,
        votes.groupBy(*_CELL_KEY).agg(best_area.alias("predicted_area")),
        _CELL_KEY,
    ).drop(*_CELL_KEY)


def predict_areas(
    reports: DataFrame, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on reports before `training_cutoff` that have an area, and predict it for all other geocoded reports."""
    geocoded = reports.filter(is_known_point())
    is_training = (
        geocoded.area_id_fk.isNotNull() & (geocoded.date_reported < training_cutoff)
    ).eqNullSafe(True)
    predictions = with_predicted_area(
        geocoded.filter(~is_training), fit_area_map(geocoded.filter(is_training))
    )
    return predictions.select(
        REPORT.id, F.col("area_id_fk").alias("recorded_area"), "predicted_area"
    )


@job
def impute_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict police areas from coordinates to impute missing areas and cross-check recorded ones."""
    return predict_areas(read_table(spark, data_dir, REPORT))
