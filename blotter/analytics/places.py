"""Detect repeat incidents at the same address and geographic hotspots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import is_known_point
from blotter.jobs import job
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup
from blotter.operators.sessions import sessionize
from blotter.schema import LOCATION, REPORT
from blotter.sources.parquet import read_table, read_tables
from blotter.sources.scratch import materialize

EPISODE_GAP = timedelta(hours=168)
CELLS_PER_DEGREE = 200


def find_episodes(
    reports: DataFrame, locations: DataFrame, gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize by location into episodes of two or more reports, each at most `gap` after the previous one."""
    events = reports.dropna(subset=["location_id_fk", "date_occured"]).select(
        F.col("location_id_fk").alias("location_id"),
        "date_occured",
        F.lit(1).alias("n_reports"),
        F.isnotnull("weapon_id_fk").cast("int").alias("n_armed"),
    )
    sessions = sessionize(
        events,
        ["location_id"],
        "date_occured",
        gap,
        {"n_reports": F.sum, "n_armed": F.sum},
    )
    # A location has at most one episode per gap interval, so this join has no hot keys.
    return (
        sessions.filter("n_reports > 1")
        .join(
            locations.withColumnRenamed(LOCATION.id, "location_id"),
            "location_id",
            "left",
        )
        .select(
            "location_id",
            "started_at",
            "ended_at",
            "location_name",
            "n_reports",
            "n_armed",
        )
    )


def _find_dense_cells(reports: DataFrame, cells_per_degree: int) -> DataFrame:
    cell_y, cell_x = (
        F.floor(reports[axis] * cells_per_degree).cast("int")
        for axis in ("latitude", "longitude")
    )
    cells = materialize(
        reports.filter(is_known_point())
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(F.count("*").alias("n_reports"))
    )
    n_reports, n_cells = cells.agg(F.sum("n_reports"), F.count("*")).first()
    return cells.filter(cells.n_reports > (n_reports // n_cells if n_cells else 0))


def find_dense_regions(
    reports: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Find grid cells with more reports than the average non-empty cell and group adjacent ones into regions."""
    # Node ids are row-major. The row width exceeds 360 degrees so that neighbour offsets don't wrap around.
    width = 400 * cells_per_degree
    dense_cells = _find_dense_cells(reports, cells_per_degree)
    dense_cells = dense_cells.withColumn(
        "node", dense_cells.cell_y.cast("bigint") * width + dense_cells.cell_x
    )
    forward_neighbours = F.array(
        *(F.col("node") + offset for offset in (1, width - 1, width, width + 1))
    )
    edges = (
        dense_cells.select("node", F.explode(forward_neighbours))
        .toDF("origin", "node")
        .join(dense_cells, "node", "semi")
    )

    labelled = dense_cells.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.select(
            *dense_cells.columns, F.coalesce("component", "node").alias("region")
        )
    )
    regions = labelled.groupBy("region").agg(
        F.min("cell_y").alias("region_y"),
        F.min_by("cell_x", "node").alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("n_reports").alias("region_reports"),
    )
    return lookup(labelled, regions, "region").drop("region", "node")


@job
def repeat_location_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of repeat incidents at the same address, with at most a week between reports."""
    return find_episodes(*read_tables(spark, data_dir, REPORT, LOCATION))


@job
def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots by clustering grid cells with high report counts into contiguous regions."""
    return find_dense_regions(read_table(spark, data_dir, REPORT))
