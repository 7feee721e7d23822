"""Detect stored rows that have different keys but represent the same entity.

Neither search uses pairwise comparison. Each group of mutually matching rows is linked to one
representative row, which yields the same connected components with one edge per row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geo import is_known_point
from blotter.functions.text import ascii_upper
from blotter.functions.times import time_slot
from blotter.jobs import job
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup, materialize_if_overestimated
from blotter.operators.sessions import aggregate_time_slots
from blotter.operators.spelling import with_character_deletion_variants
from blotter.schema import LINK, LOCATION, REPORT
from blotter.sources.parquet import read_table, read_tables

SAME_EVENT_COLUMNS = (
    "latitude",
    "longitude",
    "victim_age",
    "victim_sex",
    "victim_decent",
    "crime_id_fk",
)
SAME_EVENT_GAP = timedelta(minutes=30)


def cluster_locations_by_spelling(locations: DataFrame) -> DataFrame:
    """Return the cluster_id and cluster_size of each location with a non-null name.

    Ignoring ASCII case and leading or trailing spaces, names match if they are equal or one edit apart.
    The edit must not affect digits, since a different house number is a different location.
    """
    nodes = (
        locations.dropna()
        .select(LOCATION.id, ascii_upper(F.trim(LOCATION.label)))
        .toDF("node", "spelling")
    )
    spellings = nodes.groupBy("spelling").agg(F.min("node").alias("head"))
    exact_edges = lookup(nodes, spellings, "spelling", "inner").select("node", "head")

    # Spellings are distinct, so each partition has at most one per deleted position and character. This
    # ordering puts the unmodified spelling first and makes deletions at the same position adjacent.
    variant_window = Window.partitionBy("remainder").orderBy("position", "head")
    deletion_match = F.when(
        F.first("position").over(variant_window) == 0,
        F.first("head").over(variant_window),
    )
    substitution_match = F.when(
        F.lag("position").over(variant_window) == F.col("position"),
        F.lag("head").over(variant_window),
    )
    fuzzy_edges = with_character_deletion_variants(
        spellings, "spelling", keep_digits=True
    ).select("head", F.coalesce(deletion_match, substitution_match))

    return nodes.join(
        connected_components(exact_edges.union(fuzzy_edges)), "node", "left"
    ).select(
        F.col("node").alias(LOCATION.id),
        F.coalesce("component", "node").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def cluster_reports_by_event(
    reports: DataFrame, links: DataFrame, max_gap: timedelta = SAME_EVENT_GAP
) -> DataFrame:
    """Cluster reports that share coordinates, victim attributes and a crime, at most `max_gap` apart.

    All reports of an event within a time slot of width `max_gap` match, so they are pre-aggregated.
    This avoids extra cost for an event that a faulty load has duplicated many times.
    """
    eligible_reports = reports.filter(F.isnotnull("date_occured") & is_known_point())
    report_crimes = eligible_reports.join(
        links.withColumnRenamed("report_id_fk", REPORT.id), REPORT.id
    )
    slot_input = report_crimes.withColumns(
        {"head": F.col(REPORT.id), "n_reports": F.lit(1)}
    )
    slot_stats = aggregate_time_slots(
        slot_input,
        SAME_EVENT_COLUMNS,
        "date_occured",
        max_gap,
        {"head": F.min, "n_reports": F.sum},
    )

    event_window = Window.partitionBy(*SAME_EVENT_COLUMNS).orderBy("started_at")
    is_within_gap = (
        F.col("started_at") - F.lag("ended_at").over(event_window) <= max_gap
    )
    matched_slots = (
        slot_stats.withColumn(
            "previous_head", F.when(is_within_gap, F.lag("head").over(event_window))
        )
        .filter("n_reports > 1 OR previous_head IS NOT NULL")
        .select(
            _event_slot_join_key("started_at", max_gap),
            F.coalesce("previous_head", "head").alias("head"),
        )
    )
    report_slots = report_crimes.select(
        REPORT.id, _event_slot_join_key("date_occured", max_gap)
    )
    edges = lookup(
        report_slots,
        materialize_if_overestimated(matched_slots),
        "event_and_slot",
        "inner",
    ).select(REPORT.id, "head")
    return connected_components(edges).toDF(REPORT.id, "cluster_id", "cluster_size")


def _event_slot_join_key(time_col: str, slot_width: timedelta) -> Column:
    """Build a null-safe join key from the event columns and time slot."""
    return F.struct(
        *SAME_EVENT_COLUMNS, time_slot(F.col(time_col), slot_width).alias("slot")
    ).alias("event_and_slot")


@job
def location_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored addresses that are misspellings of one another, which cleansing does not merge."""
    return cluster_locations_by_spelling(read_table(spark, data_dir, LOCATION))


@job
def duplicate_report_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were filed under multiple report numbers."""
    return cluster_reports_by_event(*read_tables(spark, data_dir, REPORT, LINK))
