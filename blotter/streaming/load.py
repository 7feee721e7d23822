"""Upsert a stream of new and corrected reports into a warehouse.

Only the IDs of new addresses depend on batching or arrival order: reports take their values from the highest
change_id, codes added by the stream take the maximum description, and addresses and links are append-only.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.jobs import job
from blotter.plans.cleanse import TOO_LONG_ROWS, get_accepted_rows, too_long_rows
from blotter.plans.denormalize import get_reports_with_crime_ids
from blotter.plans.normalize import build_crime_links, locations_after, normalize
from blotter.plans.warehouse import APPLIED_CHANGES, COMPACTION, LINK_BY_PAIR, Warehouse
from blotter.schema import (
    CODE_TABLES,
    CRIME,
    CRIME_COLUMNS,
    FEED,
    LINK,
    LOCATION,
    REPORT,
    Table,
    Tables,
)
from blotter.sources.parquet import read_table
from blotter.sources.ranges import TouchedRanges
from blotter.sources.scratch import materialize
from blotter.sources.store import Draft, Version
from blotter.streaming.runner import make_idempotent_batch_writer, replay_feed, start


def _resolve_code_descriptions(
    table: Table, incoming_df: DataFrame, current_df: DataFrame, base: DataFrame
) -> DataFrame:
    """Return each incoming code with its description from `base`, falling back to the maximum seen by the stream."""
    candidates_df = incoming_df.join(base, table.id, "anti").union(
        current_df.join(incoming_df, table.id, "semi")
    )
    return candidates_df.groupBy(table.id).agg(F.max(table.label).alias(table.label))


def _build_links_for_all_versions(
    changes_df: DataFrame, known_crimes_df: DataFrame
) -> DataFrame:
    """Link each row to its known crimes and its own primary crime, so links don't depend on other rows' arrival."""
    versions_df = changes_df.filter("dr_no IS NOT NULL").withColumnRenamed(
        "dr_no", REPORT.id
    )
    primary_links_df = versions_df.filter(
        F.array_contains(F.array(*CRIME_COLUMNS), versions_df.crm_cd)
    ).select(REPORT.id, "crm_cd")
    return (
        build_crime_links(versions_df, known_crimes_df)
        .union(primary_links_df)
        .distinct()
    )


def merge_changes(warehouse: Warehouse, base: Tables, batch: DataFrame) -> Draft:
    """Return a draft that merges raw feed rows, skipping reports that are no newer than the stored version."""
    # Materialize to Parquet, because a micro-batch has no size statistics and doesn't support column pruning.
    changes_df = materialize(batch, warehouse.spark)
    accepted_df = get_accepted_rows(changes_df)
    updates = normalize(
        accepted_df,
        locations_after(warehouse.highest_location_id, warehouse.read(LOCATION)),
        "change_id",
    )
    for table in CODE_TABLES:
        updates[table] = _resolve_code_descriptions(
            table, updates[table], warehouse.read(table), base[table]
        )

    report_ids_df = changes_df.select(changes_df.dr_no.alias(REPORT.id)).dropna()
    applied_df = TouchedRanges(warehouse, APPLIED_CHANGES, report_ids_df).rows
    joined_df = updates[REPORT].join(
        applied_df.withColumnRenamed("change_id", "applied"), REPORT.id, "left"
    )
    updates[REPORT] = updates[APPLIED_CHANGES] = joined_df.filter(
        "applied IS NULL OR change_id > applied"
    )
    updates[LINK] = _build_links_for_all_versions(accepted_df, base[CRIME])

    quarantined = {TOO_LONG_ROWS: too_long_rows(changes_df, "stream")}
    return warehouse.merge(
        updates,
        LINK_BY_PAIR,
        quarantined,
        known={REPORT: applied_df, CRIME: base[CRIME]},
    )


def _get_last_non_streaming_version(warehouse: Warehouse) -> Version:
    """Return the latest version published by a copy, batch load, truncation or maintenance other than compaction."""
    non_streaming_df = warehouse.log().filter(
        F.isnull("facts.batch_no") & (F.col("label") != COMPACTION)
    )
    return warehouse.version(non_streaming_df.agg(F.max("number")).first()[0])


def start_load(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of raw feed rows into the warehouse. Known codes come from the last non-streaming version."""
    version = _get_last_non_streaming_version(warehouse)
    base = {table: warehouse.read(table, version) for table in CODE_TABLES}
    sink = make_idempotent_batch_writer(
        warehouse, partial(merge_changes, warehouse, base)
    )
    return start(changes.writeStream.foreachBatch(sink), warehouse.root, every)


def get_current_reports(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's reports with their address, crime_ids and last applied change_id, if any."""
    reports_df = get_reports_with_crime_ids(warehouse.tables(), distinct=True)
    return reports_df.join(warehouse.read(APPLIED_CHANGES), REPORT.id, "left")


@job
def stream_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed into a copy of the stored tables, across restarts, keeping each report's latest version."""

    def start_query(changes: DataFrame, folder: str) -> StreamingQuery:
        return start_load(changes, Warehouse.copy_of(spark, data_dir, folder))

    return get_current_reports(
        Warehouse(
            spark, replay_feed(read_table(spark, data_dir, FEED), target, start_query)
        )
    )
