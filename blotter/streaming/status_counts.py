"""Streaming case counts by area and status.

A correction must retract its report from one group and add it to another, which a streaming
aggregation can't do. Instead, a range-partitioned state table tracks each report's current group. Each
micro-batch reads only the affected key ranges and commits them together with the updated counts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.concurrency import run_concurrently
from blotter.jobs import job
from blotter.operators.dedupe import deduplicate_by_key
from blotter.operators.merge import upsert
from blotter.schema import FEED, Table
from blotter.sources.parquet import read_table
from blotter.sources.ranges import TouchedRanges
from blotter.sources.scratch import materialize
from blotter.sources.store import Draft, TableStore
from blotter.streaming.runner import make_idempotent_batch_writer, replay_feed, start

STATUS_COUNTS = Table(
    "status_counts", {"area": "bigint", "status": "string", "n_reports": "bigint"}
)
COUNTED_REPORTS = Table(
    "counted",
    {"dr_no": "bigint", "change_id": "bigint", "area": "bigint", "status": "string"},
    ("dr_no",),
)


def _update_status_counts(store: TableStore, batch: DataFrame) -> Draft:
    updates_df = materialize(
        deduplicate_by_key(batch, COUNTED_REPORTS.key, "change_id"), store.spark
    )
    touched_ranges = TouchedRanges(store, COUNTED_REPORTS, updates_df.select("dr_no"))
    previous_df = touched_ranges.rows.join(updates_df, "dr_no", "semi")
    latest_df = deduplicate_by_key(
        previous_df.unionByName(updates_df), COUNTED_REPORTS.key, "change_id"
    )
    deltas_df = previous_df.select("area", "status", F.lit(-1)).union(
        latest_df.select("area", "status", F.lit(1))
    )
    counts_df = (
        store.read(STATUS_COUNTS)
        .union(deltas_df)
        .groupBy("area", "status")
        .agg(F.sum("n_reports").alias("n_reports"))
    )
    draft = store.draft()
    run_concurrently(
        store.spark,
        lambda: touched_ranges.replace(
            draft,
            upsert(touched_ranges.rows, latest_df, COUNTED_REPORTS.key, check=False),
        ),
        lambda: draft.replace(STATUS_COUNTS, counts_df.filter("n_reports > 0")),
    )
    return draft


def start_status_counts(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that commits updated counts to `folder` after each micro-batch; see `status_counts`."""
    store = TableStore(changes.sparkSession, folder, [STATUS_COUNTS, COUNTED_REPORTS])
    valid_changes_df = changes.filter("dr_no IS NOT NULL").select(
        *COUNTED_REPORTS.columns
    )
    return start(
        valid_changes_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(store, partial(_update_status_counts, store))
        ),
        folder,
        every,
    )


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed counts."""
    return TableStore(spark, folder, [STATUS_COUNTS, COUNTED_REPORTS]).read(
        STATUS_COUNTS
    )


@job
def stream_status_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain case counts by area and status, reassigning a case when a correction changes either column."""
    feed_df = read_table(spark, data_dir, FEED).select(
        "load_no", *COUNTED_REPORTS.columns
    )
    return status_counts(spark, replay_feed(feed_df, target, start_status_counts))
