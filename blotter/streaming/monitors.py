"""Streaming monitors for the change feed: activity per area, unknown codes, and bursts of corrections.

Changes can arrive months late and must still be counted, so no monitor drops late data with a watermark.
Each micro-batch writes only the counts, alerts or report key ranges that it changed.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.jobs import job
from blotter.operators.dedupe import deduplicate_stream
from blotter.operators.sessions import merge_spans, aggregate_time_slots
from blotter.plans.denormalize import union_code_tables
from blotter.quality.rules import unpivot_code_references
from blotter.schema import CODE_TABLES, CODE_REFERENCES, FEED, Table, Tables
from blotter.sources.parquet import read_stored, read_table
from blotter.sources.ranges import TouchedRanges
from blotter.sources.scratch import materialize
from blotter.sources.store import Draft, TableStore
from blotter.streaming.ingest import deduplicate_changes
from blotter.streaming.runner import make_idempotent_batch_writer, replay_feed, start

EDIT_SESSION_GAP = timedelta(minutes=30)

AREA_WINDOWS = Table(
    "area_windows",
    {
        "window_start": "timestamp_ntz",
        "area": "bigint",
        "n_changes": "bigint",
        "n_armed": "bigint",
    },
)
ALERTS = Table(
    "alerts",
    {
        "change_id": "bigint",
        "column_name": "string",
        "code": "string",
        "dr_no": "bigint",
        "published_at": "timestamp_ntz",
    },
)
EDIT_SESSIONS = Table(
    "edit_sessions",
    {
        "dr_no": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "n_changes": "bigint",
        "newest_change": "bigint",
    },
    key=("dr_no", "started_at"),
)

_CHANGE_COLUMNS = ("change_id", "dr_no", "published_at")
_WINDOW_INPUT_COLUMNS = ("change_id", "published_at", "area", "weapon_used_cd")
_SESSION_MEASURES = {"n_changes": F.sum, "newest_change": F.max}


def start_area_windows(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count changes per area in seven-day sliding windows that start each midnight; see `area_windows`."""
    counts_df = (
        deduplicate_changes(changes.select(*_WINDOW_INPUT_COLUMNS))
        .groupBy(F.window("published_at", "7 days", "1 day"), "area")
        .agg(
            F.count("*").alias("n_changes"), F.count("weapon_used_cd").alias("n_armed")
        )
        .select(
            F.col("window.start").alias("window_start"), "area", "n_changes", "n_armed"
        )
    )

    def append_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.write.mode("append").parquet(f"{folder}/{AREA_WINDOWS.name}")

    return start(
        counts_df.writeStream.outputMode("update").foreachBatch(append_batch),
        folder,
        every,
    )


def area_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current counts. They never decrease, so the maximum is the latest and batch replays are harmless."""
    updates_df = spark.read.schema(AREA_WINDOWS.ddl).parquet(
        f"{folder}/{AREA_WINDOWS.name}"
    )
    grouped = updates_df.groupBy("window_start", "area")
    return grouped.agg(
        F.max("n_changes").alias("n_changes"), F.max("n_armed").alias("n_armed")
    )


def start_code_alerts(
    changes: DataFrame, folder: str, code_lists: Tables, every: str | None = None
) -> StreamingQuery:
    """Append one alert per change and column whose code isn't in `code_lists`. Only alerts enter the state store."""
    unknown_codes_df = unpivot_code_references(changes, *_CHANGE_COLUMNS).join(
        union_code_tables(code_lists), ["table_name", "code"], "anti"
    )
    alerts_df = deduplicate_stream(
        unknown_codes_df.select(*ALERTS.columns), ["change_id", "column_name"]
    )
    return start(
        alerts_df.writeStream.format("parquet").option(
            "path", f"{folder}/{ALERTS.name}"
        ),
        folder,
        every,
    )


def _extend_sessions(store: TableStore, batch: DataFrame) -> Draft:
    edits_df = batch.withColumns(
        {"n_changes": F.lit(1), "newest_change": batch.change_id}
    )
    spans_df = materialize(
        aggregate_time_slots(
            edits_df, ["dr_no"], "published_at", EDIT_SESSION_GAP, _SESSION_MEASURES
        ),
        store.spark,
    )
    touched_ranges = TouchedRanges(store, EDIT_SESSIONS, spans_df.select("dr_no"))
    combined_spans_df = touched_ranges.rows.join(spans_df, "dr_no", "semi").unionByName(
        spans_df
    )
    sessions_df = merge_spans(
        combined_spans_df, ["dr_no"], EDIT_SESSION_GAP, _SESSION_MEASURES
    )
    draft = store.draft()
    touched_ranges.replace(
        draft,
        touched_ranges.rows.join(spans_df, "dr_no", "anti").unionByName(sessions_df),
    )
    return draft


def start_edit_sessions(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each report's changes. Late changes can extend or merge sessions; see `read_edit_bursts`."""
    store = TableStore(changes.sparkSession, folder, [EDIT_SESSIONS])
    edits_df = deduplicate_changes(
        changes.filter("dr_no IS NOT NULL").select(*_CHANGE_COLUMNS)
    )
    return start(
        edits_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(store, partial(_extend_sessions, store))
        ),
        folder,
        every,
    )


def read_edit_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current sessions with two or more changes, including those still open."""
    return (
        TableStore(spark, folder, [EDIT_SESSIONS])
        .read(EDIT_SESSIONS)
        .filter("n_changes > 1")
    )


@job
def stream_area_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Monitor each area's publishing activity over a seven-day sliding window as the feed streams in."""
    feed_df = read_table(spark, data_dir, FEED).select(
        "load_no", *_WINDOW_INPUT_COLUMNS
    )
    return area_windows(spark, replay_feed(feed_df, target, start_area_windows))


@job
def stream_unknown_codes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert whenever a streamed report uses a code that is missing from the stored code tables."""
    start_query = partial(
        start_code_alerts, code_lists=read_stored(spark, data_dir, CODE_TABLES)
    )
    feed_df = read_table(spark, data_dir, FEED).select(
        "load_no", *_CHANGE_COLUMNS, *CODE_REFERENCES
    )
    folder = replay_feed(feed_df, target, start_query)
    return spark.read.schema(ALERTS.ddl).parquet(f"{folder}/{ALERTS.name}")


@job
def stream_edit_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect bursts of corrections to the same report, at most 30 minutes apart, as the feed streams in."""
    feed_df = read_table(spark, data_dir, FEED).select("load_no", *_CHANGE_COLUMNS)
    return read_edit_bursts(spark, replay_feed(feed_df, target, start_edit_sessions))
