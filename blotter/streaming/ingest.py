"""Streaming ingestion into tables with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.concurrency import map_concurrently
from blotter.jobs import job
from blotter.operators.dedupe import deduplicate_stream
from blotter.plans.cleanse import cleanse
from blotter.schema import CSV_LINES, EXTRACT, FEED, Table
from blotter.sources.csv_archive import restore_files
from blotter.sources.csv_layout import HEADER, CsvFiles
from blotter.sources.csv_lines import (
    BAD_LINES,
    REJECTED_FILES,
    read_files,
    get_rejected_files,
)
from blotter.sources.parquet import read_table
from blotter.sources.scratch import resolve_output_folder
from blotter.sources.store import Draft, TableStore
from blotter.streaming.runner import (
    make_idempotent_batch_writer,
    split_into_batches,
    replay_feed,
    start,
)

FILES_PER_BATCH = 1000


class IngestedFiles(TableStore):
    """Store for `cleansed` (valid records with file_name) and the quarantine tables BAD_LINES and REJECTED_FILES."""

    def __init__(self, spark: SparkSession, root: str):
        self.cleansed = Table(
            "cleansed",
            {"file_name": "string", **dict(cleanse(EXTRACT.empty(spark)).dtypes)},
        )
        super().__init__(spark, root, (self.cleansed, BAD_LINES, REJECTED_FILES))

    def add(self, uris_df: DataFrame) -> Draft:
        files = CsvFiles.at(self.spark, [uri for (uri,) in uris_df.collect()])
        valid_df, malformed_df = read_files(self.spark, files)
        tables = {
            self.cleansed: cleanse(valid_df),
            BAD_LINES: malformed_df,
            REJECTED_FILES: get_rejected_files(self.spark, files),
        }
        draft = self.draft()
        map_concurrently(
            self.spark, tables, lambda table: draft.append(table, tables[table])
        )
        return draft


def start_csv_ingest(
    spark: SparkSession, input_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Watch `input_dir` and ingest each CSV file once, using its own header, into the IngestedFiles at `folder`."""
    store = IngestedFiles(spark, folder)
    # The stream is only used for file discovery. The content column isn't selected, so it is never loaded.
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    files_df = reader.load(
        input_dir,
        schema="path string, modificationTime timestamp, length bigint, content binary",
    )
    return start(
        files_df.select("_metadata.file_path").writeStream.foreachBatch(
            make_idempotent_batch_writer(store, store.add)
        ),
        folder,
        every,
    )


def summarize_ingested_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ingested file's valid and malformed line counts, distinct report count and report date range."""
    store = IngestedFiles(spark, folder)
    return (
        store.read(store.cleansed)
        .unionByName(store.read(BAD_LINES), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("reason")).alias("n_good"),
            F.count("reason").alias("n_bad"),
            F.count_distinct("dr_no").alias("n_reports"),
            F.min("date_reported").alias("first_reported"),
            F.max("date_reported").alias("last_reported"),
        )
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate the stream by change_id, keeping the first occurrence.

    Changes and their duplicates can arrive arbitrarily late, so there is no watermark: the state
    store retains every change_id, but no other columns.
    """
    return deduplicate_stream(changes, ["change_id"])


def start_change_log(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated changes, with all their columns, to the change_log table in `folder`."""
    writer = (
        deduplicate_changes(changes)
        .writeStream.format("parquet")
        .option("path", f"{folder}/change_log")
    )
    return start(writer, folder, every)


@job
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest a download's files as they arrive in a watched folder, across restarts, and summarize each file."""
    folder = resolve_output_folder(spark, target)
    input_dir = f"{folder}/inbox"
    for lines_df in split_into_batches(
        read_table(spark, data_dir, CSV_LINES), F.hash("file_name")
    ):
        restore_files(lines_df, input_dir, HEADER)
        start_csv_ingest(spark, input_dir, folder).awaitTermination()
    return summarize_ingested_files(spark, folder)


@job
def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate an at-least-once feed into a change log with one row per change."""
    folder = replay_feed(read_table(spark, data_dir, FEED), target, start_change_log)
    change_log_df = spark.read.schema(FEED.ddl).parquet(f"{folder}/change_log")
    return change_log_df.select(
        "change_id", "load_no", "published_at", "dr_no", "status"
    )
