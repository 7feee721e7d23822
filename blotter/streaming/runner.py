"""Helpers to start streaming queries, commit micro-batches exactly once, and replay a table as a stream."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.sources.scratch import resolve_output_folder, scratch_scope
from blotter.sources.store import Draft, TableStore

REPLAY_BATCHES = 3


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query that checkpoints under `folder`.

    A micro-batch runs every `trigger_interval`, such as "5 minutes". Without an interval, the query
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def make_idempotent_batch_writer(
    store: TableStore, build_draft: Callable[[DataFrame], Draft]
) -> Callable[[DataFrame, int], None]:
    """Return a foreachBatch function that commits the result of `build_draft` for each micro-batch.

    The batch ID is committed in the same version as the data, so a batch that Spark replays after
    a failure is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_key = f"stream {store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id > store.latest.progress.get(stream_key, -1):
            with scratch_scope(store.spark):
                draft = build_draft(batch_df)
                draft.publish(
                    f"{stream_key} batch {batch_id}",
                    facts={"batch_no": batch_id},
                    progress={stream_key: batch_id},
                )
        else:
            # Upstream stateful operators only commit their state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return commit_batch


def split_into_batches(
    df: DataFrame, order_col: Column, n_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split `df` into at most `n_batches` consecutive ranges of the non-null integer column `order_col`."""
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    (quantiles,) = (
        df.select(order_col.alias("value"))
        .distinct()
        .agg(F.percentile_approx("value", fractions))
        .first()
    )
    upper_bounds = sorted(set(quantiles or [0]))
    range_conditions = (
        (order_col > low) & (order_col <= high) for low, high in pairwise(upper_bounds)
    )
    return [
        df.filter(condition)
        for condition in (order_col <= upper_bounds[0], *range_conditions)
    ]


def replay_feed(
    feed_df: DataFrame,
    target: str | None,
    start_stream: Callable[[DataFrame, str], StreamingQuery],
) -> str:
    """Replay the feed through a file source in batches of loads, and return the stream's output folder.

    After each batch is appended, the query resumes from its checkpoint, processes the new files and stops.
    """
    spark = feed_df.sparkSession
    folder = resolve_output_folder(spark, target)
    input_dir = f"{folder}/inbox"
    for batch_df in split_into_batches(feed_df, feed_df.load_no):
        batch_df.write.mode("append").parquet(input_dir)
        start_stream(
            spark.readStream.schema(feed_df.schema).parquet(input_dir), folder
        ).awaitTermination()
    return folder
