"""Build validity periods (SCD Type 2) from a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.ordering import PARTITION_ID_COLUMN, sliced

_PERIOD_COLUMNS = ("key", "period_no", "value", "valid_from", "valid_to", "n_changes")


def build_validity_periods(
    changes: DataFrame, key: str, order: str, value: str, time: str
) -> DataFrame:
    """Collapse each key's consecutive changes with the same `value` into one period, using null-safe equality.

    Returns `key`, period_no, `value`, valid_from, valid_to and n_changes. `key`, `order` and `time`
    must not be null, and `order` must be unique within a key.

    Runs are found within evenly sized range partitions of the log, so a key with a long history is
    spread over many tasks. Only keys that may cross a partition boundary need their runs merged.
    """
    log_df = sliced(
        changes.select(key, order, value, time).toDF(
            "key", "step", "value", "valid_from"
        ),
        ["key", "step"],
    )
    # Only a partition's last key can continue into the next, so this collects one key per partition.
    boundary_keys = [
        max_key
        for _, max_key in log_df.groupBy(PARTITION_ID_COLUMN)
        .agg(F.max("key"))
        .collect()
    ]
    is_boundary_key = F.col("key").isin(boundary_keys)
    periods = (
        _find_partition_runs(log_df.filter(~is_boundary_key))
        .select(*_PERIOD_COLUMNS)
        .unionByName(
            _merge_runs_across_partitions(
                _find_partition_runs(log_df.filter(is_boundary_key))
            )
        )
    )
    return periods.toDF(key, "period_no", value, "valid_from", "valid_to", "n_changes")


def _find_partition_runs(log_df: DataFrame) -> DataFrame:
    """Find each key's runs of equal values within each partition."""
    key_window = Window.partitionBy(PARTITION_ID_COLUMN, "key")
    ordered_window = key_window.orderBy("step")
    return (
        log_df.withColumns(
            {
                "place": F.row_number().over(ordered_window),
                "former": F.lag("value").over(ordered_window),
                "beyond_last": F.count("*").over(key_window) + 1,
            }
        )
        .filter("place = 1 OR value IS DISTINCT FROM former")
        .withColumns(
            {
                "period_no": F.row_number().over(ordered_window),
                "valid_to": F.lead("valid_from").over(ordered_window),
                "n_changes": F.coalesce(
                    F.lead("place").over(ordered_window), "beyond_last"
                )
                - F.col("place"),
            }
        )
    )


def _merge_runs_across_partitions(runs: DataFrame) -> DataFrame:
    """Renumber each key's runs across partitions, merging runs that were split by a partition boundary."""
    key_window = Window.partitionBy("key").orderBy(PARTITION_ID_COLUMN)
    is_continuation = F.lag(PARTITION_ID_COLUMN).over(key_window).isNotNull() & F.col(
        "opening"
    ).eqNullSafe(F.lag("closing").over(key_window))
    offsets_df = (
        runs.groupBy(PARTITION_ID_COLUMN, "key")
        .agg(
            F.count("*").alias("n_runs"),
            F.min_by("value", "period_no").alias("opening"),
            F.max_by("value", "period_no").alias("closing"),
            F.min_by("valid_from", "period_no").alias("begins"),
        )
        .withColumn("n_new", F.col("n_runs") - is_continuation.cast("int"))
        .select(
            PARTITION_ID_COLUMN,
            "key",
            (F.sum("n_new").over(key_window) - F.col("n_runs"))
            .cast("int")
            .alias("shift"),
            F.lead("begins").over(key_window).alias("next_from"),
        )
    )
    # Safe to broadcast: each partition has at most two rows, for its own last key and the previous partition's.
    return (
        runs.join(F.broadcast(offsets_df), [PARTITION_ID_COLUMN, "key"])
        .withColumn("period_no", F.col("period_no") + F.col("shift"))
        .groupBy("key", "period_no", "value")
        .agg(
            F.min_by("valid_from", PARTITION_ID_COLUMN).alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_from"), PARTITION_ID_COLUMN).alias(
                "valid_to"
            ),
            F.sum("n_changes").alias("n_changes"),
        )
    )
