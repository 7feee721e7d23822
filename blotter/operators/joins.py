"""Many-to-one joins for skewed keys, such as a placeholder address shared by much of a table.

Nothing here forces a broadcast. Spark broadcasts inputs within its threshold; other joins are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.scratch import materialize

# Caps the size of the sketch that detects hot keys. Less frequent keys are left to Spark's own skew handling.
MAX_HOT_KEYS = 1000

# Hashing every column for the salt would prevent column pruning.
_SALT_COLUMNS = 2


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    # explain("cost") prints the same estimate, but PySpark has no method that returns it.
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_if_overestimated(rows: DataFrame) -> DataFrame:
    """Materialise an aggregate unless it is broadcastable, as Spark may estimate it to be as large as its input."""
    return rows if is_broadcastable(rows) else materialize(rows)


def with_sort_merge_hint(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint. Spark estimates the size of exploded rows and arrays from file size alone."""
    return rows.hint("merge")


def select_join_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select `keys` for a semi or anti join, deduplicating them if they are too large to broadcast."""
    keys_df = table.select(*keys)
    return keys_df if is_broadcastable(keys_df) else keys_df.distinct()


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `table`.

    `how` can be semi or anti, or left or inner if `table` has few rows per key. If either side is
    broadcastable, skew is harmless and Spark picks the join strategy. Otherwise the join is salted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("semi", "anti"):
        table = select_join_keys(table, keys)
    if is_broadcastable(table) or is_broadcastable(rows):
        return rows.join(table, keys, how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join after salting the hot keys of `rows`, including null, and replicating only their matches in `table`.

    A key is hot if it could fill half a shuffle partition. The salt hashes a row's first non-key
    columns, which usually identify it, and its input partition ID, which also spreads exact
    duplicates. Unlike a random salt, both are stable across task retries.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal numbers of different widths hash differently, so cast both sides to the key types of `rows`.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    min_support = 1 / min(2 * n_salts, MAX_HOT_KEYS)
    (hot_hashes,) = (
        rows.select(key_hash.alias("key")).freqItems(["key"], min_support).first()
    )

    is_hot = key_hash.isin(hot_hashes)
    value_cols = [name for name in rows.columns if name not in keys]
    salt = F.pmod(F.hash(*value_cols[:_SALT_COLUMNS], F.spark_partition_id()), n_salts)
    salted_df = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated_df = table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `table` to the keys in `rows` if only those keys are broadcastable; otherwise return it unchanged.

    This lets a small batch filter a large table during the scan, avoiding a shuffle of the table.
    """
    if is_broadcastable(table) or not is_broadcastable(keys_df := rows.select(*keys)):
        return table
    return table.join(keys_df, list(keys), "semi")
