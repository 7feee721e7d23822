"""Deterministically shuffle rows into evenly sized shards.

Rows get global row numbers, which a keyed Feistel network permutes. Shard and slot depend only on the
row number, the row count and the seed, so a new epoch needs a new seed but no additional sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import unpack_struct
from blotter.operators.ordering import with_row_number

FEISTEL_PASSES = 6

# Nearly every cycle walk ends within this many steps.
_SHORT_WALK = 8


def feistel_permute(number: Column, n_rows: int, seed: int) -> Column:
    """Apply a seeded permutation of the integers from 0 to n_rows - 1.

    The network's domain size is n_rows rounded up to a perfect square. Out-of-range results are permuted
    again (cycle walking). A walk visits each out-of-range value at most once, which gives an exact bound on its length.
    """
    radix = math.isqrt(max(1, n_rows) - 1) + 1
    n_out_of_range = radix * radix - n_rows

    def apply_round(value: Column, round_key: Column) -> Column:
        left = F.call_function("div", value, F.lit(radix))
        right = value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_key, right), F.lit(radix)))
            % radix
        )

    def apply_network(value: Column) -> Column:
        return F.aggregate(F.lit(list(range(FEISTEL_PASSES))), value, apply_round)

    def cycle_walk(start: Column, max_steps: int) -> Column:
        result = F.aggregate(
            F.array_repeat(start, max_steps),
            start,
            lambda value, _: F.when(value < n_rows, value).otherwise(
                apply_network(value)
            ),
        )
        return F.when(start < n_rows, start).otherwise(result)

    # Each transform binds the previous result to a lambda variable, to avoid recomputing it at every reference.
    permuted = F.array(apply_network(number.cast("bigint")))
    after_short_walk = F.transform(
        permuted, lambda value: cycle_walk(value, _SHORT_WALK)
    )
    return F.transform(
        after_short_walk, lambda value: cycle_walk(value, n_out_of_range)
    )[0]


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns. Slots are contiguous per shard, and shard sizes differ by at most one.

    The result depends on the rows and the seed, not on row order or partitioning. Every row is assigned
    regardless of its text: null ids sort first, rows with duplicate ids are ordered by a hash of their columns,
    and identical rows get distinct positions. Existing shard or slot columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_struct = F.struct("*")
    df = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(row_struct.cast("string")).alias("content"),
        F.spark_partition_id().alias("origin"),
        row_struct.alias("row"),
    )
    # Identical rows are interchangeable; the source partition id only lets range partitioning split them up.
    df = with_row_number(df, ["id", "content", "origin"], "number")
    df = df.withColumn("place", feistel_permute(F.col("number") - 1, df.count(), seed))
    position = F.col("place")
    return unpack_struct(
        df,
        "row",
        shard=(position % n_shards).cast("int"),
        slot=F.call_function("div", position, F.lit(n_shards)),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with rows in slot order when files are read in name order.

    Multiple tasks can write to the same shard.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
