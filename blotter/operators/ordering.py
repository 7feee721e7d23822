"""Global row numbers and running totals without moving all rows to a single partition.

Rows are range partitioned and values are computed within each partition, then offset by the totals
of the preceding partitions. The partitions are materialised because their boundaries are sampled
and would change if recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.scratch import materialize

PARTITION_ID_COLUMN = "_slice"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order_cols).withColumn(
        PARTITION_ID_COLUMN, F.spark_partition_id()
    )


def _add_partition_offsets(df: DataFrame, output_col: str, weight: Column) -> DataFrame:
    """Offset `output_col` by the total weight of all preceding partitions."""
    totals = dict(df.groupBy(PARTITION_ID_COLUMN).agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    return df.withColumn(
        output_col, F.col(output_col) + F.lit(offsets)[F.col(PARTITION_ID_COLUMN)]
    ).drop(PARTITION_ID_COLUMN)


def sliced(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Materialise roughly equal range partitions, adding a PARTITION_ID_COLUMN that increases with `order_cols`."""
    return materialize(_range_partition(df, order_cols))


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number, ascending with nulls first. `order_cols` should have no ties."""
    local_row_number = F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    partitioned_df = materialize(
        _range_partition(df, order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(output_col, local_row_number)
    )
    return (
        _add_partition_offsets(partitioned_df, output_col, F.lit(1))
        if len(partitioned_df.inputFiles()) > 1
        else partitioned_df.drop(PARTITION_ID_COLUMN)
    )


def with_exclusive_running_total(
    df: DataFrame, order_cols: Sequence[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the running total of the integer column `weight_col`, excluding the current row."""
    window = (
        Window.partitionBy(PARTITION_ID_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_total = F.coalesce(F.sum(weight_col).over(window), F.lit(0))
    return _add_partition_offsets(
        materialize(
            _range_partition(df, order_cols).withColumn(output_col, local_total)
        ),
        output_col,
        F.col(weight_col),
    )


def weighted_median(df: DataFrame, value: str, weight_col: str) -> float | None:
    """Return the exact median with `weight_col` as frequencies, averaging the middle two values for an even total."""
    cumulative_df = with_exclusive_running_total(
        df.groupBy(value).agg(F.sum(weight_col).alias("n")), [value], "n", "earlier"
    )
    cumulative_df = cumulative_df.withColumn(
        "total", cumulative_df.agg(F.sum("n")).scalar()
    )
    return (
        cumulative_df.filter("total BETWEEN 2 * earlier AND 2 * (earlier + n)")
        .agg(F.avg(value))
        .first()[0]
    )
