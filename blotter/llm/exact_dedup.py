"""Sort-based exact deduplication.

Texts are range-partitioned using sampled bounds. Spark's external sort makes duplicates adjacent, and each
text is compared in full with the previous one, so hash collisions cannot affect the result.

A range bound may fall inside a large duplicate group, which spreads that group over several tasks. Only the
first row of each boundary run is compared across ranges, so at most a few rows per range are shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.logic import count_at_most
from blotter.llm.frames import shuffle_partitions, text_or_empty
from blotter.operators.joins import lookup
from blotter.sources.scratch import materialize

Normalizer = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

# Ranges are hash-partitioned across tasks, so each partition needs several to balance the load.
RANGES_PER_PARTITION = 8
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 10

# The sort key is a hex string: a content prefix, the content hash, then a salt that distinguishes duplicates.
_PREFIX_BYTES = 16
_CONTENT_DIGITS = 2 * _PREFIX_BYTES + 16


def fold_case_and_space(text: Column) -> Column:
    """Normalize text by lowercasing, collapsing whitespace and trimming."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Normalizer | None = None,
    keep: KeepPolicy = "smallest",
) -> DataFrame:
    """Return the id, keep_id, group_size, kept and text_sha256 (of the normalized text) for each input row.

    Null text is treated as empty. Exactly one row per duplicate group is kept, even if rows are identical or
    share an id. A null id is kept only if the group has no non-null id. Extra columns are ignored.
    """
    sorted_docs = _sort_into_runs(
        docs.select(id_col, text_col), id_col, text_col, normalize, keep
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    runs = materialize(
        sorted_docs.select(
            *("id", "range", "place", "opens", "on_border"),
            F.sha2("content", 256).alias("text_sha256"),
            F.when(F.col("opens") & F.col("on_border"), F.col("content")).alias(
                "content"
            ),
        )
        .withColumn("run", F.count_if("opens").over(cumulative_window))
        .withColumns(
            {
                "run_id": F.max_by("id", "opens").over(run_window),
                "run_size": F.count("*").over(run_window),
            }
        )
    )

    group_window = Window.partitionBy("content")
    rank_window = group_window.orderBy(_keep_order(keep), "range")
    merged_runs = runs.filter("opens AND on_border").select(
        *("range", "run"),
        F.first("id").over(rank_window).alias("keep_id"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("wins"),
    )
    boundary_rows = lookup(
        runs.filter("on_border").drop("content"),
        materialize(merged_runs),
        ["range", "run"],
    )
    return (
        runs.filter("NOT on_border")
        .select("id", "run_id", "run_size", "opens", "text_sha256")
        .union(
            boundary_rows.select(
                "id",
                "keep_id",
                "group_size",
                F.col("opens") & F.col("wins"),
                "text_sha256",
            )
        )
        .toDF(id_col, "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Normalizer | None = None,
    keep: KeepPolicy = "smallest",
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all columns unchanged.

    Full rows are carried through the sort to avoid a join.
    """
    run_starts = materialize(
        _sort_into_runs(docs, id_col, text_col, normalize, keep).filter("opens")
    )
    rank_window = Window.partitionBy("content").orderBy(_keep_order(keep), "range")
    boundary_rows = (
        run_starts.filter("on_border")
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
    )
    text = F.when(F.col("unchanged"), F.col("content")).otherwise(F.col("original"))
    columns = [
        (text if name == text_col else F.col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return run_starts.filter("NOT on_border").union(boundary_rows).select(columns)


def _keep_order(keep: KeepPolicy) -> Column:
    return {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("id")


def _sort_into_runs(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    normalize: Normalizer | None,
    keep: KeepPolicy,
) -> DataFrame:
    """Range-partition and sort the documents into runs of equal content.

    Adds `range`, `place` (row number within the range), `opens` (whether the row starts a run) and
    `on_border` (whether the run may continue in another range).
    """
    content = (
        normalize(text_or_empty(text_col)) if normalize else text_or_empty(text_col)
    )
    is_unchanged = content.eqNullSafe(F.col(text_col))
    df = docs.select(
        F.col(id_col).alias("id"),
        content.alias("content"),
        is_unchanged.alias("unchanged"),
        F.when(~is_unchanged, F.col(text_col)).alias("original"),
        F.struct("*").dropFields(text_col).alias("others"),
    ).withColumn("key", _sort_key())

    bounds = _sample_range_bounds(df)
    bounds_array = F.split(F.lit(",".join(bounds)), ",")
    content_key = F.left("key", F.lit(_CONTENT_DIGITS))
    on_lower, on_upper = (
        F.get(bounds_array, F.col("range") + offset).startswith(content_key)
        for offset in (-1, 0)
    )
    range_window = Window.partitionBy("range").orderBy("content", _keep_order(keep))
    return (
        df.withColumn("range", count_at_most(bounds_array, len(bounds), F.col("key")))
        .withColumn("on_border", (on_lower | on_upper).eqNullSafe(True))
        .drop("key")
        .withColumns(
            {
                "place": F.row_number().over(range_window),
                "opens": ~F.lag("content")
                .over(range_window)
                .eqNullSafe(F.col("content")),
            }
        )
    )


def _sort_key() -> Column:
    """Build a bounded-length sort key, so a sample of keys stays small regardless of text length."""
    prefix = F.hex(F.substring(F.col("content").cast("binary"), 1, _PREFIX_BYTES))
    return F.concat(
        F.rpad(prefix, 2 * _PREFIX_BYTES, "0"),
        F.lpad(F.hex(F.xxhash64("content")), 16, "0"),
        F.hex(F.xxhash64("id", F.spark_partition_id())),
    )


def _sample_range_bounds(df: DataFrame) -> list[str]:
    """Sample sorted range bounds that split the rows about evenly. They affect load balance, never the result."""
    n_ranges = min(RANGES_PER_PARTITION * shuffle_partitions(df), MAX_RANGES)
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / max(1, df.count()))
    keys = sorted(key for (key,) in df.sample(fraction, seed=0).select("key").collect())
    return sorted(set(keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))
