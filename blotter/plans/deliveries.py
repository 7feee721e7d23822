"""Load the feed incrementally, one delivery at a time. The warehouse log tracks processed deliveries."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.jobs import job
from blotter.plans.cleanse import TOO_LONG_ROWS, is_too_long, too_long_rows
from blotter.plans.denormalize import get_reports_with_crime_ids
from blotter.plans.load import load_download
from blotter.plans.warehouse import DELIVERED, Warehouse
from blotter.schema import FEED, LINK, LOCATION, REPORT, Table
from blotter.sources.parquet import read_table
from blotter.sources.scratch import resolve_output_folder

_LOGGED_TABLES = {"reports": REPORT, "locations": LOCATION, "links": LINK}


class LoadStopped(Exception):
    """Raised by a listener to stop a load between two tiers of tables."""


def read_delivery_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per processed delivery with its input, inserted and post-load row counts."""
    rows_before = F.col("rows_before")
    rows_after = F.col("rows_after")
    inserted = {
        table: rows_after[table.name] - rows_before[table.name]
        for table in _LOGGED_TABLES.values()
    }
    return (
        warehouse.log()
        .filter("facts.load_no IS NOT NULL")
        .select(
            F.col("facts.load_no").cast("int").alias("load_no"),
            "facts.n_changes",
            "facts.n_too_long",
            F.isnull("facts.rejected").alias("published"),
            (F.zeroifnull(F.col("rows_staged")[REPORT.name]) - inserted[REPORT]).alias(
                "reports_matched"
            ),
            *(
                inserted[table].alias(f"{name}_inserted")
                for name, table in _LOGGED_TABLES.items()
            ),
            *(
                rows_after[table.name].alias(f"{name}_after")
                for name, table in _LOGGED_TABLES.items()
            ),
        )
    )


def _get_pending_deliveries(
    warehouse: Warehouse, feed: DataFrame
) -> list[dict[str, int]]:
    """Return load_no, n_changes and n_too_long for each delivery not yet in the log, oldest first."""
    processed_loads = [
        load_no
        for (load_no,) in warehouse.log().select("facts.load_no").dropna().collect()
    ]
    deliveries = (
        feed.filter(~feed.load_no.isin(processed_loads))
        .select("load_no", "change_id", is_too_long().alias("too_long"))
        .distinct()
        .groupBy("load_no")
        .agg(
            F.count("*").alias("n_changes"), F.count_if("too_long").alias("n_too_long")
        )
    )
    return [delivery.asDict() for delivery in sorted(deliveries.collect())]


def apply_deliveries(
    warehouse: Warehouse,
    feed: DataFrame,
    strict: bool = False,
    after_tier: Callable[[int, list[Table]], None] | None = None,
) -> None:
    """Load all pending deliveries. Safe to retry after any failure.

    Each delivery is deduplicated to the latest version of each report; later deliveries overwrite earlier ones.
    With `strict`, a row that exceeds a length limit causes its whole delivery to be rejected, not just that row.
    `after_tier` is called with the load_no and the written tables after each tier.
    Accepted rows are persisted in the warehouse so that a delivery can be retracted later.
    """
    warehouse.clear_leftovers()
    for stats in _get_pending_deliveries(warehouse, feed):
        load_no = stats["load_no"]
        rows = feed.filter(feed.load_no == load_no)
        label = f"delivery {load_no}"
        if strict and stats["n_too_long"]:
            draft = warehouse.draft()
            draft.append(TOO_LONG_ROWS, too_long_rows(rows, label))
            draft.publish(f"{label} rejected", {**stats, "rejected": 1})
        else:
            listener = partial(after_tier, load_no) if after_tier else None
            appends = {
                DELIVERED: rows.filter(~is_too_long()).withColumn(
                    "version", F.lit(warehouse.latest.number + 1)
                )
            }
            load_download(
                warehouse,
                rows,
                label,
                newest_by="change_id",
                also_append=appends,
                facts=stats,
                after_tier=listener,
            )


@job
def apply_loads_in_order(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the deliveries in order and return every report with its latest delivery number."""
    warehouse = Warehouse.copy_of(spark, data_dir, resolve_output_folder(spark, target))
    feed = read_table(spark, data_dir, FEED)
    apply_deliveries(warehouse, feed)
    last_loads = (
        feed.filter(~is_too_long())
        .groupBy(feed.dr_no.alias(REPORT.id))
        .agg(F.max("load_no").alias("last_load"))
    )
    return get_reports_with_crime_ids(warehouse.tables()).join(
        last_loads, REPORT.id, "left"
    )


@job
def resume_stopped_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt the last delivery, restart twice, and return the delivery log.

    Each restart reopens the warehouse, so it relies only on persisted state.
    """
    root = resolve_output_folder(spark, target)
    feed = read_table(spark, data_dir, FEED)
    (last_load,) = feed.agg(F.max("load_no")).first()

    def stop_before_reports(load_no: int, written_tables: list[Table]) -> None:
        if load_no == last_load and LOCATION in written_tables:
            raise LoadStopped(f"delivery {load_no}")

    with suppress(LoadStopped):
        apply_deliveries(
            Warehouse.copy_of(spark, data_dir, root),
            feed,
            after_tier=stop_before_reports,
        )
    for _ in range(2):
        apply_deliveries(Warehouse(spark, root), feed)
    return read_delivery_log(Warehouse(spark, root)).select(
        "load_no",
        "n_changes",
        F.col("n_too_long").alias("n_set_aside"),
        "reports_inserted",
        "reports_matched",
        "locations_inserted",
        "links_inserted",
    )


@job
def publish_valid_loads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each delivery atomically to all eight tables, or reject it if any row fails validation."""
    warehouse = Warehouse.copy_of(spark, data_dir, resolve_output_folder(spark, target))
    apply_deliveries(warehouse, read_table(spark, data_dir, FEED), strict=True)
    return read_delivery_log(warehouse).select(
        "load_no",
        "n_changes",
        F.col("n_too_long").alias("n_invalid"),
        "published",
        "reports_after",
        "locations_after",
        "links_after",
    )
