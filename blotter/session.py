"""Build a SparkSession configured for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance and operational settings only; results are the same in any session and time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries retain every key they have seen, so keep state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reduce planning and codegen overhead: every load builds and compiles the same few hundred plan fragments.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("blotter").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
