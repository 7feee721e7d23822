"""Sessionise events by key, starting a new session when the time between events exceeds a gap.

Events in the same gap-wide time slot always share a session. They are pre-aggregated per slot, so
the subsequent window processes at most one row per key and slot, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import time_slot

# Maps each measure column to its aggregate function, such as F.sum or F.max.
Measures = Mapping[str, Callable[[str], Column]]


def _build_span_aggregations(measures: Measures) -> list[Column]:
    aggregations = {"started_at": F.min, "ended_at": F.max, **measures}
    return [aggregate(name).alias(name) for name, aggregate in aggregations.items()]


def aggregate_time_slots(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Measures,
) -> DataFrame:
    """Aggregate events into one span per key and non-empty slot, with started_at, ended_at and the measures."""
    event_time = F.col(time_col)
    spans = events.withColumns(
        {
            "started_at": event_time,
            "ended_at": event_time,
            "_slot": time_slot(event_time, gap),
        }
    )
    return (
        spans.groupBy(*keys, "_slot")
        .agg(*_build_span_aggregations(measures))
        .drop("_slot")
    )


def assign_session_numbers(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add session_no to spans, which may overlap."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_pause", F.col("started_at") - max_previous_end > F.lit(gap)
        )
        .withColumn("session_no", F.count_if("_after_pause").over(window))
        .drop("_after_pause")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge spans into sessions. Sessions are also spans, so later events can be merged in incrementally."""
    sessions = assign_session_numbers(spans, keys, gap).groupBy(*keys, "session_no")
    return sessions.agg(*_build_span_aggregations(measures)).drop("session_no")


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Measures,
) -> DataFrame:
    """Return one row per session with the keys, started_at, ended_at and the measures."""
    return merge_spans(
        aggregate_time_slots(events, keys, time_col, gap, measures), keys, gap, measures
    )
