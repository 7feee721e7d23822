"""Near-repeat analysis: for each report, find reports that occurred nearby and shortly before it.

Reports with the same coordinates and timestamp are first aggregated into one event. Events are bucketed
into spatial cubes and time slots as long as the look-back, so each one queries only neighbouring buckets.

Only events in sparse cubes are compared pairwise. A dense cube resolves all queries whose radius fully
contains it in one time-ordered sweep. If it is only partly within the radius, it is subdivided and
its subcubes are queried in turn. This avoids a quadratic self-join at high-volume locations.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geo import chord_length, is_known_point, to_cartesian
from blotter.functions.times import time_slot
from blotter.jobs import job
from blotter.operators.joins import lookup, with_sort_merge_hint
from blotter.operators.ordering import PARTITION_ID_COLUMN, with_row_number, sliced
from blotter.operators.reshape import stack, union_all
from blotter.schema import REPORT
from blotter.sources.parquet import read_table
from blotter.sources.scratch import materialize

RADIUS_METRES = 200
LOOK_BACK = timedelta(hours=168)

# A cube is dense if it has more than this many events across two consecutive time slots.
QUIET_MOMENTS = 64

# Top-level cube width as a multiple of the radius, and the number of subdivisions per axis at each level.
_CUBE_WIDTH = 3
_SUBDIVISIONS = 4

_EVENT_KEY = ("latitude", "longitude", "date_occured")
_AXES = ("x", "y", "z")
_QUERY_COLUMNS = ("asker", "now", "asker_x", "asker_y", "asker_z")
_MATCH_COLUMNS = ("asker", "n", "id", "recency")


def find_prior_nearby_reports(
    reports: DataFrame, radius: float = RADIUS_METRES, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Return n_forerunners and the latest_forerunner id for each report with a date and valid coordinates.

    A prior report matches if it is within `radius` metres and strictly earlier, by at most `look_back`.
    """
    valid_reports = reports.filter(
        F.isnotnull("date_occured") & is_known_point()
    ).select(REPORT.id, *_EVENT_KEY)
    events = _aggregate_events(valid_reports, look_back)
    matches = (
        _find_prior_matches(events, chord_length(radius), look_back)
        .groupBy("asker")
        .agg(
            F.sum("n").alias("n"), F.max_by("id", "recency").alias("latest_forerunner")
        )
        .join(events.select(events.id.alias("asker"), *_EVENT_KEY), "asker")
    )
    return lookup(valid_reports, matches, _EVENT_KEY).select(
        REPORT.id, F.zeroifnull("n").alias("n_forerunners"), "latest_forerunner"
    )


def _aggregate_events(reports: DataFrame, look_back: timedelta) -> DataFrame:
    """Group reports by point and time, with their count `n`, minimum `id`, time slot and Cartesian coordinates.

    `recency` is a row number ordered by time ascending, then id descending. A single numeric key
    lets Spark find the latest event without a sort.
    """
    events = (
        reports.groupBy(*_EVENT_KEY)
        .agg(F.count("*").alias("n"), F.min(REPORT.id).alias("id"))
        .withColumns(
            {
                "slot": time_slot(F.col("date_occured"), look_back),
                "falling_id": F.bitwise_not("id"),
            }
        )
        .withColumns(
            dict(zip(_AXES, to_cartesian(F.col("latitude"), F.col("longitude"))))
        )
    )
    return with_row_number(events, ["date_occured", "falling_id"], "recency")


def _find_prior_matches(
    events: DataFrame, radius: float, look_back: timedelta
) -> DataFrame:
    """Return partial aggregates of each query's matches: the count `n` and the latest `id` and `recency`."""
    width = _CUBE_WIDTH * radius
    queries = _build_initial_queries(events, radius, width)
    members = _build_initial_members(events, width)
    matches = []
    while True:
        width /= _SUBDIVISIONS
        members = members.withColumn(
            "part",
            F.xxhash64("cube", *(F.floor(F.col(axis) / width) for axis in _AXES)),
        )
        dense_subcubes = materialize(_find_dense_subcubes(members))
        matches.append(
            _match_pairwise(
                queries, members.join(dense_subcubes, "part", "anti"), radius, look_back
            )
        )
        if dense_subcubes.isEmpty():
            return union_all(matches)

        members = materialize(
            members.join(dense_subcubes, "part", "semi").withColumn(
                "cube", F.col("part")
            )
        )
        queries = materialize(_route_to_subcubes(queries, dense_subcubes, radius))
        matches.append(
            _match_by_sweep(queries.filter("is_wholly_near"), members, look_back)
        )
        queries = queries.filter("NOT is_wholly_near")
        if queries.isEmpty():
            return union_all(matches)


def _build_initial_members(events: DataFrame, width: float) -> DataFrame:
    """Assign each event to its `cube`, once for its own time slot and once for the next."""
    cube = F.xxhash64("slot", *(F.floor(F.col(axis) / width) for axis in _AXES))
    replicated = events.withColumn(
        "slot", F.explode(F.array(events.slot, events.slot + 1))
    )
    return replicated.select(
        events.date_occured.alias("then"),
        "n",
        "id",
        "recency",
        *_AXES,
        cube.alias("cube"),
    )


def _build_initial_queries(events: DataFrame, radius: float, width: float) -> DataFrame:
    """Build one query per event for each `cube` in its time slot that overlaps its search bounding box."""
    queries = events.select("id", "date_occured", *_AXES, "slot").toDF(
        *_QUERY_COLUMNS, "slot"
    )
    for axis in _AXES:
        first, last = (
            F.floor((F.col(f"asker_{axis}") + offset) / width)
            for offset in (-radius, radius)
        )
        queries = queries.withColumn(axis, F.explode(F.sequence(first, last)))
    return queries.select(*_QUERY_COLUMNS, F.xxhash64("slot", *_AXES).alias("cube"))


def _find_dense_subcubes(members: DataFrame) -> DataFrame:
    """Return each cube's dense subcubes, with the bounding box of their events."""
    lower_bounds = (F.min(axis).alias(f"low_{axis}") for axis in _AXES)
    upper_bounds = (F.max(axis).alias(f"high_{axis}") for axis in _AXES)
    subcubes = members.groupBy("cube", "part").agg(
        F.count("*").alias("n_moments"), *lower_bounds, *upper_bounds
    )
    return subcubes.filter(subcubes.n_moments > QUIET_MOMENTS)


def _is_within(offsets: list[Column], radius: float) -> Column:
    return sum(offset * offset for offset in offsets) <= radius * radius


def _route_to_subcubes(
    queries: DataFrame, dense_subcubes: DataFrame, radius: float
) -> DataFrame:
    """Route each query to its cube's dense subcubes within `radius`; is_wholly_near flags full containment."""
    margins = [
        (
            F.col(f"asker_{axis}") - F.col(f"low_{axis}"),
            F.col(f"high_{axis}") - F.col(f"asker_{axis}"),
        )
        for axis in _AXES
    ]
    nearest_offsets = [F.least(*axis_margins, F.lit(0)) for axis_margins in margins]
    farthest_offsets = [F.greatest(*axis_margins) for axis_margins in margins]
    return (
        queries.join(dense_subcubes, "cube")
        .filter(_is_within(nearest_offsets, radius))
        .select(
            *_QUERY_COLUMNS,
            F.col("part").alias("cube"),
            _is_within(farthest_offsets, radius).alias("is_wholly_near"),
        )
    )


def _match_pairwise(
    queries: DataFrame, members: DataFrame, radius: float, look_back: timedelta
) -> DataFrame:
    query_time = F.col("now")
    is_recent = (F.col("then") < query_time) & (query_time <= F.col("until"))
    is_near = _is_within(
        [F.col(f"asker_{axis}") - F.col(axis) for axis in _AXES], radius
    )
    members = with_sort_merge_hint(
        members.withColumn("until", F.col("then") + look_back)
    )
    return (
        queries.join(members, "cube")
        .filter(is_recent & is_near)
        .select(*_MATCH_COLUMNS)
    )


def _match_by_sweep(
    queries: DataFrame, members: DataFrame, look_back: timedelta
) -> DataFrame:
    """Match queries using a running count per cube that adds reports as they occur and subtracts them on expiry.

    The timeline is range-partitioned evenly to spread a dense cube across tasks. Each partition starts with
    a carry-over row that aggregates the cube's preceding partitions.
    """
    event_time, n = F.col("then"), F.col("n")
    deltas = [
        (event_time, n, members.id, members.recency),
        (event_time + look_back, -n, None, None),
    ]
    timeline = members.select("cube", stack(["now", "n", "id", "recency"], deltas))
    # Queries have a null `n`, so they sort before deltas with the same timestamp.
    timeline = timeline.unionByName(
        queries.select("cube", "asker", "now"), allowMissingColumns=True
    )
    timeline = sliced(timeline, ["cube", "now", "n", "asker", "id"])

    aggs = {
        "n": F.sum("n"),
        "id": F.max_by("id", "recency"),
        "recency": F.max("recency"),
    }
    carry_window = (
        Window.partitionBy("cube")
        .orderBy(PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = timeline.groupBy("cube", PARTITION_ID_COLUMN).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    carry_over = totals.withColumns(
        {name: agg.over(carry_window) for name, agg in aggs.items()}
    ).dropna(subset="n")
    sweep_window = (
        Window.partitionBy("cube", PARTITION_ID_COLUMN)
        .orderBy("now", "n")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.unionByName(carry_over, allowMissingColumns=True)
        .select("asker", *(agg.over(sweep_window) for agg in aggs.values()))
        .toDF(*_MATCH_COLUMNS)
        .filter("asker IS NOT NULL AND n > 0")
    )


@job
def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report, count the reports within 200 metres in the preceding week."""
    return find_prior_nearby_reports(read_table(spark, data_dir, REPORT))
