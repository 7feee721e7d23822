"""Test the direct and sweep strategies for counting prior nearby reports against a brute-force reference."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

import pytest

from blotter.analytics import near_repeats
from blotter.functions.geo import EARTH_RADIUS_METRES
from blotter.operators.ordering import PARTITION_ID_COLUMN, sliced
from tests.support import to_multiset, frame

RADIUS, LOOK_BACK = 150, timedelta(hours=10)

# Cover a typical city location, the antimeridian and a pole.
CENTRES = [(36.5, -41.5, 0.003), (10.0, 179.999, 0.003), (89.998, 0.0, 360.0)]


def _to_unit_vector(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def _find_preceding_reports(reports):
    for report_id, time, *point in reports:
        matches = [
            (time - other_time, other_id)
            for other_id, other_time, *other_point in reports
            if other_time < time <= other_time + LOOK_BACK
            and 2
            * EARTH_RADIUS_METRES
            * math.asin(
                math.dist(_to_unit_vector(*point), _to_unit_vector(*other_point)) / 2
            )
            <= RADIUS
        ]
        yield report_id, len(matches), min(matches)[1] if matches else None


@pytest.mark.parametrize("quiet_moments", [0, 3, 1000])
def test_counts_are_exact_for_any_density_threshold(large, monkeypatch, quiet_moments):
    rng = Random(8)
    points = [
        (lat + rng.random() * 0.002, (lon + rng.random() * lon_span + 180) % 360 - 180)
        for lat, lon, lon_span in CENTRES
        for _ in range(15)
    ]
    times = [datetime(1969, 12, 31) + timedelta(hours=hours) for hours in range(48)]
    reports = [
        (report_id, rng.choice(times), *rng.choice(points + points[:1] * 20))
        for report_id in range(700)
    ]
    monkeypatch.setattr(near_repeats, "QUIET_MOMENTS", quiet_moments)
    df = frame(
        large,
        "report_id_pk bigint, date_occured timestamp_ntz, latitude double, longitude double",
        reports,
    )
    assert to_multiset(
        near_repeats.find_prior_nearby_reports(df, RADIUS, LOOK_BACK)
    ) == to_multiset(_find_preceding_reports(reports))


def test_sweep_distributes_dense_point_across_partitions(large, monkeypatch):
    sweep_dfs = []
    monkeypatch.setattr(
        near_repeats,
        "sliced",
        lambda *args: sweep_dfs.append(sliced(*args)) or sweep_dfs[-1],
    )
    reports = [
        (report_id, datetime(1970, 1, 1) + timedelta(seconds=report_id), 36.5, -41.5)
        for report_id in range(400)
    ]
    df = frame(
        large,
        "report_id_pk bigint, date_occured timestamp_ntz, latitude double, longitude double",
        reports,
    )
    assert to_multiset(
        near_repeats.find_prior_nearby_reports(df, RADIUS, LOOK_BACK)
    ) == to_multiset(_find_preceding_reports(reports))
    query_counts = to_multiset(
        sweep_dfs[0].filter("asker IS NOT NULL").select("cube", PARTITION_ID_COLUMN)
    )
    assert (
        len({cube for cube, _ in query_counts}) == 1
        and max(query_counts.values()) < 200
    )
