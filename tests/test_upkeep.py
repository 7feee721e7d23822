"""Test warehouse key requests against the individual steps, and retractions against a run without the retracted load."""

from __future__ import annotations

import pytest

from blotter.duckdb_sql import load_job_sql
from blotter.plans.deliveries import apply_loads_in_order
from blotter.plans.retraction import retract_load
from blotter.schema import FEED
from blotter.sources.parquet import read_table
from tests.support import to_multiset, connect_duckdb, sample_dir


def test_retract_load_returns_outcome_for_each_affected_report(spark):
    data_dir = sample_dir("sf0.01")
    connection = connect_duckdb(data_dir)
    before = {
        row[0]: row
        for row in to_multiset(
            connection.sql(load_job_sql(apply_loads_in_order)).to_arrow_table()
        )
    }
    feed = connection.sql(f"FROM {FEED.name}").to_arrow_table()
    reports_by_filter = {}
    for condition in ("load_no = 3", "load_no != 3"):
        connection.register(
            FEED.name, connection.from_arrow(feed).filter(condition).to_arrow_table()
        )
        reports_by_filter[condition] = {
            row[0]: row
            for row in to_multiset(
                connection.sql(load_job_sql(apply_loads_in_order)).to_arrow_table()
            )
        }
    after = reports_by_filter["load_no != 3"]
    expected = []
    for key in (
        key for key, row in reports_by_filter["load_no = 3"].items() if row[-1]
    ):
        if key in after:
            expected.append(
                (
                    *after[key],
                    "unchanged" if after[key][:-1] == before[key][:-1] else "corrected",
                )
            )
        else:
            expected.append((key, *[None] * 14, "removed"))
    assert (
        to_multiset(retract_load(spark, data_dir)) == to_multiset(expected)
        and len({row[-1] for row in expected}) == 3
    )
