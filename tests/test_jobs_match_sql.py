"""Test that each job with a DuckDB reference query returns the same columns, types and rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from blotter.duckdb_sql import load_job_sql
from blotter.jobs import all_jobs
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    configured,
    connect_duckdb,
    sample_dir,
)

JOBS = {name: job for name, job in all_jobs().items() if load_job_sql(job)}


@pytest.fixture(scope="module", params=["sf0.01", "odd", "made up", "empty"])
def finished(request, spark, odd_dir, empty_dir):
    """Return a data directory and a completed future for each job run on it. Jobs run concurrently to save time."""
    data_dir = {"made up": odd_dir, "empty": empty_dir}.get(
        request.param
    ) or sample_dir(request.param)
    with configured(
        spark, LARGE_DATA_SETTINGS if request.param == "made up" else {}
    ), ThreadPoolExecutor(8) as pool:
        futures = {
            name: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for name, job in JOBS.items()
        }
    return data_dir, futures


def _normalize_number_format(changes: pa.Table) -> pa.Table:
    """Normalize coordinate strings, since Spark and DuckDB format doubles differently (1.0E-4 vs. 0.0001)."""
    rows = changes.to_pylist()
    for row in rows:
        if row["column_name"] in ("latitude", "longitude"):
            row.update(
                {
                    column: row[column] and repr(float(row[column]) + 0)
                    for column in ("old_value", "new_value")
                }
            )
    return pa.Table.from_pylist(rows, changes.schema)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(finished, name):
    data_dir, futures = finished
    results = (
        futures[name].result(),
        connect_duckdb(data_dir).sql(load_job_sql(JOBS[name])).to_arrow_table(),
    )
    assert_same_rows(
        *(
            map(_normalize_number_format, results)
            if name == "merge_change_log"
            else results
        )
    )
