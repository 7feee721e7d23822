"""Test the approximate jobs against exact results from DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from blotter.analytics.delays import approx_delay_quantiles
from blotter.analytics.volumes import approx_distinct_locations
from blotter.quality.profile import WATCHED_COLUMNS, approx_frequent_values
from blotter.quality.stored import new_report_prefilter
from tests.support import connect_duckdb


def query_duckdb(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def test_distinct_locations_are_within_five_percent(spark, any_dir):
    exact_counts = query_duckdb(
        any_dir,
        """SELECT area_id_fk, year(date_occured) AS year, count(*), count(DISTINCT location_id_fk) FROM stored_report
           WHERE area_id_fk IS NOT NULL AND date_occured IS NOT NULL AND location_id_fk IS NOT NULL
           GROUP BY CUBE (area_id_fk, year) HAVING count(*) > 0""",
    )
    approx_counts = {
        row[:2]: row[2:] for row in approx_distinct_locations(spark, any_dir).collect()
    }
    assert approx_counts == {
        (area, year): (n, pytest.approx(n_distinct, rel=0.05, abs=2))
        for area, year, n, n_distinct in exact_counts
    }


def test_delay_quantiles_are_within_rank_error_bound(spark, any_dir):
    delays_by_crime = dict(
        query_duckdb(
            any_dir,
            """SELECT crime_id_fk, list(date_reported - date_occured::DATE ORDER BY date_reported - date_occured::DATE)
               FROM stored_report JOIN stored_crime_report ON report_id_fk = report_id_pk
               WHERE date_reported >= date_occured::DATE GROUP BY ALL""",
        )
    )
    results = approx_delay_quantiles(spark, any_dir).collect()
    assert {row.crime_id: row.n_reports for row in results} == {
        crime: len(delays) for crime, delays in delays_by_crime.items()
    }
    for crime, n, *estimates in results:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            acceptable_delays = [
                delay
                for rank, delay in enumerate(delays_by_crime[crime], 1)
                if abs(rank - quantile * n) <= 0.005 * n + 1
            ]
            assert estimate in acceptable_delays


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, any_dir
):
    ((n_rows,),) = query_duckdb(any_dir, "SELECT count(*) FROM incident_extract")
    exact_counts = {
        (column, value): n
        for column in WATCHED_COLUMNS
        for value, n in query_duckdb(
            any_dir,
            f"SELECT {column}::VARCHAR, count({column}) FROM incident_extract GROUP BY ALL",
        )
    }
    approx_counts = {
        row[:2]: row.approx_rows
        for row in approx_frequent_values(spark, any_dir).collect()
    }
    assert {key for key, n in exact_counts.items() if n >= 0.01 * n_rows} <= set(
        approx_counts
    )
    assert all(
        exact_counts[key] >= 0.005 * n_rows >= abs(exact_counts[key] - n)
        for key, n in approx_counts.items()
    )


def test_report_prefilter_is_compact_and_has_no_false_negatives(
    spark, any_dir, tmp_path
):
    stored_ids = {
        report_id
        for (report_id,) in query_duckdb(
            any_dir, "SELECT report_id_pk FROM stored_report"
        )
    }
    extract_ids = {
        report_id
        for (report_id,) in query_duckdb(any_dir, "SELECT dr_no FROM incident_extract")
    } - {None}
    results = new_report_prefilter(spark, any_dir, str(tmp_path)).collect()
    positive_ids = {report_id for report_id, maybe_stored in results if maybe_stored}
    assert sorted(report_id for report_id, _ in results) == sorted(extract_ids)
    assert extract_ids & stored_ids <= positive_ids
    assert len(positive_ids - stored_ids) <= 0.02 * len(extract_ids - stored_ids) + 5
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*") if path.is_file())
        <= 4 * len(stored_ids) + 1024
    )
