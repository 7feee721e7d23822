"""Test load and merge behaviour not visible in the returned DataFrames: written output, failures and recovery."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from blotter.plans.denormalize import union_code_tables, get_reports_with_address
from blotter.plans.merges import (
    merge_bridge_by_pair,
    merge_bridge_insert_only,
    merge_code_dimensions,
    merge_reports,
    get_latest_reports,
)
from blotter.plans.monthly import MonthlyReports
from blotter.schema import (
    CODE_TABLES,
    FEED,
    LINK,
    LOCATION,
    REPORT,
)
from blotter.sources.parquet import read_stored, read_table
from tests.support import to_multiset, frame


def test_standalone_merges_write_returned_rows(spark, odd_dir, tmp_path):
    target_dir = str(tmp_path)
    reports_df = merge_reports(spark, odd_dir, target_dir)
    codes_df = merge_code_dimensions(spark, odd_dir, target_dir)
    written_tables = read_stored(spark, target_dir, (*CODE_TABLES, LOCATION, REPORT))
    assert to_multiset(get_reports_with_address(written_tables)) == to_multiset(
        reports_df.drop("action")
    )
    assert to_multiset(union_code_tables(written_tables)) == to_multiset(
        codes_df.drop("action")
    )


@pytest.mark.parametrize("merge", [merge_bridge_insert_only, merge_bridge_by_pair])
def test_bridge_merge_writes_only_schema_columns(spark, odd_dir, tmp_path, merge):
    result_df = merge(spark, odd_dir, str(tmp_path))
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/stored_crime_report.parquet")
    ) == to_multiset(result_df.select(*LINK.columns))


def test_monthly_merge_moves_reports_and_preserves_unaffected_partitions(
    spark, tmp_path
):
    report_dates = {1: date(2020, 1, 5), 2: date(2020, 2, 5), 3: None}
    reports_df = frame(
        spark,
        REPORT,
        [
            {"report_id_pk": report_id, "date_reported": day}
            for report_id, day in report_dates.items()
        ],
    )
    store = MonthlyReports(spark, str(tmp_path))
    store.fill({REPORT: reports_df, LOCATION: LOCATION.empty(spark)})
    partitions_before = {
        Path(folder).name: folder for folder in store.latest.folders[REPORT.name]
    }
    change = {
        "change_id": 1,
        "load_no": 1,
        "published_at": datetime(2025, 1, 1),
        "dr_no": 1,
        "date_rptd": "03/01/2020",
    }
    store.merge(get_latest_reports(frame(spark, FEED, [change])))

    partitions_after = {
        Path(folder).name: folder for folder in store.latest.folders[REPORT.name]
    }
    assert set(partitions_after) == {
        "report_month=2020-02",
        "report_month=2020-03",
        "report_month=unknown",
    }
    assert all(
        partitions_after[month] == partitions_before[month]
        for month in ("report_month=2020-02", "report_month=unknown")
    )
    assert to_multiset(
        store.read(REPORT).select(REPORT.id, "date_reported")
    ) == to_multiset({**report_dates, 1: date(2020, 3, 1)}.items())


def _make_location_requests(action, id_pairs):
    return [
        {
            "request_id": request_id,
            "action": action,
            "location_id": old_id,
            "new_location_id": new_id,
        }
        for request_id, (old_id, new_id) in enumerate(id_pairs)
    ]
