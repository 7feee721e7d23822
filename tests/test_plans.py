"""Test the physical plan properties that determine whether jobs scale to large tables."""

from __future__ import annotations

import re

import pytest

from blotter.analytics.crimes import reports_by_crime
from blotter.operators.dedupe import deduplicate_by_key
from blotter.operators.merge import upsert
from blotter.plans.cleanse import cleanse_incidents
from blotter.plans.denormalize import with_crime_ids
from blotter.plans.normalize import code_dimensions
from blotter.schema import CRIME_COLUMNS, CSV_LINES, EXTRACT, LINK, REPORT
from blotter.sources.csv_lines import parse_lines
from blotter.sources.parquet import read_table, read_tables
from tests.support import configured, frame, get_physical_plan, sample_dir


@pytest.fixture
def data_dir():
    return sample_dir("sf0.01")


def get_plan_before_first_shuffle(df):
    return get_physical_plan(df).rpartition("Exchange")[2]


def test_cleansing_uses_single_scan_without_shuffles_or_python_udfs(spark, data_dir):
    plan = get_physical_plan(cleanse_incidents(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)


def test_csv_lines_are_parsed_once(spark, data_dir):
    valid_df, _ = parse_lines(read_table(spark, data_dir, CSV_LINES))
    plan = get_physical_plan(valid_df)
    assert [
        plan.count(operation)
        for operation in ("FileScan", "from_csv", "regexp_extract_all", "Exchange")
    ] == [1, 1, 1, 0]


def test_scans_prune_unused_columns(spark, data_dir):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(reports_by_crime(spark, data_dir)),
    )
    assert [re.findall(r"(\w+)#", scan) for scan in scans] == [
        ["dr_no", *CRIME_COLUMNS],
        ["crm_cd", "crm_cd_desc"],
    ]


def test_code_dimensions_use_hash_aggregate_before_any_sort(spark, data_dir):
    first_stage = get_plan_before_first_shuffle(code_dimensions(spark, data_dir))
    assert "HashAggregate" in first_stage
    assert "Sort" not in first_stage


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, data_dir):
    assert "partial_max" in get_plan_before_first_shuffle(
        deduplicate_by_key(read_table(spark, data_dir, EXTRACT), ["dr_no"])
    )


def test_small_upsert_does_not_shuffle_large_target(spark, data_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        merged_df = upsert(
            read_table(spark, data_dir, REPORT),
            frame(spark, REPORT, [{REPORT.id: 1}]),
            REPORT.key,
        )
        assert "partitioning" not in get_physical_plan(merged_df)


def test_crime_id_arrays_are_not_broadcast(spark, data_dir):
    assert "Broadcast" not in get_physical_plan(
        with_crime_ids(*read_tables(spark, data_dir, REPORT, LINK))
    )
