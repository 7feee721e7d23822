"""Test that streaming results are unaffected by out-of-order changes, duplicates and batch replays."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from blotter.duckdb_sql import load_job_sql
from blotter.schema import CODE_TABLES, FEED
from blotter.sources.csv_layout import HEADER
from blotter.sources.csv_lines import BAD_LINES, REJECTED_FILES
from blotter.sources.parquet import read_stored, read_table
from blotter.sources.store import Draft
from blotter.streaming import ingest, load, monitors, status_counts
from tests.odd_rows import to_csv_line
from tests.support import assert_same_rows, to_multiset, connect_duckdb

OUT_OF_ORDER_OVERLAPPING_FILTERS = ("load_no >= 2", "load_no <= 2")


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """For each filter, append the matching feed rows to the inbox and run the stream from its checkpoint."""

    def run(start_stream, *conditions):
        for condition in conditions:
            read_table(spark, odd_dir, FEED).filter(condition).write.mode(
                "append"
            ).parquet(f"{tmp_path}/inbox")
            changes_df = spark.readStream.schema(FEED.ddl).parquet(f"{tmp_path}/inbox")
            start_stream(changes_df, str(tmp_path)).awaitTermination()
        return str(tmp_path)

    return run


@pytest.fixture
def check(odd_dir):
    def assert_matches_duckdb(job, actual_df):
        assert_same_rows(
            actual_df.toArrow(),
            connect_duckdb(odd_dir).sql(load_job_sql(job)).to_arrow_table(),
        )

    return assert_matches_duckdb


@pytest.fixture
def crash_after_publishing(deliver, monkeypatch):
    """Publish a batch, then fail before Spark commits it to the checkpoint, so it is replayed on restart."""

    def run(start_stream, condition):
        original_publish = Draft.publish

        def publish_and_crash(draft, label, **details):
            version = original_publish(draft, label, **details)
            if label.startswith("stream"):
                raise OSError("power cut")
            return version

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Draft, "publish", publish_and_crash)
            deliver(start_stream, condition)

    return run


def test_change_log(spark, odd_dir, deliver):
    output_dir = deliver(ingest.start_change_log, *OUT_OF_ORDER_OVERLAPPING_FILTERS)
    assert to_multiset(spark.read.parquet(f"{output_dir}/change_log")) == to_multiset(
        read_table(spark, odd_dir, FEED).distinct()
    )


def test_area_windows(spark, deliver, check):
    output_dir = deliver(monitors.start_area_windows, *OUT_OF_ORDER_OVERLAPPING_FILTERS)
    check(monitors.stream_area_windows, monitors.area_windows(spark, output_dir))


def test_code_alerts(spark, odd_dir, deliver, check):
    start_stream = partial(
        monitors.start_code_alerts, code_lists=read_stored(spark, odd_dir, CODE_TABLES)
    )
    check(
        monitors.stream_unknown_codes,
        spark.read.parquet(
            f"{deliver(start_stream, *OUT_OF_ORDER_OVERLAPPING_FILTERS)}/alerts"
        ),
    )


def test_edit_sessions(spark, deliver, crash_after_publishing, check):
    crash_after_publishing(
        monitors.start_edit_sessions, OUT_OF_ORDER_OVERLAPPING_FILTERS[0]
    )
    output_dir = deliver(
        monitors.start_edit_sessions, OUT_OF_ORDER_OVERLAPPING_FILTERS[1]
    )
    check(monitors.stream_edit_sessions, monitors.read_edit_bursts(spark, output_dir))


def test_status_counts(
    spark, odd_dir, tmp_path, deliver, crash_after_publishing, check
):
    crash_after_publishing(
        status_counts.start_status_counts, OUT_OF_ORDER_OVERLAPPING_FILTERS[0]
    )
    expected_count_df = (
        read_table(spark, odd_dir, FEED)
        .filter(OUT_OF_ORDER_OVERLAPPING_FILTERS[0])
        .selectExpr("count(DISTINCT dr_no)")
    )
    assert to_multiset(
        status_counts.status_counts(spark, str(tmp_path)).selectExpr("sum(n_reports)")
    ) == to_multiset(expected_count_df)
    output_dir = deliver(
        status_counts.start_status_counts, OUT_OF_ORDER_OVERLAPPING_FILTERS[1]
    )
    check(
        status_counts.stream_status_counts,
        status_counts.status_counts(spark, output_dir),
    )


def test_csv_ingest_parses_each_file_using_its_own_header(spark, tmp_path):
    # Synthetic test files.
    line = to_csv_line({"dr_no": 1, "lat": 34, "lon": -118})
    files = {
        "swapped 100%.csv": [HEADER.replace("LAT,LON", "LON,LAT"), line, "cut"],
        "wider[1].csv": [f"Remarks,{HEADER}", f"none,{line}"],
        "narrower.csv": [HEADER.removesuffix(",LON"), line],
    }
    (tmp_path / "inbox").mkdir()
    for name, lines in files.items():
        (tmp_path / "inbox" / name).write_text("\n".join(lines))
        ingest.start_csv_ingest(
            spark, f"{tmp_path}/inbox", str(tmp_path)
        ).awaitTermination()
    store = ingest.IngestedFiles(spark, str(tmp_path))
    assert to_multiset(
        store.read(store.cleansed).select("file_name", "lat")
    ) == to_multiset([("swapped 100%.csv", -118), ("wider[1].csv", 34)])
    assert to_multiset(store.read(BAD_LINES)) == to_multiset(
        [(3, "swapped 100%.csv", "cut", "field_count", None)]
    )
    assert to_multiset(store.read(REJECTED_FILES)) == to_multiset(
        [(f"file:{tmp_path}/inbox/narrower.csv", "lacks the columns ['LON']")]
    )
