"""Test jobs on small synthetic edge-case inputs against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from blotter.jobs import all_jobs
from blotter.schema import (
    AREA,
    CRIME,
    CSV_LINES,
    EXTRACT,
    FEED,
    LINK,
    LOCATION,
    PREMISES,
    REPORT,
    STATUS,
    WEAPON,
)
from blotter.sources.csv_layout import HEADER
from tests.odd_rows import to_csv_line
from tests.support import to_multiset, write_data_dir

NAN = math.nan
NOON = datetime(2024, 1, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


def rows(columns, *values):
    """Build row dicts from tuples or scalars, keyed by the space-separated column names."""
    return [
        dict(
            zip(columns.split(), row if isinstance(row, tuple) else (row,), strict=True)
        )
        for row in values
    ]


def reports(columns, *values):
    return [
        {REPORT.id: report_id, **row}
        for report_id, row in enumerate(rows(columns, *values), 1)
    ]


def make_changes(columns, *values):
    return [
        {"load_no": 1, "published_at": NOON, **row}
        for row in rows(f"change_id {columns}", *values)
    ]


def make_archive_lines(**files):
    lines = [
        (name, line)
        for name, file_lines in files.items()
        for line in (HEADER, *file_lines)
    ]
    return [
        (line_no, name, line if isinstance(line, str) else to_csv_line(line))
        for line_no, (name, line) in enumerate(lines)
    ]


@pytest.fixture
def run(spark, tmp_path, request):
    """Return a function that runs a job on the given tables. The test must be named ``test_<job name>``."""
    job = all_jobs()[request.node.name.removeprefix("test_")]
    return lambda tables: job(spark, write_data_dir(tmp_path, tables))


def assert_rows_match(result, *expected):
    def round_floats(row):
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    assert to_multiset(
        map(round_floats, to_multiset(result).elements())
    ) == to_multiset(map(round_floats, expected))


def test_infer_csv_types(run):
    lines = rows(
        "dr_no time_occ area crm_cd lat lon",
        (2**31, "0845", -(2**31), 2**63, "1.5", "1."),
        (1, "0", 7, None, 2, "+2"),
    )
    result_df = run({CSV_LINES: make_archive_lines(a=[*lines, "1,2"])}).filter(
        "field_no IN (1, 2, 4, 5, 7, 23, 24)"
    )
    assert_rows_match(
        result_df,
        (1, "DR_NO", 0, 2, 0, 0, 0, "bigint"),
        (2, "Date Rptd", 2, 0, 0, 0, 0, "string"),
        (4, "TIME OCC", 0, 2, 0, 0, 1, "int"),
        (5, "AREA", 0, 2, 0, 0, 0, "int"),
        (7, "Crm Cd", 1, 1, 0, 0, 0, "double"),
        (23, "LAT", 0, 1, 1, 0, 0, "double"),
        (24, "LON", 0, 0, 0, 2, 0, "string"),
    )


def test_date_time_parse_audit(run):
    times = ["0", "0000", "845", "2359", "2400", "0860", ""]
    dates = ["02/29/2020 x", "02/29/2021", *[None] * 5]
    assert_rows_match(
        run({EXTRACT: rows("time_occ date_occ", *zip(times, dates))}).drop("example"),
        ("date_rptd", "missing", 7, 0),
        *(
            ("date_occ", *row)
            for row in [("valid", 1, 1), ("invalid", 1, 1), ("missing", 5, 0)]
        ),
        *(
            ("time_occ", *row)
            for row in [
                ("midnight", 2, 2),
                ("padded", 1, 1),
                ("valid", 1, 1),
                ("invalid", 2, 2),
            ]
        ),
        ("time_occ", "missing", 1, 1),
    )


def test_location_spellings(run):
    spellings = rows(
        "location",
        "1 ELM PL",
        "1 ELM PL",
        "1  ELM PLACE",
        "1  ELM PLACE",
        "1\tELM PL",
        "1 elm pl",
        None,
    )
    assert_rows_match(run({EXTRACT: spellings}), ("1 ELM PL", 3, 5, "1  ELM PLACE", 2))


def test_extract_column_profile(run):
    result_df = run(
        {
            EXTRACT: rows(
                "lat status",
                (NAN, "😀😀"),
                (NAN, ""),
                (0.0, None),
                (-0.0, None),
                (0.0, None),
            )
        }
    )
    filtered_df = result_df.filter("column_name IN ('lat', 'status', 'location')")
    assert_rows_match(
        filtered_df,
        ("lat", 5, 0, 2, 3, None),
        ("status", 5, 3, 2, 1, 2),
        ("location", 5, 5, 0, 0, None),
    )


def test_functional_dependency_check(run):
    result_df = run(
        {
            EXTRACT: rows(
                "area area_name",
                (1, "a"),
                (1, "a"),
                (1, "A"),
                (1, "a "),
                (1, None),
                (2, "b"),
            )
        }
    )
    filtered_df = result_df.filter("determinant IN ('area', 'area_name', 'status')")
    assert_rows_match(
        filtered_df,
        ("area", "area_name", 2, 1, 2, False),
        ("area_name", "area", 4, 0, 0, True),
        ("status", "status_desc", 0, 0, 0, True),
    )


def test_dropped_crime_codes(run):
    extract = rows(
        "dr_no crm_cd crm_cd_1 crm_cd_4",
        (1, None, 7, 7),
        (1, None, 7, 5),
        (None, 5, 8, None),
    )
    assert_rows_match(
        run({EXTRACT: extract, CRIME: [(8, None)]}), (7, 3, 1, False), (8, 1, 0, True)
    )


def test_duplicate_report_keys(run):
    extract = rows(
        "dr_no lat",
        (1, NAN),
        (1, NAN),
        (2, NAN),
        (2, None),
        (2, None),
        (3, 1.0),
        (None, 1.0),
    )
    assert_rows_match(
        run({EXTRACT: extract}),
        (1, 2, 1, "copies"),
        (2, 3, 2, "conflict"),
        (None, 1, 1, "null_key"),
    )


def test_duplicate_bridge_pairs(run):
    codes = [
        (1, 7, 7, None),
        (1, 7, 7, 7),
        (2, 7, None, None),
        (2, None, 7, None),
        (None, 7, 7, 7),
    ]
    assert_rows_match(
        run({EXTRACT: rows("dr_no crm_cd_1 crm_cd_2 crm_cd_4", *codes)}), (1, 7, 3)
    )


def test_dimension_conflicts(run):
    extract = rows(
        "area area_name",
        (1, "a"),
        (1, "a"),
        (1, None),
        (2, "b"),
        (None, "c"),
        (None, "d"),
    )
    assert_rows_match(
        run({EXTRACT: extract}), ("area", "1", "a", 2, 2), ("area", "1", None, 1, 2)
    )


def test_foreign_key_orphans(run):
    extract = rows(
        "dr_no status location crm_cd_1 crm_cd_2",
        (5, "op", "1  A PLACE", 7, 7),
        (3, "op", "B", None, None),
        (None, "X", "C", 8, 8),
    )
    result_df = run(
        {EXTRACT: extract, STATUS: [("OP", None)], LOCATION: [(1, "1 A PL")]}
    )
    assert_rows_match(
        result_df, ("status", "op", 2, 3), ("location", "B", 1, 3), ("crime", "7", 1, 5)
    )


def test_location_rank_drift(run):
    # Ranks in the extract: A = 2, B = 4, C = 5.
    extract = rows(
        "dr_no location", (1, None), (None, "A"), (None, "A"), (None, "B"), (None, "C")
    )
    locations = [(1, "Z"), (2, "A"), (4, "C"), (5, None)]
    result_df = run(
        {
            EXTRACT: extract,
            LOCATION: locations,
            REPORT: reports("location_id_fk", 4, 4, 1),
        }
    )
    assert_rows_match(result_df, (4, "C", "B", 2, 1), (5, None, "C", 0, 0))


def test_unused_dimension_rows(run):
    stored = {
        LOCATION: [(1, "A"), (2, "A")],
        STATUS: [("O", "open")],
        CRIME: [(7, "a"), (8, None)],
        LINK: [(9, 7)],
    }
    result_df = run(
        {
            **stored,
            REPORT: reports("location_id_fk status_code", (1, "O "), (None, None)),
        }
    )
    assert_rows_match(
        result_df, ("location", "2", "A"), ("status", "O", "open"), ("crime", "8", None)
    )


def test_reconcile_extract_with_store(run):
    stored = reports(
        "victim_sex victim_decent latitude",
        ("X", "X", NAN),
        ("X", "X", None),
        ("X", "X", 1.0),
    )
    extract = rows("dr_no lat", (1, 5.0), (1, NAN), (2, NAN), (4, 1.0), (None, 1.0))
    assert_rows_match(
        run({REPORT: stored, EXTRACT: extract}),
        (2, "differs"),
        (3, "withdrawn"),
        (4, "not_stored"),
    )


def test_merge_cardinality_check(run):
    feed = make_changes(
        "load_no dr_no",
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 2),
        (4, 1, 2),
        (5, 2, 2),
        (6, 2, 2),
        (7, 2, 3),
        (7, 2, 3),
    )
    result_df = run({FEED: feed, REPORT: reports("victim_age", 30)})
    assert_rows_match(
        result_df,
        (1, 1, 2, 2, "double_update"),
        (1, 2, 2, 4, "double_insert"),
        (2, 2, 2, 6, "double_update"),
    )


def test_merge_bridge_by_pair(run):
    feed = make_changes(
        "dr_no crm_cd crm_cd_1 crm_cd_2",
        (1, 1, 7, 9, None),
        (2, 1, 8, 8, 7),
        (3, 2, 9, 9, 404),
    )
    result_df = run({FEED: feed, LINK: [(1, 7), (1, 6), (3, 6)]})
    assert_rows_match(
        result_df,
        (1, 7, "kept"),
        (1, 6, "stale"),
        (1, 8, "late"),
        (2, 9, "new"),
        (3, 6, "kept"),
    )


def test_merge_change_log(run):
    stored = reports(
        "victim_age victim_sex victim_decent latitude", (30, "F", "X", NAN)
    )
    feed = make_changes(
        "dr_no area lat", (9, 1, 4, NAN), (8, 1, 5, 1.0), (7, 2, 4, 1.0)
    )
    assert_rows_match(
        run({REPORT: stored, FEED: feed}),
        (1, "victim_age", 9, "cleared", "30", None),
        (1, "victim_sex", 9, "altered", "F", "X"),
        (1, "area_id_fk", 9, "filled", None, "4"),
    )


def test_backlog_at_month_ends(run):
    february = datetime(2025, 2, 1)
    versions = [
        (1, 1, february - ONE_MICROSECOND, 1, "OP"),
        (2, 1, february, None, "AR"),
        (3, None, datetime(2025, 4, 9), 1, "OP"),
    ]
    result_df = run({FEED: make_changes("dr_no published_at area status", *versions)})
    assert_rows_match(
        result_df,
        (date(2025, 1, 1), 1, 1, 1),
        (date(2025, 2, 1), None, 1, 0),
        (date(2025, 4, 1), None, 1, 0),
    )


def test_late_changes_by_load(run):
    feed = make_changes(
        "load_no dr_no",
        (5, 1, 1),
        (6, 1, 2),
        (3, 2, 1),
        (3, 2, 1),
        (4, 2, 2),
        (7, 2, 2),
        (1, 2, None),
    )
    assert_rows_match(run({FEED: feed}), (1, 2, 2, 0, 2, 0), (2, 5, 4, 3, 2, 1))


def test_stream_csv_ingest(run):
    valid_rows = rows(
        "dr_no date_rptd", (1, "03/02/2020"), (1, "03/01/2020"), (None, "02/30/2020")
    )
    result_df = run(
        {
            CSV_LINES: make_archive_lines(
                a=[*valid_rows, "", HEADER, "1,2", "1,2"], b=["x"], c=[]
            )
        }
    )
    assert_rows_match(
        result_df,
        ("a", 3, 2, 1, date(2020, 3, 1), date(2020, 3, 2)),
        ("b", 0, 1, 0, None, None),
    )


def test_reports_by_crime(run):
    versions = [
        (1, 7, "a", 7, 7),
        (1, 7, "B", 8, 9),
        (2, 7, None, 7, None),
        (None, 8, None, 7, None),
        (3, 6, "c", None, None),
    ]
    assert_rows_match(
        run({EXTRACT: rows("dr_no crm_cd crm_cd_desc crm_cd_1 crm_cd_3", *versions)}),
        (7, "a", 2),
        (8, None, 1),
    )


def test_area_month_trend(run):
    stored = reports(
        "area_id_fk date_occured",
        *[(1, datetime(2023, 1, 31))] * 2,
        (1, NOON),
        (2, datetime(2024, 2, 1)),
    )
    result_df = run({REPORT: stored, AREA: [(1, "North")]})
    assert result_df.count() == 2 * 14
    assert_rows_match(
        result_df.filter("area_id = 1 AND month_start >= '2023-12-01'"),
        (1, date(2023, 12, 1), "North", 0, 2, None, None),
        (1, date(2024, 1, 1), "North", 1, 1, 2, 0.5),
        (1, date(2024, 2, 1), "North", 0, 1, 0, None),
    )


def test_top_crimes_per_area(run):
    links = [*((1, crime) for crime in range(1, 8)), (2, 7)]
    result_df = run(
        {
            REPORT: reports("area_id_fk date_occured", *[(1, NOON)] * 4),
            LINK: links,
            CRIME: [(7, "a")],
        }
    )
    assert_rows_match(
        result_df,
        (1, 2024, 1, 7, "a", 2, 0.5),
        *((1, 2024, crime + 1, crime, None, 1, 0.25) for crime in (1, 2, 3, 4)),
    )


def test_weekday_hour_profile(run):
    # The third timestamp falls in a daylight saving time gap in the test time zone.
    monday = datetime(2024, 1, 1)
    stored = reports(
        "date_occured",
        monday,
        monday + timedelta(minutes=1),
        *[datetime(2024, 3, 10, 2, 30)] * 2,
        None,
    )
    result_df = run(
        {REPORT: stored, LINK: [(report_id, 7) for report_id in range(1, 6)]}
    )
    assert_rows_match(
        result_df, (7, 1, -1, 1, 0.25), (7, 1, 0, 1, 0.25), (7, 7, 2, 2, 0.5)
    )


def test_victim_breakdown(run):
    result_df = run(
        {
            REPORT: reports(
                "victim_sex victim_age weapon_id_fk",
                ("F", 9, 1),
                ("F", 10, None),
                (None, 0, None),
            )
        }
    )
    assert_rows_match(
        result_df.filter("totals IN (3, 6, 7)").drop("victim_decent"),
        *[
            (3, "F", None, 2, 1, 9.5),
            (3, None, None, 1, 0, None),
            (7, None, None, 3, 1, 9.5),
        ],
        *[
            (6, None, 0, 1, 1, 9.0),
            (6, None, 10, 1, 0, 10.0),
            (6, None, None, 1, 0, None),
        ],
    )


def test_weapon_use_by_premises(run):
    cases = [
        (1, 5, "AR"),
        (1, 4, "ar"),
        (1, None, None),
        (1, None, "OP"),
        (None, None, "YA"),
    ]
    stored = reports("premisis_id_fk weapon_id_fk status_code", *cases)
    result_df = run({REPORT: stored, PREMISES: [(1, "Pier")], WEAPON: [(4, "Oar")]})
    assert_rows_match(
        result_df,
        (1, "Pier", 4, 0.5, 0.25, 4, "Oar"),
        (None, None, 1, 0.0, 1.0, None, None),
    )


def test_reporting_delay_percentiles(run):
    stored = reports(
        "date_reported date_occured",
        *((NOON.date(), NOON - timedelta(days)) for days in range(-1, 10)),
    )
    assert_rows_match(run({REPORT: stored}), (None, 2024, 10, 4.5, 4, 8, 9, 9))


def test_crime_code_pairs(run):
    result_df = run({LINK: [(1, 7), (1, 8), (1, 9), (2, 7), (2, 8), (3, 7), (4, 6)]})
    assert_rows_match(
        result_df, (7, 8, 2, 3, 2, 4 / 3), (7, 9, 1, 3, 1, 4 / 3), (8, 9, 1, 2, 1, 2.0)
    )


def test_daily_volume_spikes(run):
    # Day 27 lacks a full baseline window. On day 28, three reports reach 3x the daily mean of 28 prior reports, but not of 29.
    counts = {
        (1, 0): 28,
        (1, 28): 3,
        (2, 0): 29,
        (2, 28): 3,
        (3, 27): 9,
        (4, 0): 99,
        (4, 29): 3,
        (5, 28): 2,
    }
    events = [
        (area, NOON + timedelta(day))
        for (area, day), n in counts.items()
        for _ in range(n)
    ]
    result_df = run({REPORT: reports("area_id_fk date_occured", *events)})
    assert_rows_match(
        result_df,
        (1, date(2024, 1, 29), 3, 28, 3.0),
        (4, date(2024, 1, 30), 3, 0, None),
    )


def test_location_variant_clusters(run):
    result_df = run(
        {LOCATION: enumerate(["1 ELM", " 1 elms ", "1 ALMS", "2 ELM", "1 LEM", None])}
    )
    assert_rows_match(result_df, (0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1))


def test_hotspot_regions(run):
    # The mean is 2 reports per cell; a cell at the mean does not count as dense.
    counts = {
        (-1, -1): 3,
        (0, 0): 3,
        (0, 1): 2,
        (0, 2): 3,
        (9, 0): 1,
        (9, 5): 1,
        (9, 9): 1,
    }
    points = [
        ((y + 0.5) / 200, (x + 0.5) / 200)
        for (y, x), n in counts.items()
        for _ in range(n)
    ]
    result_df = run(
        {
            REPORT: reports(
                "latitude longitude", *points, (0.0, 0.0), (NAN, 1.0), (91.0, 1.0)
            )
        }
    )
    assert_rows_match(
        result_df,
        (-1, -1, 3, -1, -1, 2, 6),
        (0, 0, 3, -1, -1, 2, 6),
        (0, 2, 3, 0, 2, 1, 3),
    )


def test_duplicate_report_clusters(run):
    half_hour = timedelta(minutes=30)
    times = [
        NOON,
        NOON + half_hour,
        NOON + 2 * half_hour,
        NOON + 3 * half_hour + ONE_MICROSECOND,
        NOON,
    ]
    stored = reports(
        "date_occured latitude longitude", *((time, 1.0, 1.0) for time in times)
    )
    result_df = run(
        {REPORT: stored, LINK: [(1, 7), (2, 7), (2, 8), (3, 8), (4, 8), (5, 9)]}
    )
    assert_rows_match(result_df, (1, 1, 3), (2, 1, 3), (3, 1, 3))


def test_delivery_drift(run):
    feed = make_changes(
        "load_no area",
        (1, 1, 1),
        (2, 1, 2),
        (3, 2, 1),
        (3, 2, 1),
        (4, 2, 1),
        (5, 2, 1),
        (6, 2, None),
    )
    assert_rows_match(
        run({FEED: feed}).filter("column_name = 'area'"),
        (1, "area", 2, 2, None),
        (2, "area", 4, 1, 0.5),
    )
