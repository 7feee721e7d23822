"""Test CSV downloads with varying column layouts against a reference parser built on Python's csv module."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from blotter.plans.backfill import (
    REPORT_WITH_CORNER,
    METHOD_LINK,
    backfill,
    backfill_further_columns,
)
from blotter.plans.cleanse import MAX_LENGTHS
from blotter.schema import EXTRACT, COLUMN_TO_HEADER, LOCATION, REPORT, WIDE_CSV_LINES
from blotter.sources.csv_layout import HEADER
from blotter.sources.parquet import table_path
from tests.odd_rows import to_csv_line
from tests.support import to_multiset, connect_duckdb, frame, sample_dir


def cleansed(address):
    return address and re.sub(r"\s+", " ", address, flags=re.ASCII).replace(
        "PLACE", "PL"
    )


def parse_field(field, kind):
    if not field or kind == "string":
        return field or None
    if kind == "double" and re.fullmatch(r"[-+.0-9eE]+", field):
        return float(field)
    if (
        re.fullmatch(r"[-+]?[0-9]+", field)
        and int(field).bit_length() < {"int": 32, "bigint": 64}[kind]
    ):
        return int(field)
    raise ValueError(field)


def read_with_reference_parser(data_dir):
    """Return the valid records, the malformed lines as (file name, line) pairs, and the rejected file names."""
    lines_by_file = defaultdict(list)
    records = []
    bad_lines = []
    rejected_files = []
    for row in (
        pq.read_table(table_path(data_dir, WIDE_CSV_LINES))
        .sort_by("line_id")
        .to_pylist()
    ):
        lines_by_file[row["file_name"]].append(row["line"])
    for file_name, (header, *lines) in lines_by_file.items():
        header = header.removeprefix("\N{BYTE ORDER MARK}")
        column_names = next(csv.reader([header.lower()]))
        if any(
            column_names.count(name.lower()) != 1 for name in COLUMN_TO_HEADER.values()
        ):
            rejected_files.append(file_name)
            continue
        for line in (line for line in lines if line.strip(" ") and line != header):
            try:
                fields = dict(
                    reversed(
                        list(zip(column_names, next(csv.reader([line])), strict=True))
                    )
                )
                record = {
                    name: parse_field(fields[COLUMN_TO_HEADER[name].lower()], dtype)
                    for name, dtype in EXTRACT.columns.items()
                }
            except ValueError:
                bad_lines.append((file_name, line))
                continue
            cleansed_record = record | {"location": cleansed(record["location"])}
            if all(
                len(cleansed_record[name] or "") <= limit
                for name, limit in MAX_LENGTHS.items()
            ):
                records.append(
                    (
                        record,
                        cleansed(fields.get("nearest corner")),
                        fields.get("method codes", ""),
                    )
                )
    return records, bad_lines, rejected_files


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_backfill_matches_reference_implementation(spark, sample):
    connection = connect_duckdb(sample_dir(sample))
    location_id_by_report = dict(
        connection.sql(
            "SELECT report_id_pk, coalesce(location_id_fk, 0) FROM stored_report"
        ).fetchall()
    )
    locations = connection.sql(
        "SELECT location_name, location_id_pk FROM stored_location ORDER BY 2 DESC"
    ).fetchall()
    corners, method_codes, location_ids = (
        {},
        defaultdict(set),
        dict(locations) | {None: None},
    )
    for record, corner, codes in read_with_reference_parser(sample_dir(sample))[0]:
        method_codes[report_id := record["dr_no"]].update(
            filter(None, codes.split(" "))
        )
        if report_id in location_id_by_report and corner and len(corner) <= 255:
            corners[report_id] = max(corner, corners.get(report_id, ""))
    next_id = 1 + max(locations[0][1], *location_id_by_report.values())
    location_ids |= {
        name: key
        for key, name in enumerate(
            sorted(set(corners.values()) - set(location_ids)), next_id
        )
    }
    expected = (
        (
            key,
            location_ids[corners.get(key)],
            corners.get(key),
            ",".join(sorted(method_codes[key])),
        )
        for key in location_id_by_report
    )
    assert to_multiset(
        backfill_further_columns(spark, sample_dir(sample))
    ) == to_multiset(expected)


def test_backfill_is_idempotent(spark, tmp_path):
    # Synthetic records in a file with a duplicate "nearest corner" column.
    lines = [
        f"{HEADER},nearest corner,Nearest Corner,METHOD CODES",
        f"{to_csv_line({'dr_no': 1})},OAK  PLACE,Z, 07 7  07",
    ]
    (tmp_path / "wide.csv").write_text(
        "\n".join([*lines, f"{to_csv_line({'dr_no': 1})},{'Z' * 256},,"])
    )
    stored_tables = {
        REPORT: frame(spark, REPORT, [{REPORT.id: 1, "location_id_fk": 9}]),
        LOCATION: frame(spark, LOCATION, [(3, "A")]),
    }
    for _ in range(2):
        store = backfill(stored_tables, f"{tmp_path}/wide.csv", f"{tmp_path}/store")
        assert to_multiset(
            store.read(REPORT_WITH_CORNER).select("location_id_fk", "corner_id_fk")
        ) == to_multiset([(9, 10)])
        assert to_multiset(store.read(LOCATION)) == to_multiset(
            [(3, "A"), (10, "OAK PL")]
        )
        assert to_multiset(store.read(METHOD_LINK)) == to_multiset(
            [(1, "07"), (1, "7")]
        )
        stored_tables = {table: store.read(table) for table in stored_tables}
