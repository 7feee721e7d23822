"""Tests for reading and writing CSV. All lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
from itertools import product

import pytest

from blotter.schema import CSV_FIELDS, CSV_LINES, EXTRACT
from blotter.sources import csv_archive
from blotter.sources.csv_files import read_by_header, write_csv
from blotter.sources.csv_layout import HEADER, HeaderError
from blotter.sources.csv_lines import parse_lines, read_download, split_lines
from tests.odd_rows import to_csv_line, generate_edge_case_tables
from tests.support import to_multiset, configured, frame


def test_split_lines_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product('a," ', repeat=length)
    ]
    lines = [line for line in lines if line.strip()]
    actual = dict(split_lines(frame(spark, "line string", zip(lines))).collect())
    assert actual == {
        line: [field or None for field in next(csv.reader([line]))] for line in lines
    }


def test_large_quoted_field_is_not_truncated(spark):
    (row,) = split_lines(
        frame(spark, "line string", [('"' + 'a"",' * 200_000 + '",b',)])
    ).collect()
    assert row.fields == ['a",' * 200_000, "b"]


def test_read_download_separates_valid_and_malformed_lines(spark, tmp_path):
    valid_line = to_csv_line(
        {"dr_no": 1, "time_occ": "0845", "area": "07", "location": " 1 ELM, REAR "}
    )
    lines = [
        HEADER,
        valid_line,
        "",
        "  ",
        valid_line,
        "1,2",
        to_csv_line({"vict_age": "old", "lat": "north"}),
    ]
    (tmp_path / "part 1+2.csv").write_text("﻿" + "\r\n".join(lines), encoding="utf-8")
    records, malformed = read_download(spark, str(tmp_path))
    assert to_multiset(
        records.select("dr_no", "time_occ", "area", "location")
    ) == to_multiset([(1, "0845", 7, " 1 ELM, REAR ")] * 2)
    assert to_multiset(
        malformed.select("file_name", "line", "reason", "bad_column")
    ) == to_multiset(
        [
            ("part 1+2.csv", "1,2", "field_count", None),
            ("part 1+2.csv", lines[-1], "bad_number", "vict_age"),
        ]
    )


def test_read_download_parses_each_file_by_its_own_header(spark, tmp_path):
    # The second file has its columns in reverse order, plus an extra column that the load ignores.
    header = ",".join(["Remarks", *reversed(CSV_FIELDS)])
    lines = [
        header,
        '"a, b",-41.5' + "," * 23 + "2",
        'say "hi",+.5' + "," * 23 + "3",
        "," * 24 + "four",
        "," * 23,
    ]
    (tmp_path / "usual.csv").write_text(
        "\n".join([HEADER, to_csv_line({"dr_no": 1, "lon": 7})])
    )
    (tmp_path / "changed.csv").write_text("\n".join(lines))
    records, malformed = read_download(spark, str(tmp_path))
    assert to_multiset(records.select("dr_no", "lon")) == to_multiset(
        [(1, 7.0), (2, -41.5), (3, 0.5)]
    )
    assert to_multiset(malformed.select("reason", "bad_column")) == to_multiset(
        [("bad_number", "dr_no"), ("field_count", None)]
    )


def test_fast_path_and_fallback_parse_same_values(spark):
    texts = [
        "a",
        " a ",
        "a,b",
        ",",
        " ",
        "\\",
        "a\\,",
        "#",
        "\0",
        "null",
        "NaN",
        "\t",
        "é😀",
    ]
    rows = [
        {"dr_no": 10**17, "vict_age": -7, "status": text, "location": text, "lat": -0.1}
        for text in texts
    ]
    expected = to_multiset(frame(spark, EXTRACT, rows))
    # A leading plus sign is valid, but routes the line to the fallback parser.
    for sign in ("", "+"):
        records, _ = parse_lines(
            frame(spark, CSV_LINES, [{"line": sign + to_csv_line(row)} for row in rows])
        )
        assert to_multiset(records.drop("file_name")) == expected


def test_any_column_layout_round_trips_except_empty_strings(spark, tmp_path):
    df = frame(spark, EXTRACT, generate_edge_case_tables(seed=2)[EXTRACT]).repartition(
        2
    )
    write_csv(df, f"{tmp_path}/usual")
    write_csv(
        df.selectExpr("'a, remark' AS Remarks", *reversed(df.columns)),
        f"{tmp_path}/other [layout] 100%",
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = to_multiset(
            read_by_header(spark, str(tmp_path), multi_line=True).drop("file_path")
        )
    assert actual == to_multiset(df.union(df).replace("", None))


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        ([name for name in CSV_FIELDS if name != "Vict Age"], "lacks.*Vict Age"),
        (
            [name for name in CSV_FIELDS if name != "DR_NO"],
            r"lacks the columns \['DR_NO'\]",
        ),
        ([*CSV_FIELDS, "LAT"], "repeats.*LAT"),
    ],
)
@pytest.mark.parametrize("read", [read_by_header, read_download])
def test_rejects_download_if_any_file_has_invalid_header(
    spark, tmp_path, read, header, complaint
):
    (tmp_path / "fine.csv").write_text(HEADER + "\n")
    (tmp_path / "wrong.csv").write_text(",".join(header) + "\n")
    with pytest.raises(HeaderError, match=f"wrong.csv {complaint}"):
        read(spark, str(tmp_path))


def test_large_file_is_partitioned_and_malformed_line_numbers_are_preserved(
    spark, tmp_path
):
    lines = [
        HEADER.lower(),
        *(to_csv_line({"dr_no": report_id}) for report_id in range(3000)),
    ]
    (tmp_path / "clean.csv").write_text("\n".join(lines))
    lines[1], lines[1200], lines[2999] = "second", "", "last but one"
    (tmp_path / "damaged.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert (
            len(
                to_multiset(
                    read_by_header(spark, f"{tmp_path}/clean.csv").selectExpr(
                        "spark_partition_id()"
                    )
                )
            )
            > 5
        )
        records, malformed = read_download(spark, f"{tmp_path}/damaged.csv")
    assert len(records.inputFiles()) > 5 and records.count() == 2997
    assert to_multiset(malformed.select("line_id", "line")) == to_multiset(
        [(2, "second"), (3000, "last but one")]
    )


def test_reads_compressed_files_and_skips_empty_files(spark, tmp_path):
    (tmp_path / "reports.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{to_csv_line({'dr_no': 1})}".encode())
    )
    (tmp_path / "empty.csv").touch()
    assert to_multiset(
        read_download(spark, str(tmp_path))[0].select("dr_no")
    ) == to_multiset([(1,)])


def test_restore_files_writes_header_to_every_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_archive, "LINES_PER_PART", 10)
    lines = ["own,header", *map(str, range(24))]
    csv_archive.restore_files(
        frame(
            spark,
            CSV_LINES,
            [(3 * index, "a.csv", line) for index, line in enumerate(lines)],
        ),
        str(tmp_path),
    )
    parts = [file.read_text().splitlines() for file in sorted(tmp_path.rglob("*.txt"))]
    assert [part[0] for part in parts] == lines[:1] * 3 and [
        line for part in parts for line in part[1:]
    ] == lines[1:]
