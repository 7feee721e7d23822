"""Validate CSV headers and map their fields to the extract columns."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import SparkSession

from blotter.schema import CSV_FIELDS, EXTRACT, COLUMN_TO_HEADER, Table
from blotter.sources.folders import first_line

HEADER = ",".join(CSV_FIELDS)

_GLOB_ESCAPES = str.maketrans({char: "\\" + char for char in "\\*?[]{}"})
_MAX_OPEN_FILES = 16


class HeaderError(ValueError):
    """Raised when a file's header doesn't contain each required column exactly once."""


@dataclass(frozen=True)
class CsvFiles:
    """Valid file paths, glob-escaped for Spark and grouped by header, and the error for each rejected file."""

    by_header: dict[str, list[str]]
    refused: dict[str, str]

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> CsvFiles:
        return cls.at(
            spark, spark.read.text(folder, recursiveFileLookup=True).inputFiles()
        )

    @classmethod
    def at(cls, spark: SparkSession, uris: Sequence[str]) -> CsvFiles:
        """Validate and group files by header, reading only the first line of each. Empty files are skipped."""
        files = cls({}, {})
        paths = sorted(map(unquote, uris))
        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            for path, line in zip(paths, pool.map(partial(first_line, spark), paths)):
                if line is None:
                    continue
                header = line.removeprefix("\N{BYTE ORDER MARK}")
                if error := _get_header_error(header):
                    files.refused[path] = error
                else:
                    files.by_header.setdefault(header, []).append(
                        path.translate(_GLOB_ESCAPES)
                    )
        return files

    def all_usable(self) -> CsvFiles:
        """Return self, or raise HeaderError if any file was rejected."""
        if self.refused:
            raise HeaderError(
                "; ".join(f"{path} {error}" for path, error in self.refused.items())
            )
        return self


def layout(header: str, extra_columns: Mapping[str, str] | None = None) -> Table:
    """Build the schema for a header line, in field order. `extra_columns` maps additional columns to header names.

    Matching ignores ASCII case and uses the first occurrence. Columns outside the extract schema are strings.
    """
    header_names = _parse_header(header)
    column_to_header = {**COLUMN_TO_HEADER, **(extra_columns or {})}
    column_by_position = {
        header_names.index(_normalize_column_name(name)): column
        for column, name in column_to_header.items()
        if _normalize_column_name(name) in header_names
    }
    columns = (
        column_by_position.get(position, f"unused_{position}")
        for position in range(len(header_names))
    )
    return Table(
        "csv_record",
        {column: EXTRACT.columns.get(column, "string") for column in columns},
    )


def _normalize_column_name(name: str) -> bytes:
    return name.encode().lower()


def _parse_header(header: str) -> list[bytes]:
    return [_normalize_column_name(name) for name in next(csv.reader([header]))]


def _get_header_error(header: str) -> str | None:
    try:
        header_names = _parse_header(header)
    except csv.Error as error:
        return f"has no readable header: {error}"
    if missing := [
        name for name in CSV_FIELDS if _normalize_column_name(name) not in header_names
    ]:
        return f"lacks the columns {missing}"
    if duplicates := [
        name
        for name in CSV_FIELDS
        if header_names.count(_normalize_column_name(name)) > 1
    ]:
        return f"repeats the columns {duplicates}"
    return None
