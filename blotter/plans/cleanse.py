"""The first step of every load: quarantine rows that exceed length limits and cleanse the rest."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.logic import any_of
from blotter.functions.text import exceeds_length, normalize_text
from blotter.functions.times import MIDNIGHT, parse_date, parse_local_time
from blotter.jobs import job
from blotter.schema import MAX_CODE_LENGTH, EXTRACT, FEED, MAX_TEXT_LENGTH, Table
from blotter.sources.parquet import read_table

# Abbreviations applied to addresses, and the default code for an unknown victim sex or descent.
ADDRESS_ABBREVIATIONS = {"PLACE": "PL"}
UNKNOWN_VICTIM_CODE = "X"

# Database column length limits, keyed by source column. location is measured after cleansing.
MAX_LENGTHS = {
    "area_name": MAX_TEXT_LENGTH,
    "crm_cd_desc": MAX_TEXT_LENGTH,
    "vict_sex": MAX_CODE_LENGTH,
    "vict_descent": MAX_CODE_LENGTH,
    "premis_desc": MAX_TEXT_LENGTH,
    "weapon_desc": MAX_TEXT_LENGTH,
    "status": MAX_CODE_LENGTH,
    "status_desc": MAX_TEXT_LENGTH,
    "location": MAX_TEXT_LENGTH,
}

TOO_LONG_ROWS = Table("too_long", {"load_label": "string", **FEED.columns})


def location_name() -> Column:
    """Normalise the source address to the format stored in the location table."""
    return normalize_text(F.col("location"), ADDRESS_ABBREVIATIONS)


def is_too_long() -> Column:
    """Return whether a source row exceeds any limit in MAX_LENGTHS. The result is never null."""
    length_checks = {
        name: exceeds_length(name, limit) for name, limit in MAX_LENGTHS.items()
    }
    # Cleansing never lengthens an address, so only those already over the limit are cleansed and rechecked.
    length_checks["location"] &= F.length(location_name()) > MAX_LENGTHS["location"]
    return any_of(length_checks.values())


def cleanse(df: DataFrame, default_clock: timedelta | None = MIDNIGHT) -> DataFrame:
    """Parse dates, normalise the address into location_name and fill null victim codes.

    Unparseable dates become null. An unparseable time of day falls back to `default_clock`; if that is
    None, date_occured becomes null instead. All rows and all other columns are preserved.
    """
    cleansed_cols = {
        "date_rptd": parse_date(F.col("date_rptd")),
        "date_occ": parse_local_time(
            F.col("date_occ"), F.col("time_occ"), default_clock
        ),
        "location": location_name(),
    }
    return (
        df.withColumns(cleansed_cols)
        .withColumnsRenamed(
            {
                "date_rptd": "date_reported",
                "date_occ": "date_occured",
                "location": "location_name",
            }
        )
        .fillna(UNKNOWN_VICTIM_CODE, ["vict_sex", "vict_descent"])
        .drop("time_occ")
    )


def get_accepted_rows(df: DataFrame) -> DataFrame:
    """Cleanse and return the source rows that are within the database length limits."""
    return cleanse(df.filter(~is_too_long()))


def too_long_rows(df: DataFrame, load_label: str) -> DataFrame:
    """Return the raw rows that exceed a length limit, with the columns of the TOO_LONG_ROWS quarantine table."""
    missing_cols = {
        name: F.lit(None) for name in FEED.columns if name not in df.columns
    }
    return df.filter(is_too_long()).withColumns(
        {"load_label": F.lit(load_label), **missing_cols}
    )


@job
def cleanse_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse every row of the extract: parse dates and times, normalise addresses and fill null victim codes."""
    return cleanse(read_table(spark, data_dir, EXTRACT))
