"""Local date and time functions, independent of the session time zone and parser policy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MIDNIGHT = timedelta(0)

# The source data formats dates as MM/dd/yyyy followed by this fixed suffix, and times of day as HHmm.
_MIDNIGHT_SUFFIX = " 12:00:00 AM"
_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"
_TIME_PATTERN = r"^(([01]?[0-9]|2[0-3])?[0-5])?[0-9]\z"


def parse_date(text: Column) -> Column:
    """Parse the leading MM/dd/yyyy date in `text`. Returns null if invalid."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_time_of_day(text: Column) -> Column:
    """Parse HHmm, with optional leading zeros, as an interval since midnight. Returns null if invalid."""
    hhmm = text.try_cast("int")
    minutes = F.floor(hhmm / 100) * 60 + hhmm % 100
    return F.when(text.rlike(_TIME_PATTERN), minutes.cast("interval minute"))


def parse_local_time(
    date_text: Column, time_text: Column, default_time: timedelta | None = MIDNIGHT
) -> Column:
    """Parse a date and time as timestamp_ntz. An invalid time falls back to `default_time`, or null if that is None."""
    return parse_date(date_text).cast("timestamp_ntz") + F.coalesce(
        parse_time_of_day(time_text), F.lit(default_time)
    )


def format_date(date: Column) -> Column:
    """Format a date to match the source data."""
    month = _zero_pad(F.month(date), 2)
    day_of_month = _zero_pad(F.day(date), 2)
    year = _zero_pad(F.year(date), 4)
    return F.concat(
        month, F.lit("/"), day_of_month, F.lit("/"), year, F.lit(_MIDNIGHT_SUFFIX)
    )


def format_time_of_day(timestamp: Column) -> Column:
    """Format as HHmm. Avoids date_format, which shifts times that fall in a DST gap of the session time zone."""
    return _zero_pad(F.hour(timestamp) * 100 + F.minute(timestamp), 4)


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def hour_or_unknown(timestamp: Column) -> Column:
    """Return the hour, or -1 at exactly midnight, which cleansing also uses as the default for unknown times."""
    return F.when(
        timestamp == timestamp.cast("date").cast("timestamp_ntz"), -1
    ).otherwise(F.hour(timestamp))


def time_slot(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket of size `width` that contains `timestamp`."""
    elapsed = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    truncated_quotient = F.call_function("div", elapsed, F.lit(width))
    return truncated_quotient - (truncated_quotient * F.lit(width) > elapsed).cast(
        "int"
    )
