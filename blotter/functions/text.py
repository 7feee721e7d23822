"""Column functions for text normalization and length checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.logic import any_of

_SHA256_HEX_LENGTH = 64


def normalize_text(text: Column, abbreviations: Mapping[str, str]) -> Column:
    """Collapse ASCII whitespace to single spaces, then apply `abbreviations`, including within words."""
    result = F.regexp_replace(text, r"\s+", " ")
    for word, abbreviation in abbreviations.items():
        result = F.replace(result, F.lit(word), F.lit(abbreviation))
    return result


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, preserving accented characters and string length."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def exceeds_length(col_name: str, limit: int) -> Column:
    """Check whether the column exceeds `limit` code points, short-circuiting on byte length."""
    return (F.octet_length(col_name) > limit) & (F.length(col_name) > limit)


def any_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any of the given columns exceeds its maximum length in code points. Never returns null."""
    return any_of(
        exceeds_length(col_name, limit) for col_name, limit in max_lengths.items()
    )


def as_text(col_name: str) -> Column:
    return F.col(col_name).cast("string")


def concat_key(key: Sequence[str]) -> Column:
    """Concatenate the key columns with colons. Returns null if any of them is null."""
    result = as_text(key[0])
    for col_name in key[1:]:
        result = F.concat(result, F.lit(":"), as_text(col_name))
    return result


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based `position`. Position 0 leaves `text` unchanged."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def hash_if_long(text: Column) -> Column:
    """Return a bounded-length comparison key: the text itself if short, otherwise its SHA-256 digest."""
    return F.when(F.octet_length(text) < _SHA256_HEX_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
