"""Blocking keys for fuzzy matching, to find similar strings by grouping instead of pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import hash_if_long, remove_char_at


def with_character_deletion_variants(
    df: DataFrame, text_col: str, keep_digits: bool = False
) -> DataFrame:
    """Add `position` and `remainder`, with a row for the original string (position 0) and each character deletion.

    Two distinct strings are one edit apart if and only if they share a remainder where one position is 0
    or both positions are equal. If `keep_digits` is true, edits that involve a digit are excluded.
    """
    position = F.col("position")
    variants = df.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )
    if keep_digits:
        variants = variants.filter(
            (position == 0) | ~F.substring(text_col, position, 1).between("0", "9")
        )
    return _with_remainder(variants, remove_char_at(F.col(text_col), position))


def with_word_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Add `position` and `remainder`, with a row for each word deletion. Words must be separated by single spaces."""
    position = F.col("position")
    n_words = F.col("_n_words")
    word_counts_df = df.withColumn("_n_words", F.size(F.split(text_col, " ")))
    variants = word_counts_df.withColumn(
        "position", F.explode(F.sequence(F.lit(1), n_words))
    )
    prefix, suffix = (
        F.call_function("substring_index", F.col(text_col), F.lit(" "), count)
        for count in (position - 1, position - n_words)
    )
    return _with_remainder(variants, F.trim(F.concat_ws(" ", prefix, suffix))).drop(
        "_n_words"
    )


def _with_remainder(variants: DataFrame, remainder: Column) -> DataFrame:
    return variants.withColumn("remainder", remainder).withColumn(
        "remainder", hash_if_long(F.col("remainder"))
    )
