"""Primary key, foreign key and length constraints, implemented as queries that return violations."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.logic import any_of
from blotter.functions.text import any_too_long, as_text, concat_key
from blotter.operators.joins import lookup
from blotter.operators.reshape import stack, union_all
from blotter.schema import Table, Tables

RULES = ("null_keys", "repeated_keys", "missing_keys", "too_long_rows")

# Each key occurrence records whether it proves that the key exists (found), how many audited rows
# have it as their primary key (held), and how many of those exceed a length limit (too_long).
_KEY_OCCURRENCE_COLUMNS = ("table_name", "key", "found", "held", "too_long")
_MAX_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of their target table."""


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise ConstraintViolation with a few example rows if `violations` is not empty."""
    if examples := violations.take(_MAX_EXAMPLES):
        raise ConstraintViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row count in n_rows."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return counts.filter((F.col("n_rows") > 1) | any_of(F.isnull(key) for key in keys))


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return child rows whose foreign key `on` has no matching parent. Null foreign keys are ignored."""
    return lookup(child_df.dropna(subset=list(on)), parent_df.select(*on), on, "anti")


def find_length_violations(
    df: DataFrame, max_lengths: Mapping[str, int], keep: Sequence[str]
) -> DataFrame:
    """Return one row per over-length value: the `keep` columns, column_name, value_length and max_length."""
    entries = ((name, F.length(name), limit) for name, limit in max_lengths.items())
    lengths = df.select(
        *keep, stack(["column_name", "value_length", "max_length"], entries)
    )
    return lengths.filter("value_length > max_length")


def audit(tables: Tables, known: Tables | None = None) -> DataFrame:
    """Return n_rows and a violation count for each of the RULES, per non-empty or referenced table_name.

    missing_keys counts referenced keys found in neither `tables` nor `known`. All primary and
    foreign keys go through a single aggregation, which avoids joins and lets hot keys be partially
    aggregated before the shuffle.
    """
    occurrences = [
        df.select(_audited_key_occurrences(table)) for table, df in tables.items()
    ]
    occurrences += [
        df.select(_known_key_occurrence(table)) for table, df in (known or {}).items()
    ]
    has_key = F.isnotnull("key")
    row_count = F.col("held")
    return (
        union_all(occurrences)
        .groupBy("table_name", "key")
        .agg(
            F.bool_or("found").alias("found"),
            F.sum(row_count).alias("held"),
            F.sum("too_long").alias("too_long"),
        )
        .groupBy("table_name")
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(has_key, 0).otherwise(row_count)).alias("null_keys"),
            F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            F.count_if(has_key & ~F.col("found")).alias("missing_keys"),
            F.sum("too_long").alias("too_long_rows"),
        )
    )


def _audited_key_occurrences(table: Table) -> Column:
    pk_entry = (
        table.name,
        concat_key(table.key),
        True,
        1,
        any_too_long(table.max_lengths).cast("int"),
    )
    fk_entries = (
        (parent.name, as_text(column), False, 0, 0)
        for column, parent in table.references.items()
    )
    return stack(_KEY_OCCURRENCE_COLUMNS, [pk_entry, *fk_entries])


def _known_key_occurrence(table: Table) -> Column:
    return stack(
        _KEY_OCCURRENCE_COLUMNS, [(table.name, concat_key(table.key), True, 0, 0)]
    )


def validate(tables: Tables, known: Tables | None = None) -> dict[str, int]:
    """Raise ConstraintViolation if `audit` finds violations; otherwise return each table's row count."""
    results = audit(tables, known).collect()
    errors = sorted(
        f"{row.table_name} has {row[rule]} {rule}"
        for row in results
        for rule in RULES
        if row[rule]
    )
    if errors:
        raise ConstraintViolation("; ".join(errors))
    return {table.name: 0 for table in tables} | {
        row.table_name: row.n_rows for row in results
    }


def validate_rewrite(
    before: Tables, after: Tables, rewritten: Collection[Table]
) -> None:
    """Raise ConstraintViolation for null or duplicate keys in `rewritten` tables, or newly orphaned foreign keys.

    Stored rows may have been imported with orphaned foreign keys, so keys already missing in `before` are allowed.
    """
    results = audit(after).collect()
    names = {table.name for table in rewritten}
    if invalid_tables := [
        row.table_name
        for row in results
        if row.table_name in names and row.null_keys + row.repeated_keys
    ]:
        raise ConstraintViolation(
            f"{sorted(invalid_tables)} would have null or repeated keys"
        )
    if any(row.missing_keys for row in results):
        raise_on_violations(
            _find_missing_keys(after).subtract(_find_missing_keys(before)),
            "references would dangle",
        )


def _find_missing_keys(tables: Tables) -> DataFrame:
    occurrences = union_all(
        df.select(_audited_key_occurrences(table)) for table, df in tables.items()
    ).dropna(subset="key")
    return (
        occurrences.groupBy("table_name", "key")
        .agg(F.bool_or("found").alias("found"))
        .filter("NOT found")
        .drop("found")
    )
