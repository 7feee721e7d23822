"""SQL MERGE semantics for tables that don't support it. Target rows are never deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.constraints import find_key_violations, raise_on_violations
from blotter.operators.joins import select_join_keys, prefilter_by_keys
from blotter.operators.reshape import stack


def validate_merge_keys(staged: DataFrame, keys: Sequence[str]) -> None:
    """Raise ConstraintViolation if the staged rows have null or duplicate keys."""
    raise_on_violations(
        find_key_violations(staged, keys), "staged rows have null or repeated keys"
    )


def get_untouched_rows(
    target: DataFrame, staged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return target rows with no staged match. The target isn't shuffled when `staged` is small."""
    return target.join(staged.select(*keys), list(keys), "anti")


def upsert(
    target: DataFrame, staged: DataFrame, keys: Sequence[str], check: bool = True
) -> DataFrame:
    """Insert new staged rows and overwrite all columns of matching target rows, even with nulls.

    Pass check=False if the staged keys have been validated already.
    """
    if check:
        validate_merge_keys(staged, keys)
    return get_untouched_rows(target, staged, keys).unionByName(staged)


def get_rows_to_insert(
    target: DataFrame, staged: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return staged rows with no target match in the `on` columns, for an insert-only merge."""
    return staged.join(
        select_join_keys(prefilter_by_keys(target.select(*on), staged, on), on),
        list(on),
        "anti",
    )


def upsert_with_actions(
    target: DataFrame, staged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upsert result with an action column: inserted, kept, unchanged or updated."""
    values = F.struct(*(name for name in target.columns if name not in keys))
    old, new = F.col("_old"), F.col("_new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
    )
    return (
        target.select(*keys, values.alias("_old"))
        .join(staged.select(*keys, values.alias("_new")), list(keys), "full")
        .withColumns(
            {"_row": F.coalesce(new, old), "action": action.otherwise("updated")}
        )
        .select(*keys, "_row.*", "action")
    )


def diff_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each changed key with its `after` values and a change column: inserted, updated or deleted."""
    row = F.struct(*before.columns)
    old = F.col("_old")
    new = F.col("_new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        before.select(*keys, row.alias("_old"))
        .join(after.select(*keys, row.alias("_new")), list(keys), "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *keys,
            *(f"_new.{name}" for name in before.columns if name not in keys),
            change_type.alias("change"),
        )
    )


def get_field_changes(
    target: DataFrame, staged: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per field that an upsert would change in an existing row.

    The output has the keys, the staged `keep` columns, column_name, old_value and new_value as
    strings, and the kind of change: filled, cleared or altered.
    """

    def build_change_entry(name: str) -> tuple[str, Column, Column]:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        is_changed = ~old.eqNullSafe(new)
        return (
            name,
            F.when(is_changed, old.cast("string")),
            F.when(is_changed, new.cast("string")),
        )

    entries = (build_change_entry(name) for name in target.columns if name not in keys)
    change_type = (
        F.when(F.isnull("old_value"), "filled")
        .when(F.isnull("new_value"), "cleared")
        .otherwise("altered")
    )
    return (
        target.alias("old")
        .join(staged.alias("new"), list(keys))
        .select(*keys, *keep, stack(["column_name", "old_value", "new_value"], entries))
        .filter("old_value IS NOT NULL OR new_value IS NOT NULL")
        .withColumn("kind", change_type)
    )
