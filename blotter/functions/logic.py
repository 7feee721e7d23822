"""Predicate, aggregate and search expressions shared across jobs."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return reduce(operator.or_, conditions, F.lit(False)).eqNullSafe(True)


def weighted_mode(value: str, weight: str = "count") -> Column:
    """Aggregate pre-counted rows to the non-null `value` with the highest `weight`, taking the smallest on ties."""
    return F.min_by(
        value, F.when(F.col(value).isNotNull(), F.struct(-F.col(weight), value))
    )


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array of size `length`, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(max(1, length.bit_length())))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda count, step: F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count),
    )
