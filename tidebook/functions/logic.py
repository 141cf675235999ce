"""Null-safe helpers for SQL's three-valued logic."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, isnotnull, when


def is_true(condition: Column) -> Column:
    """Check whether the condition is true, treating null as false."""
    return condition.eqNullSafe(True)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return is_true(condition).cast("int")


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return array_compact(
        array(*[when(conditions[name], name) for name in sorted(conditions)])
    )
