"""Helpers for composing transformations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, inline, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def group_by_each_column(
    df: DataFrame, keys: Sequence[str], *columns: str
) -> GroupedData:
    """Build grouping sets of the keys plus one column at a time, leaving the other columns null.

    A plain count over these groups gives each column's distinct count. This needs one copy of
    the rows per column, whereas ``count_distinct`` needs more when mixed with other aggregates.
    """
    return df.groupingSets([(*keys, column) for column in columns], *keys, *columns)


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that columns are computed before any downstream filter.

    Spark pushes a filter below a projection by inlining the projected expressions. For a derived
    date, that means parsing the same string many times per row. Filters are not pushed through a
    generator that produces their columns, so select the required columns, call this, then filter.
    The barrier also blocks column pruning, which lets two plan branches reuse upstream shuffles.
    """
    return df.select(inline(array(struct("*"))))
