"""Distinct regulation counts and their shares of the total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    coalesce,
    col,
    concat,
    count,
    format_number,
    lit,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from tidebook.operators.cleaning import blanks_to_null
from tidebook.operators.reshape import expand_sectors
from tidebook.schema import PANEL_KEYS, SLICE_KEYS, SPECIES_COLUMNS


def filter_countable_records(records: DataFrame) -> DataFrame:
    """Convert blanks to null and drop raw records with no species, as the history build does."""
    return blanks_to_null(records).filter(coalesce(*SPECIES_COLUMNS).isNotNull())


def expand_countable_records(records: DataFrame) -> DataFrame:
    """Explode each countable record into one row per sector.

    The history also expands by species and zone entry, but that does not affect distinct counts,
    so a report built directly from the export skips those expansions and the lookup joins.
    """
    return expand_sectors(filter_countable_records(records))


def filter_plan(df: DataFrame, plan: str | None) -> DataFrame:
    """Filter by exact plan name, or return all rows if ``plan`` is ``None``."""
    return df if plan is None else df.filter(col("fmp") == plan)


def count_regulations(df: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Compute ``nrecs``, the exact distinct id count per group. A null id counts as one value.

    The only shuffle that scales with the input is keyed by group and id, so a large plan is
    distributed across all tasks.
    """
    distinct_ids = df.select(*keys, "regulation_id").distinct()
    return distinct_ids.groupBy(*keys).agg(count("*").alias("nrecs"))


def bundle_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group ids with equal ``columns`` into a ``bundle`` with a ``size``, to reduce later fan-out.

    An id whose rows differ in those columns gets its own bundle, with one row per variant. For any
    subset of rows, the sizes of the distinct bundles sum to the distinct id count.
    """
    variants = df.select(*columns, "regulation_id").distinct()
    has_multiple_variants = count("*").over(Window.partitionBy("regulation_id")) > 1
    return (
        variants.withColumn(
            "own_bundle", when(has_multiple_variants, struct("regulation_id"))
        )
        .groupBy(*columns, "own_bundle")
        .agg(F.min("regulation_id").alias("bundle"), count("*").alias("size"))
        .drop("own_bundle")
    )


def add_share_of_total(
    counts: DataFrame, partition_keys: Sequence[str] = PANEL_KEYS
) -> DataFrame:
    """Add ``tot``, the sum of ``nrecs`` per panel, and ``perc``, each row's fraction of it."""
    totals = counts.withColumn(
        "tot", F.sum("nrecs").over(Window.partitionBy(*partition_keys))
    )
    return totals.withColumn("perc", try_divide("nrecs", "tot"))


def add_percent_label(shares: DataFrame) -> DataFrame:
    """Add ``labels`` such as ``6.2%`` or ``50%``, using half-even rounding.

    Values are rounded in tenths of a percent, where ties are exactly representable in binary.
    """
    tenths = bround(col("nrecs") * 1000 / col("tot"))
    percent = regexp_replace(format_number(tenths / 10, 1), r"\.0$", "")
    return shares.withColumn("labels", concat(percent, lit("%")))


def sort_shares(shares: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Order the rows by plan, sector and category, nulls last."""
    return shares.orderBy(*map(asc_nulls_last, keys))
