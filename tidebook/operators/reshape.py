"""Expansion of records into one row per sector and per species name column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    split,
    struct,
    when,
)

from tidebook.functions.logic import is_true
from tidebook.schema import SPECIES_COLUMNS

# The export's sector names, and the category whose rules are shared rather than per sector.
ALL_SECTORS = "ALL"
RECREATIONAL = "RECREATIONAL"
COMMERCIAL = "COMMERCIAL"
BOTH_SECTORS = f"{RECREATIONAL},{COMMERCIAL}"
POOLED_CATEGORY = "CATCH LIMITS"

# Tokens are delimited by any run of characters other than letters, digits and periods.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}.]+"

# Composite key that identifies a species, group or aggregate within a plan.
SPECIES_NAME_KEYS = ("fmp", "spp_type", "spp_name")


def applies_per_sector(category: Column) -> Column:
    """Return whether an ``ALL`` rule in this category applies to each sector separately.

    An ``ALL`` catch limit is shared, so listing it under both sectors would double-count it.
    """
    return is_true(category != POOLED_CATEGORY)


def split_tokens(text: Column, separator: str = TOKEN_SEPARATOR) -> Column:
    """Split a delimited string, keeping empty and duplicate tokens. Null becomes ``[null]``.

    Spark compiles the regex for every row that it splits, so common values are split as
    literals, once per query plan.
    """
    tokens = coalesce(split(text, separator), array(text))
    for value in (ALL_SECTORS, BOTH_SECTORS, RECREATIONAL, COMMERCIAL):
        tokens = when(text == value, split(lit(value), separator)).otherwise(tokens)
    return tokens


def expand_all_sector(records: DataFrame) -> DataFrame:
    """Add ``sector_use``, replacing ``ALL`` with both sectors for rules that apply per sector."""
    sector = col("sector")
    should_expand = (sector == ALL_SECTORS) & applies_per_sector(
        col("management_category")
    )
    return records.withColumn(
        "sector_use", when(should_expand, BOTH_SECTORS).otherwise(sector)
    )


def split_to_rows(
    records: DataFrame, column: str = "sector_use", separator: str = TOKEN_SEPARATOR
) -> DataFrame:
    """Explode a delimited column into one row per token. Records with a null value are kept."""
    return records.withColumn(column, explode(split_tokens(col(column), separator)))


def expand_sectors(records: DataFrame) -> DataFrame:
    """Explode each record into one row per applicable sector, stored in ``sector_use``."""
    return split_to_rows(expand_all_sector(records))


def copy_columns_with_prefix(
    records: DataFrame, columns: Sequence[str] = SPECIES_COLUMNS, prefix: str = "o_"
) -> DataFrame:
    """Add prefixed copies of columns to preserve them when a later step drops the originals."""
    return records.withColumns({prefix + name: col(name) for name in columns})


def unpivot_species(records: DataFrame) -> DataFrame:
    """Unpivot the three species columns into three rows of ``spp_type`` and ``spp_name``."""
    species_structs = [
        struct(lit(name.upper()).alias("spp_type"), col(name).alias("spp_name"))
        for name in SPECIES_COLUMNS
    ]
    return records.select("*", inline(array(*species_structs))).drop(*SPECIES_COLUMNS)


def drop_missing_species(df: DataFrame) -> DataFrame:
    """Drop unpivoted rows with a null ``spp_name``."""
    return df.filter(col("spp_name").isNotNull())


def expand_species(records: DataFrame) -> DataFrame:
    """Return one row per non-null species, aggregate or group. Records with none are dropped."""
    return drop_missing_species(unpivot_species(copy_columns_with_prefix(records)))


def species_members(df: DataFrame) -> DataFrame:
    """Return the distinct ``common_name`` values per ``SPECIES_NAME_KEYS`` combination.

    Expects rows expanded by species. A species maps to itself, and a group or aggregate maps to
    every species that appears on a record with it.
    """
    named = df.filter(isnotnull("o_common_name"))
    return named.select(
        *SPECIES_NAME_KEYS, col("o_common_name").alias("common_name")
    ).distinct()
