"""Cleaning of raw export records. Every step keeps one row per record."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tidebook.functions.dates import parse_date
from tidebook.functions.text import strip_spreadsheet_escaping, remove_first
from tidebook.operators.steps import Columns, ColumnStep, apply_layers

# Three records with the wrong zone in the source database, and their correct zone.
MISFILED_IDS = (11537, 11538, 11539)
MISFILED_ZONE = "SMZ - PA - 04 RON MCMANUS MEMORIAL REEF"


@ColumnStep
def parse_dates(
    columns: Sequence[str] = ("effective_date", "ineffective_date")
) -> Columns:
    """Turn month/day/year text into dates. Other text and impossible dates become null."""
    return {name: parse_date(col(name)) for name in columns}


@ColumnStep
def clean_codes(column: str = "species_itis") -> Columns:
    """Strip spreadsheet escaping from codes, preserving leading zeros."""
    return {column: strip_spreadsheet_escaping(column)}


@ColumnStep
def strip_citation_suffix(column: str = "fr_citation") -> Columns:
    """Remove the first `` A`` or `` B``, which only distinguishes parts of the same notice."""
    return {column: remove_first(col(column), " A", " B")}


@ColumnStep
def patch_by_key(
    key: str, ids: Collection[object], column: str, value: object
) -> Columns:
    """Set ``column`` to ``value`` where ``key`` is in ``ids``, which should be a small set."""
    return {column: when(col(key).isin(list(ids)), value).otherwise(col(column))}


@ColumnStep
def correct_zones() -> Columns:
    """Correct the zone on records where the source value is known to be wrong."""
    return patch_by_key.columns("regulation_id", MISFILED_IDS, "zone", MISFILED_ZONE)


REPAIRS = (parse_dates, clean_codes, strip_citation_suffix, correct_zones)


def blanks_to_null(records: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, without trimming whitespace."""
    return records.replace("", None)


def clean_records(records: DataFrame) -> DataFrame:
    """Parse dates, clean codes and citations, correct zones and convert empty strings to null."""
    return blanks_to_null(apply_layers(records, [REPAIRS]))
