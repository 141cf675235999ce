"""Expressions for cleaning and parsing the export's string columns."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)


def empty_to_null(text: Column | str) -> Column:
    """Replace ``''`` with null. The text is not trimmed, so whitespace-only values are kept."""
    return nullif(text, lit(""))


def remove_first(text: Column, *substrings: str) -> Column:
    """Remove the earliest match of any of the substrings."""
    has_match = reduce(or_, map(text.contains, substrings))
    pattern = f"(?s)(?:{'|'.join(map(re.escape, substrings))})(.*)"
    return when(has_match, regexp_replace(text, pattern, "$1")).otherwise(text)


def strip_spreadsheet_escaping(text: Column | str) -> Column:
    """Strip the ``="..."`` wrapper or tab used to preserve leading zeros in spreadsheets."""
    for escape_token in ('="', '"', "\t"):
        text = replace(text, lit(escape_token))
    return text


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse an optionally signed integer as ``sql_type``; return null if invalid or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(sql_type))


def parse_limit_amount(text: Column | str) -> Column:
    """Parse a limit such as ``1,250,000`` or ``14.5`` as a double; return null if non-numeric."""
    digits = replace(text, lit(","))
    return when(digits.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), digits.try_cast("double"))


def normalize_upper(text: Column | str) -> Column:
    """Collapse repeated spaces, trim and convert to uppercase."""
    return upper(trim(regexp_replace(text, " {2,}", " ")))


def normalize_spelling(text: Column | str) -> Column:
    """Normalize case, dashes and spacing so that spelling variants compare equal."""
    dashes_and_spaces = "\N{EN DASH}\N{EM DASH}\t\N{NO-BREAK SPACE}"
    return normalize_upper(translate(text, dashes_and_spaces, "--  "))
