"""Column expressions shared by the corpus operators.

Whitespace is what ``\\s`` matches in Spark: the space and the characters from tab to carriage
return. A word is a run of non-whitespace characters. Null text is treated as an empty string.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    transform,
    xxhash64,
)


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column) -> Column:
    """Return the text as UTF-8 bytes."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column) -> Column:
    """Count the words in the text."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("long")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")


def uniform(*salt: Column | str) -> Column:
    """Hash the salt to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*salt), 11) * 2.0**-53


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it in lambdas."""
    return get(transform(array(value), func), 0)
