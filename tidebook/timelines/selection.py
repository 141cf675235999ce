"""Filters and projections of the history table shared by the timeline queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least

from tidebook.functions.dates import date_literal
from tidebook.functions.logic import all_not_null
from tidebook.operators.classify import SIMPLE
from tidebook.operators.compose import block_filter_pushdown
from tidebook.operators.keys import KEY_COLUMNS, pack_key

# Tie-breaker for rules with the same start date: the later publication takes precedence.
PUBLICATION_ORDER = ("vol", "page", "regulation_id")


def is_one_off() -> Column:
    """Return a predicate for rows that apply for a single continuous period."""
    return col("status_type") == SIMPLE


def is_adjustment() -> Column:
    """Return a predicate for rows that temporarily override a standing rule."""
    return col("adjustment") == 1


def is_rule_definition() -> Column:
    """Return a predicate for rows that define a rule rather than only remove one."""
    return col("reg_removed") == 0


def cap_end_date_at(max_date: date, end_column: str = "end_date") -> Column:
    """Cap the end date at ``max_date``; a null end date becomes ``max_date``."""
    return least(end_column, date_literal(max_date))


def select_started_records(
    history: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Select the packed key, ``columns`` and ``start_date`` from rows with a non-null start date."""
    records = block_filter_pushdown(history.select(*keys, *columns, "start_date"))
    return pack_key(records.filter(all_not_null("start_date")), keys)


def select_rule_periods(
    history: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Select the rule definitions that are valid for at least one day.

    Returns the same columns as ``select_started_records``, plus ``end_date``.
    """
    rules = select_started_records(
        history.filter(is_rule_definition()), keys, *columns, "end_date"
    )
    return rules.filter("end_date IS NULL OR end_date >= start_date")


def build_claim_intervals(periods: DataFrame, claim: Column, as_of: date) -> DataFrame:
    """Convert rule periods to date intervals with a ``claim`` payload, capped at ``as_of``."""
    first_day = col("start_date").alias("first_day")
    last_day = cap_end_date_at(as_of).alias("last_day")
    intervals = periods.select(*KEY_COLUMNS, first_day, last_day, claim.alias("claim"))
    return intervals.filter("first_day <= last_day")
