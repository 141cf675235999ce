"""Compute the days on which each fishery was closed, from one-off closures and reopenings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofyear,
    least,
    lit,
    make_date,
    struct,
    when,
)

from tidebook.functions.dates import date_literal, inclusive_day_count
from tidebook.operators.classify import CLOSURE, REOPENING
from tidebook.operators.compose import alias_columns
from tidebook.operators.intervals import merge_runs, split_by_year, winning_claims
from tidebook.operators.keys import KEY_COLUMNS
from tidebook.schema import EXPORT_DATE, FISHERY_KEYS
from tidebook.timelines.selection import (
    PUBLICATION_ORDER,
    build_claim_intervals,
    is_one_off,
    select_rule_periods,
)


def is_closure_or_reopening() -> Column:
    """Return whether a history row is a closure or a reopening."""
    return col("management_type").isin(CLOSURE, REOPENING)


def closure_precedence() -> Column:
    """Return a row's precedence key: start date, then publication order; closures win ties."""
    is_closure = col("management_type") == CLOSURE
    return struct("start_date", *PUBLICATION_ORDER, is_closure.alias("closes"))


def closure_periods(history: DataFrame, as_of: date = EXPORT_DATE) -> DataFrame:
    """Return each fishery's maximal runs of closed days. A closure resumes when a reopening ends."""
    return _closed_intervals(history, as_of).select(
        "key.*",
        col("first_day").alias("closed_from"),
        col("last_day").alias("closed_to"),
        inclusive_day_count("first_day", "last_day").alias("n_days"),
    )


def closed_days_by_year(history: DataFrame, as_of: date = EXPORT_DATE) -> DataFrame:
    """Aggregate closure periods per fishery and calendar year. The last year ends at ``as_of``."""
    days = inclusive_day_count("first_day", "last_day")
    year_end = least(make_date("calendar_year", lit(12), lit(31)), date_literal(as_of))
    measures = {
        "closed_days": F.sum(days).cast("int"),
        "n_closures": count("*").cast("int"),
        "longest_days": F.max(days),
        "first_closed": F.min("first_day"),
        "closed_share": F.sum(days) / dayofyear(year_end),
    }
    return (
        split_by_year(_closed_intervals(history, as_of))
        .groupBy(*KEY_COLUMNS, "calendar_year")
        .agg(*alias_columns(measures))
        .select("key.*", "calendar_year", *measures)
    )


def _closed_intervals(history: DataFrame, as_of: date) -> DataFrame:
    rules = history.filter(is_closure_or_reopening() & is_one_off())
    periods = select_rule_periods(
        rules, FISHERY_KEYS, *PUBLICATION_ORDER, "management_type"
    )
    winners = winning_claims(
        build_claim_intervals(periods, closure_precedence(), as_of)
    )
    return merge_runs(winners, when(col("claim.closes"), True))
