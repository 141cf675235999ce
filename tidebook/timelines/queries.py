"""Entry points that run the timeline queries against a data directory.

Each query rebuilds the history. For repeated use, build it once and pass the result of
``load_history`` to the functions in the other modules of this package.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.classify import MONTHLY, SEASONAL, WEEKLY
from tidebook.plans.history import build_history_from_dir
from tidebook.schema import EXPORT_DATE
from tidebook.sources.inputs import read_export, read_table
from tidebook.timelines import calendars, closures, consistency, in_force, values


def adjustment_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adjustment with the standing rule it overrides and the value it reverts to."""
    return values.adjustment_baselines(build_history_from_dir(spark, data_dir))


def value_periods(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Return the effective value of each series over time, including adjustments."""
    return values.build_value_periods(build_history_from_dir(spark, data_dir), day)


def yearly_limits(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Aggregate each numeric limit by calendar year, weighted by days in effect."""
    return values.yearly_limits(build_history_from_dir(spark, data_dir), day)


def same_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules in the same series that start on the same day with different values."""
    return consistency.same_day_conflicts(build_history_from_dir(spark, data_dir))


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's overlaps within its series, which can indicate missing end dates."""
    return consistency.rule_overlaps(build_history_from_dir(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges between rules in which a series has no active rule."""
    return consistency.coverage_gaps(build_history_from_dir(spark, data_dir))


def rules_in_force(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Return the rules in force on ``day``, flagging the latest in each series."""
    return in_force.rules_in_force(build_history_from_dir(spark, data_dir), day)


def in_force_by_month(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Count the regulations in force each month per plan, sector and category."""
    return in_force.in_force_by_month(
        build_history_from_dir(spark, data_dir), as_of=day
    )


def closure_periods(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Return the periods in which each fishery was closed by one-off closures."""
    return closures.closure_periods(_closure_history(spark, data_dir), day)


def closed_days_by_year(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Return the closed day count, first closure date and longest closure per fishery and year."""
    return closures.closed_days_by_year(_closure_history(spark, data_dir), day)


def fishery_calendar(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Build each fishery's open and closed periods from one-off and recurring rules, to the minute."""
    return calendars.fishery_calendar(_closure_history(spark, data_dir), day)


def season_lengths(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Compute each fishery's open time per year, net of all one-off and recurring closures."""
    return calendars.season_lengths(_closure_history(spark, data_dir), day)


def _closure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_history_from_dir(spark, data_dir, closures.is_closure_or_reopening())


def _read_scope_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("plan_wide_zones", "species_memberships")
    return [read_table(spark, data_dir, name) for name in table_names]
