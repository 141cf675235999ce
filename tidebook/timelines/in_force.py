"""Point-in-time snapshots and monthly counts of the rules in force."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    stack,
)

from tidebook.functions.dates import date_literal, month_number, month_start
from tidebook.functions.logic import all_not_null
from tidebook.operators.compose import block_filter_pushdown
from tidebook.operators.joins import join_null_safe
from tidebook.operators.keys import KEY_COLUMNS
from tidebook.schema import EXPORT_DATE, SERIES_KEYS, SLICE_KEYS
from tidebook.timelines.selection import cap_end_date_at, select_rule_periods

FIRST_MONTH = date(1982, 1, 1)


def rules_in_force(history: DataFrame, as_of: date = EXPORT_DATE) -> DataFrame:
    """Return the rules valid on ``as_of``, in season or not, flagging the latest start per series."""
    columns = ("regulation_id", "status_type", "value")
    periods = select_rule_periods(history, SERIES_KEYS, *columns)
    active_rules = periods.filter(
        date_literal(as_of).between(col("start_date"), cap_end_date_at(as_of))
    ).distinct()
    latest_starts = (
        block_filter_pushdown(active_rules)
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("start_date").alias("start_date"))
    )
    latest_flags = latest_starts.withColumn("mark", lit(True))
    flagged_rules = join_null_safe(
        active_rules, latest_flags, [*KEY_COLUMNS, "start_date"], "left"
    )
    is_newest = isnotnull("mark").alias("is_newest")
    return flagged_rules.select("key.*", *columns, "start_date", "end_date", is_newest)


def in_force_by_month(
    history: DataFrame, since: date = FIRST_MONTH, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Count the distinct regulations valid on the first of each month per plan, sector and category.

    To avoid exploding every rule by month, each emits a +1 delta at its start and a -1 delta
    after its end. Only the running totals are exploded into months.
    """
    month = col("month")
    regulation_count = col("n_regulations")
    deltas = stack(lit(2), "first_month", lit(1), col("last_month") + 1, lit(-1))
    month_window = Window.partitionBy(*KEY_COLUMNS).orderBy(month)
    return (
        _disjoint_month_ranges(history, since, as_of)
        .select(*KEY_COLUMNS, deltas.alias("month", "step"))
        .groupBy(*KEY_COLUMNS, month)
        .agg(F.sum("step").alias("step"))
        .withColumn("n_regulations", F.sum("step").over(month_window))
        .withColumn("through", lead(month).over(month_window) - 1)
        .filter(regulation_count > 0)
        .withColumn("month", explode(sequence(month, "through")))
        .select("key.*", month_start(month).alias("month_start"), regulation_count)
    )


def _disjoint_month_ranges(history: DataFrame, since: date, as_of: date) -> DataFrame:
    """Return the month-number ranges in which each regulation is in force, with overlaps trimmed."""
    regulation_keys = ("regulation_id", *KEY_COLUMNS)
    day_before_start = date_sub(greatest("start_date", date_literal(since)), 1)
    ranges = (
        select_rule_periods(
            history.filter(all_not_null("regulation_id")), SLICE_KEYS, "regulation_id"
        )
        .groupBy(
            *regulation_keys, (month_number(day_before_start) + 1).alias("first_month")
        )
        .agg(F.max(month_number(cap_end_date_at(as_of))).alias("last_month"))
    )
    start_window = Window.partitionBy(*regulation_keys).orderBy("first_month")
    covered_through = F.max("last_month").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_ranges = ranges.withColumn(
        "first_month", greatest("first_month", covered_through + 1)
    )
    return trimmed_ranges.filter("first_month <= last_month")
