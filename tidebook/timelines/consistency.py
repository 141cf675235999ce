"""Consistency checks for conflicts, overlaps and coverage gaps among the rules of a series."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    date_add,
    date_sub,
    isnotnull,
    posexplode,
)

from tidebook.functions.dates import inclusive_day_count
from tidebook.operators.compose import (
    block_filter_pushdown,
    group_by_each_column,
    alias_columns,
)
from tidebook.operators.grouping import apply_per_key
from tidebook.operators.joins import join_null_safe
from tidebook.operators.keys import KEY_COLUMNS
from tidebook.schema import SERIES_KEYS
from tidebook.timelines.selection import (
    cap_end_date_at,
    is_one_off,
    is_rule_definition,
    select_rule_periods,
    select_started_records,
)


def same_day_conflicts(history: DataFrame) -> DataFrame:
    """Find one-off rules with the same series, adjustment flag and start date but different values."""
    valued_records = history.filter(
        is_one_off() & isnotnull("value") & is_rule_definition()
    )
    rules = select_started_records(
        valued_records, SERIES_KEYS, "adjustment", "regulation_id", "value"
    )
    group_keys = (*KEY_COLUMNS, "adjustment", "start_date")
    aggregations = {
        "n_values": count("value"),
        "n_regulations": count("regulation_id"),
        "first_id": F.min("regulation_id"),
        "last_id": F.max("regulation_id"),
    }
    return (
        group_by_each_column(rules, group_keys, "regulation_id", "value")
        .count()
        .groupBy(*group_keys)
        .agg(*alias_columns(aggregations))
        .filter("n_values > 1")
        .select("key.*", "adjustment", "start_date", *aggregations)
    )


def rule_overlaps(history: DataFrame) -> DataFrame:
    """Return each period that overlaps others in its series, with the number of overlaps.

    To avoid a pairwise self-join, count the periods that start on or before its end, subtract
    those that end before its start, and subtract one for the period itself. Both counts are
    running totals over the dates in the series.
    """
    rules = select_rule_periods(history, SERIES_KEYS, "regulation_id")
    return (
        apply_per_key(rules, _running_totals_by_window, _running_totals_by_join)
        .withColumn("n_overlaps", col("begun") - col("over") - 1)
        .filter("n_overlaps > 0")
        .select("key.*", "regulation_id", "start_date", "end_date", "n_overlaps")
    )


def _explode_endpoints() -> Column:
    return posexplode(array("start_date", "end_date")).alias("is_end", "day")


def _running_totals_by_window(rules: DataFrame) -> DataFrame:
    """Deduplicate periods and add running totals using a window.

    ``over`` counts the periods that end before a period starts, and ``begun`` counts those that
    start on or before its end.
    """
    periods = rules.distinct()
    is_end = col("is_end")
    endpoint_window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        asc_nulls_last("day"), is_end
    )
    cumulative_window = endpoint_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        periods.select("*", _explode_endpoints())
        .withColumns(
            {
                "over": F.sum(is_end).over(cumulative_window),
                "begun": F.sum(1 - is_end).over(cumulative_window),
            }
        )
        .groupBy(periods.columns)
        .agg(F.min("over").alias("over"), F.max("begun").alias("begun"))
    )


def _running_totals_by_join(rules: DataFrame) -> DataFrame:
    """Compute the same totals as ``_running_totals_by_window`` for very large series.

    Pre-aggregates by day and joins the totals back, so only the daily counts of a series go
    through a single task, rather than all of its periods.
    """
    periods = rules.distinct()
    daily_counts = (
        periods.select(*KEY_COLUMNS, _explode_endpoints())
        .groupBy(*KEY_COLUMNS, "day")
        .agg(F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    cumulative_window = Window.partitionBy(*KEY_COLUMNS).orderBy(asc_nulls_last("day"))
    n_started = F.sum("starts").over(cumulative_window)
    n_ended = F.sum("ends").over(cumulative_window) - col("ends")
    totals = block_filter_pushdown(
        daily_counts.withColumns({"begun": n_started, "over": n_ended})
    )
    start_totals = totals.filter("starts > 0").select(
        *KEY_COLUMNS, col("day").alias("start_date"), "over"
    )
    end_totals = totals.filter("ends > 0").select(
        *KEY_COLUMNS, col("day").alias("end_date"), "begun"
    )

    with_start_totals = join_null_safe(
        periods, start_totals, [*KEY_COLUMNS, "start_date"]
    )
    return join_null_safe(with_start_totals, end_totals, [*KEY_COLUMNS, "end_date"])


def coverage_gaps(history: DataFrame) -> DataFrame:
    """Find the date ranges between rules in which a series has no active rule."""
    max_end_date = F.max(cap_end_date_at(date.max)).alias("reach")
    periods_by_start = (
        select_rule_periods(history, SERIES_KEYS)
        .groupBy(*KEY_COLUMNS, "start_date")
        .agg(max_end_date)
    )
    start_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start_date")
    covered_through = F.max("reach").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = periods_by_start.select(
        "key.*",
        date_add(covered_through, 1).alias("gap_from"),
        date_sub("start_date", 1).alias("gap_to"),
    )
    return gaps.withColumn("n_days", inclusive_day_count("gap_from", "gap_to")).filter(
        "n_days > 0"
    )
