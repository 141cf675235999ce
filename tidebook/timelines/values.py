"""Effective values after applying temporary adjustments to the standing rules."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    isnotnull,
    last,
    lit,
    stack,
    struct,
    when,
)

from tidebook.functions.dates import date_literal, inclusive_day_count
from tidebook.functions.logic import to_flag
from tidebook.functions.text import parse_limit_amount
from tidebook.operators.compose import alias_columns, union_by_name
from tidebook.operators.intervals import merge_runs, split_by_year, winning_claims
from tidebook.operators.joins import join_as_of
from tidebook.operators.keys import KEY_COLUMNS
from tidebook.operators.sizing import repartition_by_keys
from tidebook.schema import EXPORT_DATE, SERIES_KEYS
from tidebook.timelines.selection import (
    PUBLICATION_ORDER,
    build_claim_intervals,
    cap_end_date_at,
    is_adjustment,
    is_one_off,
    select_rule_periods,
    select_started_records,
)
from tidebook.timelines.series import if_standing_on, standing_rules

# The columns needed to determine the effective value of a series.
EFFECTIVE_RULE_COLUMNS = (
    *SERIES_KEYS,
    *PUBLICATION_ORDER,
    "status_type",
    "adjustment",
    "reg_removed",
    "start_date",
    "end_date",
    "value",
    "value_units",
)


def adjustment_baselines(history: DataFrame) -> DataFrame:
    """Return each adjustment with the standing rule at its start and the value it reverts to."""
    columns = ("regulation_id", "end_date", "value")
    adjustments = select_started_records(
        history.filter(is_adjustment()), SERIES_KEYS, *columns
    ).distinct()
    baselines = standing_rules(history).withColumnRenamed("rule", "state")
    lookup_dates = {"base": col("start_date"), "sequel": date_add("end_date", 1)}
    base_rule, next_rule = (
        if_standing_on(col(name), day) for name, day in lookup_dates.items()
    )
    return join_as_of(adjustments, baselines, KEY_COLUMNS, lookup_dates).select(
        "key.*",
        "regulation_id",
        "start_date",
        "end_date",
        "value",
        base_rule["regulation_id"].alias("base_id"),
        base_rule["value"].alias("base_value"),
        next_rule["value"].alias("reverts_to"),
    )


def build_effective_rule_timeline(
    history: DataFrame, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return the ``rule`` effective from each ``day`` per packed series key, or null if none applies.

    The effective rule is the latest active adjustment, falling back to the standing rule. A day
    may have duplicate rows, always with the same rule.
    """
    rule_columns = (*PUBLICATION_ORDER, "value", "value_units")
    adjustments = select_rule_periods(
        history.filter(is_adjustment() & is_one_off()), SERIES_KEYS, *rule_columns
    )
    overrides = winning_claims(
        build_claim_intervals(adjustments, struct("start_date", *rule_columns), as_of)
    )
    rule_with_start = struct(col("day").alias("start_date"), "rule.*")
    # Emit a row with a null rule on the day after a rule ends, so its validity is re-evaluated.
    start_and_expiry = stack(
        lit(2), "day", rule_with_start, date_add("rule.end_date", 1)
    )
    events = union_by_name(
        [
            standing_rules(history).select(
                *KEY_COLUMNS, start_and_expiry.alias("day", "standing")
            ),
            overrides.select(*KEY_COLUMNS, "day", struct("claim").alias("override")),
        ]
    )
    cumulative_window = Window.partitionBy(*KEY_COLUMNS).orderBy("day")
    forward_filled = repartition_by_keys(
        events.filter(col("day") <= date_literal(as_of)), KEY_COLUMNS
    ).withColumns(
        {
            name: last(name, ignorenulls=True).over(cumulative_window)
            for name in ("standing", "override")
        }
    )
    effective_rule = coalesce(
        _build_effective_rule_struct(col("override.claim"), adjusted=True),
        _build_effective_rule_struct(
            if_standing_on(col("standing"), col("day")), adjusted=False
        ),
    )
    return forward_filled.select(*KEY_COLUMNS, "day", effective_rule.alias("rule"))


def build_value_periods(history: DataFrame, as_of: date = EXPORT_DATE) -> DataFrame:
    """Merge consecutive days with the same series, value, units and adjusted flag into periods."""
    return _build_value_runs(history, as_of).select(
        "key.*", "first_day", "last_day", "outcome.*"
    )


def yearly_limits(history: DataFrame, as_of: date = EXPORT_DATE) -> DataFrame:
    """Aggregate numeric values by series and calendar year, including a day-weighted mean."""
    amount = col("amount")
    n_days = inclusive_day_count("first_day", "last_day")
    limits = _build_value_runs(history, as_of).withColumn(
        "amount", parse_limit_amount("outcome.value")
    )
    aggregations = {
        "n_days": F.sum(n_days).cast("int"),
        "n_adjusted_days": F.sum(n_days * to_flag(col("outcome.adjusted"))).cast("int"),
        "min_value": F.min(amount),
        "max_value": F.max(amount),
        "mean_value": F.sum(amount * n_days) / F.sum(n_days),
    }
    return (
        split_by_year(limits.filter(amount.isNotNull()))
        .groupBy(*KEY_COLUMNS, "outcome.value_units", "calendar_year")
        .agg(*alias_columns(aggregations))
        .select("key.*", "value_units", "calendar_year", *aggregations)
    )


def _build_value_runs(history: DataFrame, as_of: date) -> DataFrame:
    value_struct = struct("rule.value", "rule.value_units", "rule.adjusted")
    runs = merge_runs(
        build_effective_rule_timeline(history, as_of),
        when(isnotnull("rule.value"), value_struct),
    )
    return runs.withColumn("last_day", cap_end_date_at(as_of, "last_day"))


def _build_effective_rule_struct(rule: Column, adjusted: bool) -> Column:
    fields = [
        rule[name].alias(name)
        for name in ("start_date", "regulation_id", "value", "value_units")
    ]
    return when(rule.isNotNull(), struct(lit(adjusted).alias("adjusted"), *fields))
