"""Build each fishery's complete calendar of open and closed times.

Overlapping one-off, seasonal, monthly, weekly and daily closures and reopenings are resolved per
minute, with the precedence that ``closures`` uses for whole days. Trigger-based and lunar rules
have no explicit dates and are excluded. 11:59 PM and 12:01 AM are rounded to the nearest midnight,
and a time applies only on the day for which it is stated.

The calendar is stored as runs of consecutive days with the same closed hours. A nightly closure
that lasts thirty years is therefore a single row and is never exploded into individual days.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_add,
    date_sub,
    dense_rank,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    lpad,
    sort_array,
    struct,
    transform,
    when,
)

from tidebook.functions.dates import (
    MINUTES_PER_DAY,
    date_literal,
    inclusive_day_count,
    minute_of_day,
)
from tidebook.functions.logic import to_flag, is_true, all_not_null
from tidebook.operators.classify import DAILY, ONCE
from tidebook.operators.compose import block_filter_pushdown, alias_columns
from tidebook.operators.intervals import by_stretch, merge_runs, split_by_year
from tidebook.operators.keys import KEY_COLUMNS, pack_key
from tidebook.operators.sizing import repartition_by_keys
from tidebook.operators.sweep import won_periods
from tidebook.operators.validity import (
    end_offset_days,
    start_offset_days,
    stated_date,
    has_all_date_parts,
)
from tidebook.schema import EXPORT_DATE, FISHERY_KEYS
from tidebook.timelines.closures import closure_precedence, is_closure_or_reopening
from tidebook.timelines.recurrences import (
    PATTERN_COLUMNS,
    STATED_RECURRENCES,
    list_occurrences,
)
from tidebook.timelines.selection import cap_end_date_at, is_rule_definition

_TIME_RANGE_FIELDS = ("from_minute", "until_minute")


def fishery_calendar(history: DataFrame, as_of: date = EXPORT_DATE) -> DataFrame:
    """Return contiguous, non-overlapping date ranges from a fishery's first closure or reopening.

    ``status`` is ``OPEN``, ``CLOSED`` or ``PARTLY CLOSED``. On each day of a range the fishery is
    closed during ``closed_hours``, such as ``00:00-06:00,18:00-24:00``, for ``closed_minutes``.
    """
    closed_minutes = col("closed_minutes")
    status = when(closed_minutes == 0, "OPEN").when(
        closed_minutes == MINUTES_PER_DAY, "CLOSED"
    )
    return _daily_schedules(history, as_of).select(
        "key.*",
        "first_day",
        "last_day",
        inclusive_day_count("first_day", "last_day").alias("n_days"),
        status.otherwise("PARTLY CLOSED").alias("status"),
        _format_time_ranges(col("outcome")).alias("closed_hours"),
        closed_minutes,
    )


def season_lengths(history: DataFrame, as_of: date = EXPORT_DATE) -> DataFrame:
    """Aggregate the days in each status and the open hours per fishery and calendar year."""
    days = inclusive_day_count("first_day", "last_day")
    closed_minutes = col("closed_minutes")
    open_days = days * to_flag(closed_minutes == 0)
    measures = {
        "open_days": F.sum(open_days),
        "partly_closed_days": F.sum(
            days * to_flag(closed_minutes.between(1, MINUTES_PER_DAY - 1))
        ),
        "closed_days": F.sum(days * to_flag(closed_minutes == MINUTES_PER_DAY)),
        "open_hours": F.sum(days * (MINUTES_PER_DAY - closed_minutes)) / 60,
        "longest_open_days": F.max(open_days),
    }
    return (
        split_by_year(_daily_schedules(history, as_of))
        .groupBy(*KEY_COLUMNS, "calendar_year")
        .agg(*alias_columns(measures))
        .select("key.*", "calendar_year", *measures)
    )


def _daily_schedules(history: DataFrame, as_of: date) -> DataFrame:
    """Return runs of days with the same ``outcome``: the fishery's closing and opening minutes.

    Claims with the same time range are resolved first, in the task that expands them. Only their
    winning periods are shuffled, so each date segment collects one claim per time range.
    """
    rules = block_filter_pushdown(_closure_rules(history)).filter(
        all_not_null("claim.start_date")
    )
    claims = pack_key(_explode_claims(rules), FISHERY_KEYS)
    winners = won_periods(
        claims, ["claim"], partial(_with_periods, as_of), ["claim"], _TIME_RANGE_FIELDS
    )
    segments = (
        by_stretch(_to_sweep_events(_with_surrogate_keys(winners)), _TIME_RANGE_FIELDS)
        .agg(
            F.max("day").alias("day"),
            collect_list("claim").alias("claims"),
            F.max("fishery").alias("fishery"),
        )
        .filter(col("day") <= date_literal(as_of))
    )
    runs = merge_runs(segments, _transition_minutes(col("claims")), ["fishery"])
    running_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    alternating_sum = aggregate("outcome", lit(0), lambda acc, minute: minute - acc)
    return runs.withColumns(
        {
            "key": F.first("fishery").over(running_window),
            "last_day": cap_end_date_at(as_of, "last_day"),
            "closed_minutes": alternating_sum,
        }
    ).drop("fishery")


def _closure_rules(history: DataFrame) -> DataFrame:
    """Select closures and reopenings with their times and, for one-off rules, those times' dates."""

    def stated_date_or_fallback(side: str, fallback_column: str) -> Column:
        return when(has_all_date_parts(side), stated_date(side)).otherwise(
            col(fallback_column)
        )

    def minute_or_default(side: str, default: int) -> Column:
        return coalesce(minute_of_day(col(f"{side}_time")), lit(default))

    return history.filter(is_closure_or_reopening() & is_rule_definition()).select(
        *FISHERY_KEYS,
        *PATTERN_COLUMNS,
        "management_status_use",
        "effective_date",
        "ineffective_date",
        closure_precedence().alias("claim"),
        date_add(
            stated_date_or_fallback("start", "effective_date"), start_offset_days()
        ).alias("begins"),
        date_sub(
            stated_date_or_fallback("end", "ineffective_date"), end_offset_days()
        ).alias("ends"),
        minute_or_default("start", 0).alias("start_minute"),
        minute_or_default("end", MINUTES_PER_DAY).alias("end_minute"),
    )


def _snap_to_midnight(minute: Column) -> Column:
    """Round 00:01 and 23:59 to the nearest midnight, regardless of the source time format."""
    return minute - to_flag(minute == 1) + to_flag(minute == MINUTES_PER_DAY - 1)


def _explode_claims(rules: DataFrame) -> DataFrame:
    """Explode each rule into one claim per time-of-day range in which it can apply.

    An occurrence covers the rest of its first day, any full days, and the start of its last day. If
    a stated time has shifted its first or last day, that day counts in full. A daily rule has the
    same hours every day; hours that span midnight produce two claims.
    """
    status = col("management_status_use")
    day_start = lit(0)
    day_end = lit(MINUTES_PER_DAY)
    start_minute = _snap_to_midnight(col("start_minute"))
    end_minute = _snap_to_midnight(col("end_minute"))
    scheduled_rules = rules.filter(
        status.isin(ONCE, DAILY, *STATED_RECURRENCES)
    ).withColumns(
        {
            "starts_late": (start_offset_days() == 0) & (start_minute > day_start),
            "ends_early": (end_offset_days() == 0) & (end_minute < day_end),
        }
    )
    starts_late = col("starts_late")
    ends_early = col("ends_early")
    continuous_ranges = array(
        _time_range_struct(day_start, day_end),
        when(starts_late, _time_range_struct(start_minute, day_end)),
        when(ends_early, _time_range_struct(day_start, end_minute)),
        when(starts_late & ends_early, _time_range_struct(start_minute, end_minute)),
    )
    is_overnight = col("end_minute") <= col("start_minute")
    daily_ranges = array(
        _time_range_struct(
            start_minute, when(is_overnight, day_end).otherwise(end_minute)
        ),
        when(is_overnight, _time_range_struct(day_start, end_minute)),
    )
    return (
        scheduled_rules.select(
            "*",
            inline(when(status == DAILY, daily_ranges).otherwise(continuous_ranges)),
        )
        .filter("from_minute < until_minute")
        .withColumn("claim", struct("claim.*", *_TIME_RANGE_FIELDS))
    )


def _time_range_struct(*bounds: Column) -> Column:
    return struct(
        *[
            bound.alias(name)
            for bound, name in zip(bounds, _TIME_RANGE_FIELDS, strict=True)
        ]
    )


def _with_periods(as_of: date, claims: DataFrame) -> DataFrame:
    """Add ``periods``: the date ranges in which a rule covers exactly this claim's time range."""
    is_daily = col("management_status_use") == DAILY
    partial_start = col("from_minute") > 0
    partial_end = col("until_minute") < MINUTES_PER_DAY

    def to_period(occurrence: Column) -> Column:
        first = occurrence["first_day"]
        last = occurrence["last_day"]
        first_full_day = date_add(
            first, to_flag(col("starts_late") & (first == occurrence["begins"]))
        )
        last_full_day = date_sub(
            last, to_flag(col("ends_early") & (last == occurrence["ends"]))
        )
        lower_bounds = when(~partial_start, first_full_day), when(
            partial_end, date_add(last_full_day, 1)
        )
        upper_bounds = when(~partial_end, last_full_day), when(
            partial_start, date_sub(first_full_day, 1)
        )
        return struct(
            when(is_daily, first)
            .otherwise(greatest(first, *lower_bounds))
            .alias("first_day"),
            when(is_daily, last)
            .otherwise(least(last, *upper_bounds))
            .alias("last_day"),
        )

    stated_dates = [when(~is_daily, col(name)) for name in ("begins", "ends")]
    with_occurrences = list_occurrences(claims, as_of, *stated_dates)
    return with_occurrences.withColumn("periods", transform("occurrences", to_period))


def _with_surrogate_keys(winners: DataFrame) -> DataFrame:
    """Repartition claims by fishery and move the original ``key`` to ``fishery``.

    ``key`` becomes an integer surrogate that distinguishes fisheries whose hashes collide.
    """
    surrogate_key = dense_rank().over(Window.partitionBy("key_hash").orderBy("key"))
    return repartition_by_keys(winners, ["key_hash"]).withColumns(
        {"fishery": col("key"), "key": surrogate_key}
    )


def _to_sweep_events(winners: DataFrame) -> DataFrame:
    """Convert winning periods to sweep-line events, with one sequence per time range.

    Only a sequence's first event carries ``fishery``, as its strings would dominate the sort size.
    """
    time_range_columns = [f"claim.{name}" for name in _TIME_RANGE_FIELDS]
    periods = winners.select(
        *KEY_COLUMNS, *time_range_columns, "claim", "fishery", inline("won")
    )
    events = periods.withColumn(
        "day", explode(array("first_day", date_add("last_day", 1)))
    )
    is_start = col("day") == col("first_day")
    claim = when(is_start, col("claim")).alias("claim")
    fishery = when(is_start & col("is_first"), col("fishery")).alias("fishery")
    return events.filter("NOT day <=> next_start").select(
        *KEY_COLUMNS, *_TIME_RANGE_FIELDS, "day", claim, fishery
    )


def _transition_minutes(claims: Column) -> Column:
    """Return the minutes of the day at which the fishery alternately closes and opens."""

    def is_closed_at(minute: Column) -> Column:
        active_claims = F.filter(
            claims,
            lambda c: (c["from_minute"] <= minute) & (minute < c["until_minute"]),
        )
        return is_true(array_max(active_claims)["closes"])

    boundaries = sort_array(array_union(claims["from_minute"], claims["until_minute"]))
    return F.filter(
        boundaries, lambda minute: is_closed_at(minute) != is_closed_at(minute - 1)
    )


def _format_time_ranges(transitions: Column) -> Column:
    def format_transition(minute: Column, index: Column) -> Column:
        separator = when(index % 2 == 1, "-").when(index > 0, ",").otherwise("")
        padded_parts = [
            lpad(part.cast("string"), 2, "0")
            for part in (floor(minute / 60), minute % 60)
        ]
        return concat(separator, concat_ws(":", *padded_parts))

    return array_join(transform(transitions, format_transition), "")
