"""Derive the validity period of a classified record, in full days.

Notices avoid the ambiguous "midnight". A rule that starts at 11:59 PM first applies on the next
day, and one that ends at 12:01 AM last applies on the previous day. Step order matters: take the
stated date, clamp it to the effective or ineffective date, and only then apply the one-day offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    day,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    nullif,
    try_add,
    try_subtract,
    when,
)

from tidebook.functions.dates import WEEKDAYS, date_from_parts, shift_weekday
from tidebook.functions.logic import to_flag, all_not_null
from tidebook.operators.classify import ONCE, RECURRING
from tidebook.operators.steps import Columns, ColumnStep

# Time strings that represent a day boundary.
LAST_MINUTE = "11:59:00 PM"
FIRST_MINUTE = "12:01:00 AM"


def start_offset_days() -> Column:
    """Return the days to add to a record's start: 1 if it starts at 11:59 PM, otherwise 0."""
    return col("start_time").eqNullSafe(LAST_MINUTE).cast("int")


def end_offset_days() -> Column:
    """Return the days to subtract from a record's end: 1 if it ends at 12:01 AM, otherwise 0."""
    return _ends_at_first_minute().cast("int")


def stated_date(prefix: str) -> Column:
    """Build a date from the ``start`` or ``end`` year, month and day, or null if invalid."""
    return date_from_parts(col(f"{prefix}_year"), f"{prefix}_month", f"{prefix}_day")


def has_all_date_parts(prefix: str) -> Column:
    """Return whether the ``start`` or ``end`` year, month and day are all non-null."""
    return all_not_null(f"{prefix}_year", f"{prefix}_month", f"{prefix}_day")


@ColumnStep
def validate_weekdays(
    columns: Sequence[str] = ("start_day_of_week", "end_day_of_week")
) -> Columns:
    """Replace any value that is not an upper-case weekday name with null."""
    return {name: when(col(name).isin(*WEEKDAYS), col(name)) for name in columns}


@ColumnStep
def compose_start_date() -> Columns:
    """Add ``start_date`` from a one-off rule's complete date parts, or else the effective date."""
    return {"start_date": _stated_or_legal_date("start", "effective_date")}


@ColumnStep
def clamp_start_date() -> Columns:
    """Clamp ``start_date`` to no earlier than ``effective_date``. A null start stays null."""
    start = when(isnotnull("start_date"), greatest("start_date", "effective_date"))
    return {"start_date": start}


@ColumnStep
def roll_start_date() -> Columns:
    """Shift ``start_date`` to the first full day."""
    return {"start_date": date_add("start_date", start_offset_days())}


@ColumnStep
def roll_start_day() -> Columns:
    """Add ``start_day_use``. It does not roll over into the next month, so it can be 32."""
    return {"start_day_use": try_add("start_day", start_offset_days())}


@ColumnStep
def normalize_start_time() -> Columns:
    """Add ``start_time_use``, which is null if the start was shifted to the next full day."""
    return {"start_time_use": nullif("start_time", lit(LAST_MINUTE))}


@ColumnStep
def roll_start_weekday() -> Columns:
    """Add ``start_day_of_week_use``, the weekday of the first full day."""
    weekday = shift_weekday(col("start_day_of_week"), start_offset_days())
    return {"start_day_of_week_use": weekday}


@ColumnStep
def compose_end_date() -> Columns:
    """Add ``end_date`` from a one-off rule's complete date parts, or else the ineffective date."""
    return {"end_date": _stated_or_legal_date("end", "ineffective_date")}


@ColumnStep
def cap_end_date() -> Columns:
    """Cap ``end_date`` at ``ineffective_date``. A null end stays null."""
    end = when(isnotnull("end_date"), least("end_date", "ineffective_date"))
    return {"end_date": end}


@ColumnStep
def roll_end_date() -> Columns:
    """Shift ``end_date`` to the last full day."""
    return {"end_date": date_sub("end_date", end_offset_days())}


@ColumnStep
def roll_end_day_month() -> Columns:
    """Add ``end_day_use`` and ``end_month_use``, taken from ``end_date`` if it was shifted."""
    shifted_end = when(_ends_at_first_minute(), col("end_date"))
    return {
        "end_day_use": coalesce(day(shifted_end), "end_day"),
        "end_month_use": coalesce(month(shifted_end), "end_month"),
    }


@ColumnStep
def roll_end_year() -> Columns:
    """Add ``end_year_use``, using the previous year if the rule ends at 12:01 AM on January 1."""
    ends_at_new_year = (
        _ends_at_first_minute() & (col("end_month") == 1) & (col("end_day") == 1)
    )
    return {"end_year_use": try_subtract("end_year", to_flag(ends_at_new_year))}


@ColumnStep
def normalize_end_time() -> Columns:
    """Add ``end_time_use``, which is null if the rule ends on a day boundary.

    A recurring rule that ends at 12:01 AM on the first of a month keeps its time, since the last
    day of the previous month varies.
    """
    end_time = col("end_time")
    is_recurring_month_boundary = (
        _ends_at_first_minute()
        & (col("end_day") == 1)
        & (col("status_type") == RECURRING)
    )
    keep_time = ~end_time.isin(FIRST_MINUTE, LAST_MINUTE) | is_recurring_month_boundary
    return {"end_time_use": when(keep_time, end_time)}


@ColumnStep
def roll_end_weekday() -> Columns:
    """Add ``end_day_of_week_use``. The offset applies only if ``end_day`` is set and is not 1."""
    days_back = to_flag(_ends_at_first_minute() & (col("end_day") != 1))
    weekday = shift_weekday(col("end_day_of_week"), -days_back)
    return {"end_day_of_week_use": weekday}


VALIDITY_LAYERS = (
    (validate_weekdays, compose_start_date, compose_end_date),
    (clamp_start_date, cap_end_date),
    (
        roll_start_date,
        roll_end_date,
        roll_start_day,
        normalize_start_time,
        roll_start_weekday,
    ),
    (roll_end_day_month, roll_end_year, normalize_end_time, roll_end_weekday),
)


def _ends_at_first_minute() -> Column:
    return col("end_time").eqNullSafe(FIRST_MINUTE)


def _stated_or_legal_date(prefix: str, fallback_column: str) -> Column:
    """Parts that form no date, such as 30 February, give null rather than the legal date."""
    is_stated = (col("management_status_use") == ONCE) & has_all_date_parts(prefix)
    return when(is_stated, stated_date(prefix)).otherwise(col(fallback_column))
