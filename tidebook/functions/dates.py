"""Date and time expressions that ignore the session time zone and never raise on bad input."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    concat_ws,
    datediff,
    floor,
    get,
    length,
    lit,
    ltrim,
    nullifzero,
    pmod,
    regexp_extract,
    replace,
    split,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

# Weekday names as they appear in the export, ordered to match Spark's ``weekday``.
WEEKDAYS = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)

MINUTES_PER_DAY = 24 * 60

_DATE_PATTERN = r"\A *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_TIME_PATTERN = r"(?i)\A *(0?[1-9]|1[0-2]):([0-5][0-9])(?::[0-5][0-9])? *([AP])M *\z"


def date_literal(day: date) -> Column:
    """Create a date literal that does not shift across time zones or for historical dates."""
    return lit(day.isoformat()).cast("date")


def parse_date(text: Column) -> Column:
    """Parse month/day/year with optional padding and trailing text; return null if invalid."""
    month_day = substring_index(text, "/", 2)
    year = substring(text, length(month_day) + 2, 4)
    iso_text = concat_ws("-", year, replace(ltrim(month_day), lit("/"), lit("-")))
    return when(text.rlike(_DATE_PATTERN), iso_text.try_cast("date"))


def date_from_parts(year: Column, month: Column | str, day: Column | str) -> Column:
    """Build a date from its parts; return null if invalid or outside the years 1 to 9999."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(year.between(1, 9999), midnight.cast("date"))


def inclusive_day_count(first_day: Column | str, last_day: Column | str) -> Column:
    """Count the days in a date range, including both endpoints."""
    return datediff(last_day, first_day) + 1


def month_number(day: Column | str) -> Column:
    """Return a date's month index, counted in months since January 1970."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by ``month_number``."""
    return add_months(date_literal(date(1970, 1, 1)), month_index)


def weekday_number(name: Column) -> Column:
    """Map ``MONDAY`` through ``SUNDAY`` to 0 through 6, and any other text to null."""
    return nullifzero(array_position(_weekday_array(), name)).cast("int") - 1


def shift_weekday(name: Column, days: Column | int) -> Column:
    """Shift a weekday name forward by ``days``, wrapping at the end of the week."""
    return get(_weekday_array(), pmod(weekday_number(name) + days, 7))


def minute_of_day(time_text: Column) -> Column:
    """Parse a 12-hour time string as minutes since midnight; return null if invalid."""
    hour, minute, am_pm = (
        regexp_extract(time_text, _TIME_PATTERN, group) for group in (1, 2, 3)
    )
    hour_24 = hour.try_cast("int") % 12 + when(am_pm.isin("P", "p"), 12).otherwise(0)
    return when(time_text.rlike(_TIME_PATTERN), hour_24 * 60 + minute.try_cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, rounded down."""
    return floor((end - start).cast("decimal(20, 6)")).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` value to whole seconds since the Unix epoch."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def _weekday_array() -> Column:
    return split(lit(",".join(WEEKDAYS)), ",")
