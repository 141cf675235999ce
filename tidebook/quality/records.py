"""Row-level validation checks. None of them requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, explode, isnull, size

from tidebook.functions.dates import WEEKDAYS, parse_date
from tidebook.functions.logic import is_true, matching_condition_names
from tidebook.functions.text import empty_to_null
from tidebook.operators.classify import ONCE
from tidebook.operators.compose import block_filter_pushdown
from tidebook.operators.validity import roll_end_date, stated_date, has_all_date_parts
from tidebook.plans.history import derive_columns
from tidebook.schema import SPECIES_COLUMNS

_VALID_CITATION_PATTERN = r"\A[0-9]+ FR [0-9]+( [AB])?\z"


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the raw records that the build would drop or derive nulls for, with ``issues``."""
    with_dates = records.withColumns(
        {
            "_effective": parse_date(col("effective_date")),
            "_ineffective": parse_date(col("ineffective_date")),
        }
    )
    checked = with_dates.withColumn(
        "issues", matching_condition_names(_build_checks())
    ).drop("_effective", "_ineffective")
    return block_filter_pushdown(checked).filter(size("issues") > 0)


def list_issues(invalid_records: DataFrame) -> DataFrame:
    """Explode each invalid record into one row per issue."""
    return invalid_records.select(
        "regulation_id",
        empty_to_null("fmp").alias("fmp"),
        explode("issues").alias("issue"),
    )


def audit_dates(records: DataFrame) -> DataFrame:
    """Find one-off records whose date range is clamped to the effective period or is inverted."""
    one_offs = derive_columns(records, roll_end_date).filter(
        col("management_status_use") == ONCE
    )
    with_stated_dates = one_offs.withColumns(
        {"stated_start": stated_date("start"), "stated_end": stated_date("end")}
    )
    flagged = with_stated_dates.select(
        "regulation_id",
        "stated_start",
        "stated_end",
        "start_date",
        "end_date",
        is_true(col("stated_start") < col("effective_date")).alias("start_raised"),
        is_true(col("stated_end") > col("ineffective_date")).alias("end_lowered"),
        is_true(col("end_date") < col("start_date")).alias("inverted"),
    )
    return block_filter_pushdown(flagged).filter(
        "start_raised OR end_lowered OR inverted"
    )


def _build_checks() -> dict[str, Column]:
    effective = col("_effective")
    ineffective = col("_ineffective")
    return {
        "no_id": isnull("regulation_id"),
        "no_species": concat_ws("", *SPECIES_COLUMNS) == "",
        "no_effective_date": ~_has_text("effective_date"),
        "bad_effective_date": _has_text("effective_date") & effective.isNull(),
        "bad_ineffective_date": _has_text("ineffective_date") & ineffective.isNull(),
        "lapses_before_effect": ineffective < effective,
        "bad_start_parts": has_all_date_parts("start") & stated_date("start").isNull(),
        "bad_end_parts": has_all_date_parts("end") & stated_date("end").isNull(),
        "bad_weekday": _is_invalid_weekday("start_day_of_week")
        | _is_invalid_weekday("end_day_of_week"),
        "bad_citation": ~is_true(col("fr_citation").rlike(_VALID_CITATION_PATTERN)),
    }


def _has_text(column_name: str) -> Column:
    return is_true(col(column_name) != "")


def _is_invalid_weekday(column_name: str) -> Column:
    return ~col(column_name).isin("", *WEEKDAYS)
