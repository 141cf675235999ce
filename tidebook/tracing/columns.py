"""Debugging queries that return each record's ID and the columns set by one history build step."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import classify, cleaning, validity
from tidebook.operators.steps import ColumnStep
from tidebook.plans.history import derive_columns
from tidebook.sources.inputs import read_export


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the effective and ineffective dates from strings."""
    return _select_after_step(
        cleaning.parse_dates, spark, data_dir, "effective_date", "ineffective_date"
    )


def clean_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip spreadsheet formatting from the taxon codes."""
    return _select_after_step(cleaning.clean_codes, spark, data_dir, "species_itis")


def strip_citation_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the first part letter from each citation."""
    return _select_after_step(
        cleaning.strip_citation_suffix, spark, data_dir, "fr_citation"
    )


def correct_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the zones of misclassified records."""
    return _select_after_step(cleaning.correct_zones, spark, data_dir, "zone")


def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank values in the raw records with null."""
    return cleaning.blanks_to_null(read_export(spark, data_dir))


def split_citation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each citation into volume and page."""
    return _select_after_step(classify.split_citation, spark, data_dir, "vol", "page")


def flag_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that are temporary adjustments."""
    return _select_after_step(
        classify.flag_adjustment, spark, data_dir, "management_type", "adjustment"
    )


def normalize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the management type of each record."""
    return _select_after_step(
        classify.normalize_type,
        spark,
        data_dir,
        "management_type",
        "management_type_use",
    )


def fill_closure_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate ``value`` for closures and reopenings."""
    return _select_after_step(
        classify.closure_value, spark, data_dir, "management_type", "value"
    )


def fill_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing management statuses with the default."""
    return _select_after_step(
        classify.default_status, spark, data_dir, "management_status_use"
    )


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each management status to its status type."""
    return _select_after_step(
        classify.classify_status, spark, data_dir, "management_status", "status_type"
    )


def flag_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that only remove a rule."""
    return _select_after_step(classify.flag_removed, spark, data_dir, "reg_removed")


def flag_general_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the ``general`` and ``complex`` flags for each record."""
    return _select_after_step(
        classify.flag_general_complex, spark, data_dir, "general", "complex"
    )


def validate_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only correctly spelled start and end weekday values."""
    return _select_after_step(
        validity.validate_weekdays,
        spark,
        data_dir,
        "start_day_of_week",
        "end_day_of_week",
    )


def compose_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the start date from the stated start, falling back to the effective date."""
    return _select_after_step(
        validity.compose_start_date, spark, data_dir, "start_date"
    )


def clamp_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each start date to be no earlier than its effective date."""
    return _select_after_step(validity.clamp_start_date, spark, data_dir, "start_date")


def roll_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each start date forward to the first full day."""
    return _select_after_step(
        validity.roll_start_date, spark, data_dir, "start_time", "start_date"
    )


def roll_start_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each stated start day forward to the first full day."""
    return _select_after_step(
        validity.roll_start_day, spark, data_dir, "start_day", "start_day_use"
    )


def normalize_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize start times, keeping only those still needed after rolling the dates."""
    return _select_after_step(
        validity.normalize_start_time, spark, data_dir, "start_time_use"
    )


def roll_start_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each start weekday forward to the first full day."""
    return _select_after_step(
        validity.roll_start_weekday, spark, data_dir, "start_day_of_week_use"
    )


def compose_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end date from the stated end, falling back to the ineffective date."""
    return _select_after_step(validity.compose_end_date, spark, data_dir, "end_date")


def cap_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each end date at its ineffective date."""
    return _select_after_step(validity.cap_end_date, spark, data_dir, "end_date")


def roll_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each end date back to the last full day."""
    return _select_after_step(
        validity.roll_end_date, spark, data_dir, "end_time", "end_date"
    )


def roll_end_day_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the end day and month to match end dates that were rolled back."""
    return _select_after_step(
        validity.roll_end_day_month, spark, data_dir, "end_day_use", "end_month_use"
    )


def roll_end_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the end year back at a year boundary."""
    return _select_after_step(
        validity.roll_end_year, spark, data_dir, "end_year", "end_year_use"
    )


def normalize_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize end times, keeping only those still needed after rolling the dates."""
    return _select_after_step(
        validity.normalize_end_time, spark, data_dir, "end_time", "end_time_use"
    )


def roll_end_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each end weekday back to the last full day."""
    return _select_after_step(
        validity.roll_end_weekday, spark, data_dir, "end_day_of_week_use"
    )


def _select_after_step(
    step: ColumnStep, spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    raw_records = read_export(spark, data_dir)
    records = (
        step(raw_records)
        if step in cleaning.REPAIRS
        else derive_columns(raw_records, step)
    )
    return records.select("regulation_id", *columns)
