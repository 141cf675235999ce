"""Queries that run individual build stages on the full export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import classify, cleaning, lookups, reshape, validity
from tidebook.plans.history import derive_columns
from tidebook.sources.inputs import read_export, read_table


def record_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates, clean codes and citations, correct zones and convert empty strings to null."""
    return cleaning.clean_records(read_export(spark, data_dir))


def sector_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record into one row per fishing sector that it applies to."""
    df = reshape.expand_sectors(cleaning.blanks_to_null(read_export(spark, data_dir)))
    return df.select(
        "regulation_id", "fmp", "management_category", "sector", "sector_use"
    )


def species_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each record into one row per species, aggregate or group that it references."""
    df = reshape.expand_species(cleaning.blanks_to_null(read_export(spark, data_dir)))
    original_columns = ("o_common_name", "o_species_aggregate", "o_species_group")
    return df.select("regulation_id", "fmp", "spp_type", "spp_name", *original_columns)


def type_detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up whether each record's management type is recorded in detail."""
    records = cleaning.blanks_to_null(read_export(spark, data_dir))
    df = lookups.join_type_detail(
        records, read_table(spark, data_dir, "management_types")
    )
    return df.select(
        "regulation_id", "management_category", "management_type", "detailed"
    )


def zone_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's standard zone name, with one row per match in the rename table."""
    zones = read_table(spark, data_dir, "zone_names")
    df = lookups.join_zone_names(record_cleaning(spark, data_dir), zones)
    return df.select("regulation_id", "fmp", "zone", "zone_use")


def citation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each citation into volume and page, which give the rules' publication order."""
    df = derive_columns(read_export(spark, data_dir), classify.split_citation)
    return df.select("regulation_id", "fr_citation", "vol", "page")


def type_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's adjustment flag, normalized type and value."""
    return derive_columns(read_export(spark, data_dir), classify.closure_value).select(
        "regulation_id",
        "management_category",
        "management_type",
        "ineffective_date",
        "adjustment",
        "management_type_use",
        "value",
    )


def status_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify records as one-off, recurring or complex, and flag general rules and removals."""
    return derive_columns(
        read_export(spark, data_dir), classify.flag_general_complex
    ).select(
        "regulation_id",
        "management_status",
        "management_status_use",
        "status_type",
        "reg_removed",
        "general",
        "complex",
    )


def start_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's first full day and align its start day, time and weekday to it."""
    return derive_columns(
        read_export(spark, data_dir), validity.roll_start_weekday
    ).select(
        "regulation_id",
        "effective_date",
        "start_day_of_week",
        "start_date",
        "start_day_use",
        "start_time_use",
        "start_day_of_week_use",
    )


def end_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's last full day and align its end date and time fields to it."""
    return derive_columns(
        read_export(spark, data_dir), validity.roll_end_weekday
    ).select(
        "regulation_id",
        "ineffective_date",
        "end_day_of_week",
        "end_date",
        "end_day_use",
        "end_month_use",
        "end_year_use",
        "end_time_use",
        "end_day_of_week_use",
    )
