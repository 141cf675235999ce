"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.quality import duplicates, lookups, profile, records
from tidebook.sources.inputs import read_export, read_lookups, read_table
from tidebook.sources.scratch import create_scratch_dir
from tidebook.sources.table import Table


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column, for reviewing a new export before building from it."""
    return profile.profile_columns(read_export(spark, data_dir))


def record_issues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the invalid records to a review table at ``output``, and list their issues."""
    review_table = Table(spark, output or create_scratch_dir(spark, "review"))
    return records.list_issues(
        review_table.replace(records.find_invalid_records(read_export(spark, data_dir)))
    )


def date_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-off records whose date range is clamped to the effective period or is inverted."""
    return records.audit_dates(read_export(spark, data_dir))


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the export and the columns in which their rows differ."""
    return duplicates.repeated_ids(read_export(spark, data_dir))


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules duplicated under another id, which inflate every distinct count."""
    return duplicates.find_duplicate_rules(read_export(spark, data_dir))


def unlisted_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types and zones missing from the lookups."""
    return lookups.find_unmatched_keys(
        read_export(spark, data_dir), *read_lookups(spark, data_dir)
    )


def zone_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the zone lookup and count the records they fan out."""
    zones = read_table(spark, data_dir, "zone_names")
    return lookups.find_zone_conflicts(read_export(spark, data_dir), zones)


def category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose category differs from the type lookup."""
    types = read_table(spark, data_dir, "management_types")
    return lookups.category_mismatches(read_export(spark, data_dir), types)


def build_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per plan, accounting for every row that the build adds or drops."""
    zones = read_table(spark, data_dir, "zone_names")
    return lookups.reconcile_build(read_export(spark, data_dir), zones)
