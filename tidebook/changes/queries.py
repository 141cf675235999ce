"""Jobs that process the change feed and zone correction tickets in a data directory.

Jobs that write a table take its path as ``output``, defaulting to a scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidebook.changes import as_known, merge, restatements, versions, zone_fixes
from tidebook.plans.history import run_build
from tidebook.schema import EXPORT_DATE
from tidebook.sources.history_store import history_table, load_history
from tidebook.sources.inputs import (
    read_export,
    read_export_in_parallel,
    read_lookups,
    read_table,
)
from tidebook.sources.scratch import create_scratch_dir
from tidebook.sources.table import Table

NUM_BATCHES = 3


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed since the export, with the changed columns."""
    return versions.diff_export(
        read_export(spark, data_dir), _read_changes(spark, data_dir)
    )


def record_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every record version with the interval it was current in the database (SCD Type 2)."""
    versions_df = versions.build_record_versions(
        read_export_in_parallel(spark, data_dir), _read_changes(spark, data_dir)
    )
    return Table(spark, output or create_scratch_dir(spark, "versions")).replace(
        versions_df
    )


def report_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category counts at the start of each month, using only data received by then."""
    return as_known.compute_point_in_time_counts(
        read_export(spark, data_dir), _read_changes(spark, data_dir)
    )


def restated_periods(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Return past periods where changes altered the effective value, with old and new values."""
    records_df = read_export_in_parallel(spark, data_dir)
    changes_df = _read_changes(spark, data_dir)
    return restatements.restated_periods(
        records_df, changes_df, *read_lookups(spark, data_dir), day
    )


def zone_fixes_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the zone corrections from analyst tickets to the export and write the result."""
    fixes_df = read_table(spark, data_dir, "zone_fixes")
    corrected_df = zone_fixes.apply_zone_fixes(
        read_export_in_parallel(spark, data_dir), fixes_df
    )
    return Table(spark, output or create_scratch_dir(spark, "corrected")).replace(
        corrected_df
    )


def zone_fix_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which zone corrections are reflected in the database and which are still pending."""
    fixes_df = read_table(spark, data_dir, "zone_fixes")
    return zone_fixes.zone_fix_status(read_export(spark, data_dir), fixes_df)


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regulation_changes")
