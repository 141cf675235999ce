"""Ingest CSV downloads into raw records, then build the history and the report.

``downloads`` is a directory of CSV files or an archive table containing them. A run writes the
``verdicts``, ``rejected``, ``records``, ``history`` and ``report`` tables under its output path. An
interrupted job skips its completed stages when restarted on the same input (see ``runs``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.shares import sort_shares
from tidebook.plans.history import build_history, select_plans
from tidebook.plans.report import category_shares
from tidebook.plans.runs import begin_run
from tidebook.sources.downloads import (
    ValidationResult,
    list_downloads,
    read_downloads,
    validate_downloads,
)
from tidebook.sources.history_store import load_history, write_history
from tidebook.sources.table import Table


def run_validation(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Return each file's validation result, and quarantine rejected files with the reason."""
    run_id = begin_run(output, "rejected", list_downloads(spark, downloads))
    _validate_stage(spark, downloads, output, run_id, ("verdicts", "rejected"))
    return Table(spark, f"{output}/verdicts").read(run_id)


def run_ingest(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Validate the files and load the accepted ones into the raw table."""
    run_id = begin_run(output, "records", list_downloads(spark, downloads))
    return _ingest_stage(spark, downloads, output, run_id)


def run_file_build(
    downloads: str, types: DataFrame, zones: DataFrame, output: str
) -> DataFrame:
    """Ingest the downloads and publish their history."""
    listing = list_downloads(types.sparkSession, downloads)
    run_id = begin_run(output, "history", listing, types, zones)
    return _build_stage(downloads, types, zones, output, run_id)


def run_file_report(
    downloads: str, types: DataFrame, zones: DataFrame, output: str
) -> DataFrame:
    """Run the full pipeline: ingest downloads, publish the history and write category shares."""
    spark = types.sparkSession
    run_id = begin_run(output, "report", list_downloads(spark, downloads), types, zones)
    shares = category_shares(_build_stage(downloads, types, zones, output, run_id))
    return sort_shares(Table(spark, f"{output}/report").replace(shares, run_id))


def _validate_stage(
    spark: SparkSession, downloads: str, output: str, run_id: int, tables: Sequence[str]
) -> None:
    if Table(spark, f"{output}/{tables[-1]}").next_number() <= run_id:
        results = validate_downloads(read_downloads(spark, downloads))._asdict()
        for name in tables:
            Table(spark, f"{output}/{name}").replace(results[name], run_id)


def _ingest_stage(
    spark: SparkSession, downloads: str, output: str, run_id: int
) -> DataFrame:
    _validate_stage(spark, downloads, output, run_id, ValidationResult._fields)
    return Table(spark, f"{output}/records").read(run_id)


def _build_stage(
    downloads: str, types: DataFrame, zones: DataFrame, output: str, run_id: int
) -> DataFrame:
    spark = types.sparkSession
    path = f"{output}/history"
    records = _ingest_stage(spark, downloads, output, run_id)
    history = build_history(records, types, zones).selectExpr(
        "* EXCEPT (entry_desk)", "entry_desk"
    )
    write_history(history, path, run_id, select_plans(records))
    return load_history(spark, path)
