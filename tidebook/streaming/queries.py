"""Queries that replay archived data through each streaming job and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.sources.inputs import read_export, read_lookups
from tidebook.sources.scratch import create_scratch_dir
from tidebook.sources.table import Table
from tidebook.streaming import downloads, monitors, records, report
from tidebook.streaming.replay import replay

_CHANGE_FEED_TABLE = "regulation_changes"


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all valid downloads, ingesting duplicate files only once."""
    output = create_scratch_dir(spark, "downloads")
    replay(
        spark, data_dir, "export_files", partial(downloads.ingest_job, output=output)
    )
    return Table(spark, f"{output}/records").read().drop("file_id")


def stream_history_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of history rows for every inserted or updated record."""
    output = create_scratch_dir(spark, "history-log")
    types, zones = read_lookups(spark, data_dir)
    job_factory = partial(
        records.history_log_job, types=types, zones=zones, output=output
    )
    replay(spark, data_dir, _CHANGE_FEED_TABLE, job_factory)
    return Table(spark, output).read()


def stream_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every edited record."""
    output = create_scratch_dir(spark, "current-records")
    replay(
        spark,
        data_dir,
        _CHANGE_FEED_TABLE,
        partial(records.current_records_job, output=output),
    )
    return records.current_records_table(spark, output).read()


def stream_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category shares after incrementally applying all edits to the export."""
    output = create_scratch_dir(spark, "live-report")
    job_factory = partial(
        report.category_report_job, export=read_export(spark, data_dir), output=output
    )
    replay(spark, data_dir, _CHANGE_FEED_TABLE, job_factory)
    return Table(spark, f"{output}/report").read()


def stream_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume and lateness of edits."""
    output = create_scratch_dir(spark, "activity")
    replay(
        spark,
        data_dir,
        _CHANGE_FEED_TABLE,
        partial(monitors.activity_job, output=output),
    )
    return monitors.activity_table(spark, output).read()


def stream_lookup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the types and zones that appear in edits but are missing from the lookups."""
    output = create_scratch_dir(spark, "alerts")
    types, zones = read_lookups(spark, data_dir)
    job_factory = partial(
        monitors.lookup_alerts_job, types=types, zones=zones, output=output
    )
    replay(spark, data_dir, _CHANGE_FEED_TABLE, job_factory)
    return monitors.alerts_table(spark, output).read()
