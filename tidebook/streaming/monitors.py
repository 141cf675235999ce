"""Monitoring tables for change activity and unmatched lookup keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tidebook.changes.feed import first_deliveries, is_delete
from tidebook.functions.dates import seconds_between
from tidebook.operators.lookups import (
    LOOKUP_ENTRY_COLUMNS,
    LOOKUP_KEYS,
    filter_unmatched_keys,
    unpivot_lookup_keys,
)
from tidebook.sources.keyed_table import KeyedTable
from tidebook.sources.table import AppendLog, Table
from tidebook.streaming.runner import StreamJob

LATENESS_THRESHOLD_SECONDS = 3600

_ACTIVITY_KEYS = ["change_day", "op"]


def activity_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the daily metrics table maintained by ``activity_job``."""
    return KeyedTable(Table(spark, f"{output}/daily"), _ACTIVITY_KEYS)


def activity_job(changes: DataFrame, output: str) -> StreamJob:
    """Track the volume and lateness of edits per day and operation.

    Distinct counts are not additive across batches, so each change is appended to a narrow log
    table, from which the days affected by a batch are recomputed. The log is roughly ordered by
    time, which lets the scan skip the files of all other days.
    """
    spark = changes.sparkSession
    change_log = AppendLog(spark, f"{output}/log")
    delay = col("delay")

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        affected_days_df = (
            change_log.append(batch_df, batch_number).select("change_day").distinct()
        )
        affected_days = [row.change_day for row in affected_days_df.collect()]
        logged_events = change_log.read(batch_number).filter(
            col("change_day").isin(affected_days)
        )
        daily_metrics = logged_events.groupBy(_ACTIVITY_KEYS).agg(
            count("*").alias("n_changes"),
            count_distinct("regulation_id").alias("n_records"),
            count_if(delay > LATENESS_THRESHOLD_SECONDS).alias("n_late"),
            F.max(delay).alias("max_delay_seconds"),
        )
        activity_table(spark, output).merge(daily_metrics, batch_number)

    events = changes.select(
        "change_id",
        "regulation_id",
        "op",
        col("changed_at").cast("date").alias("change_day"),
        seconds_between(col("changed_at"), col("received_at")).alias("delay"),
    )
    return StreamJob(first_deliveries(events), write_batch, change_log)


def alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the alerts table maintained by ``lookup_alerts_job``."""
    return KeyedTable(Table(spark, output), LOOKUP_ENTRY_COLUMNS)


def lookup_alerts_job(
    changes: DataFrame, types: DataFrame, zones: DataFrame, output: str
) -> StreamJob:
    """Maintain one alert per type or zone that appears in edits but is missing from the lookups.

    Keys are aggregated before the lookup join to avoid skew.
    """
    alerts = alerts_table(changes.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        alerts.merge(filter_unmatched_keys(batch_df, types, zones), batch_number)

    upserts = changes.filter(~is_delete()).select(
        "change_id", "changed_at", *LOOKUP_KEYS.values()
    )
    key_usage = (
        unpivot_lookup_keys(first_deliveries(upserts))
        .filter(col("lookup_key") != "")
        .groupBy(*LOOKUP_ENTRY_COLUMNS)
        .agg(
            count("*").alias("n_changes"),
            F.min("changed_at").alias("first_seen"),
            F.max("changed_at").alias("last_seen"),
        )
    )
    return StreamJob(key_usage, write_batch, alerts.table, "update")
