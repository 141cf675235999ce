"""Streaming jobs that maintain record-level tables from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tidebook.changes.feed import first_deliveries, is_delete, latest_change
from tidebook.plans.history import build_history
from tidebook.schema import RECORD_COLUMNS
from tidebook.sources.keyed_table import KeyedTable, record_table
from tidebook.sources.table import AppendLog, Table
from tidebook.streaming.runner import StreamJob

_CHANGE_METADATA_COLUMNS = ("change_id", "changed_at")


def history_log_job(
    changes: DataFrame, types: DataFrame, zones: DataFrame, output: str
) -> StreamJob:
    """Append the history rows of every inserted or updated record to the log at ``output``."""
    history_log = AppendLog(changes.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        history_log.append(build_history(batch_df, types, zones), batch_number)

    upserts = changes.filter(~is_delete()).select(
        *_CHANGE_METADATA_COLUMNS, *RECORD_COLUMNS
    )
    return StreamJob(first_deliveries(upserts), write_batch, history_log)


def current_records_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``current_records_job``."""
    return record_table(Table(spark, output))


def current_records_job(changes: DataFrame, output: str) -> StreamJob:
    """Maintain one row per edited record, with its latest state and change count.

    Both are kept in Spark's state store, and each batch upserts only the records it affects.
    """
    aggregated = (
        first_deliveries(changes)
        .groupBy("regulation_id")
        .agg(latest_change(changes).alias("latest"), count("*").alias("n_changes"))
    )
    current_records = aggregated.select(
        "regulation_id", "latest.*", "n_changes"
    ).select(
        *RECORD_COLUMNS,
        *_CHANGE_METADATA_COLUMNS,
        is_delete().alias("is_deleted"),
        "n_changes"
    )
    target = current_records_table(changes.sparkSession, output)
    return StreamJob(current_records, target.merge, target.table, "update")
