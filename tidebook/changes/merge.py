"""Incrementally merge batches of changes into the export and history tables.

A merge reads and writes only its own batch. Merges are idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tidebook.changes.feed import CHANGE_ORDER, FEED_COLUMNS, is_delete, latest_changes
from tidebook.plans.history import build_history
from tidebook.sources.history_store import history_table, with_plan_bucket
from tidebook.sources.keyed_table import (
    BUCKET_COLUMN,
    TOMBSTONE_COLUMN,
    VERSION_COLUMN,
    KeyedTable,
    record_table,
)
from tidebook.sources.table import Table


def get_export_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the export table, keyed by record ID and partitioned by ID range."""
    return record_table(Table(spark, path, partition_by=[BUCKET_COLUMN]))


def write_export(records_df: DataFrame, path: str) -> None:
    """Write an export as the base snapshot for merges, overwriting any existing data."""
    get_export_table(records_df.sparkSession, path).replace(records_df)


def get_latest_records(changes_df: DataFrame) -> DataFrame:
    """Return the latest state of each changed record, with ``KeyedTable`` metadata columns."""
    metadata_columns = {
        VERSION_COLUMN: struct(*CHANGE_ORDER),
        TOMBSTONE_COLUMN: is_delete(),
    }
    return latest_changes(changes_df).withColumns(metadata_columns).drop(*FEED_COLUMNS)


def merge_into_export(changes_df: DataFrame, path: str) -> None:
    """Upsert or delete each record based on its latest change, superseding all its stored rows."""
    get_export_table(changes_df.sparkSession, path).merge(
        get_latest_records(changes_df)
    )


def merge_into_history(
    changes_df: DataFrame, types: DataFrame, zones: DataFrame, path: str
) -> None:
    """Rebuild the history rows of changed records and merge them into the history table.

    Every change writes a tombstone, so old rows are removed even if it produces no new rows.
    """
    latest_df = get_latest_records(changes_df)
    history_df = with_plan_bucket(
        build_history(latest_df.filter(~col(TOMBSTONE_COLUMN)), types, zones)
    )
    tombstones_df = latest_df.select(
        "regulation_id", VERSION_COLUMN, lit(True).alias(TOMBSTONE_COLUMN)
    )
    batch_df = history_df.unionByName(tombstones_df, allowMissingColumns=True)
    history_table(changes_df.sparkSession, path).merge(batch_df)
