"""Incrementally update the category shares as records are inserted, updated and deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidebook.changes.feed import FEED_COLUMNS
from tidebook.changes.merge import get_export_table, get_latest_records
from tidebook.operators.compose import union_by_name
from tidebook.operators.shares import (
    count_regulations,
    expand_countable_records,
    add_share_of_total,
)
from tidebook.operators.sizing import repartition_by_keys
from tidebook.schema import COUNTED_COLUMNS, SLICE_KEYS
from tidebook.sources.table import Table
from tidebook.streaming.runner import StreamJob


def category_report_job(
    changes: DataFrame, export: DataFrame, output: str
) -> StreamJob:
    """Initialize the ``report`` table under ``output`` from an export and keep it up to date.

    The ``records`` table stores only the columns that determine a record's groups. Rather than
    recomputing the report, each batch subtracts the rows it supersedes from their groups and adds
    its own, so a stale, late-arriving change has no effect.
    Only the ID ranges affected by the batch are read.
    """
    records = get_export_table(export.sparkSession, f"{output}/records")
    report = Table(export.sparkSession, f"{output}/report")
    initial_records = records.replace(export.select(*COUNTED_COLUMNS), 0)
    report.replace(
        add_share_of_total(_count_stored_regulations(initial_records, SLICE_KEYS)), 0
    )

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        records.merge(get_latest_records(batch_df), batch_number)
        counts_by_sign = _count_stored_regulations(
            records.effect_of(batch_number), (*SLICE_KEYS, "sign")
        )
        deltas = counts_by_sign.withColumn("nrecs", col("sign") * col("nrecs"))
        combined = union_by_name([report.read(batch_number - 1), deltas])
        counts = (
            combined.groupBy(*SLICE_KEYS)
            .agg(F.sum("nrecs").alias("nrecs"))
            .filter("nrecs > 0")
        )
        report.replace(add_share_of_total(counts), batch_number)

    return StreamJob(
        changes.select(*FEED_COLUMNS, *COUNTED_COLUMNS), write_batch, records.table
    )


def _count_stored_regulations(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count regulations by key, repartitioning first as dense splits have too many IDs per task."""
    countable = expand_countable_records(records).select(*keys, "regulation_id")
    return count_regulations(repartition_by_keys(countable, countable.columns), keys)
