"""Point-in-time category counts, as they would have been reported at the start of each month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, stack

from tidebook.changes.feed import CHANGE_ORDER, is_delete, latest_change
from tidebook.functions.dates import month_number, month_start
from tidebook.operators.compose import union_by_name
from tidebook.operators.joins import join_null_safe
from tidebook.operators.shares import expand_countable_records, add_share_of_total
from tidebook.schema import COUNTED_COLUMNS, PANEL_KEYS, SLICE_KEYS


def compute_point_in_time_counts(
    records_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Compute category counts as of the first day after each month in which changes arrived.

    The export is scanned once rather than once per month. Each record version contributes +1
    to its groups in the month it becomes the latest known version, and -1 when it is superseded.
    A month's count is the cumulative sum of these deltas. Only the list of months is collected
    to the driver.
    """
    known_since = (month_number("received_at") + 1).alias("since")
    changes_df = changes_df.select(*COUNTED_COLUMNS, *CHANGE_ORDER, "op", known_since)
    months = sorted(
        row.since for row in changes_df.select("since").distinct().collect()
    )

    valid_from = coalesce("since", lit(min(months, default=0)))
    deltas = stack(lit(2), valid_from, lit(1), "until", lit(-1)).alias(
        "moved_in", "sign"
    )
    counts_df = (
        _build_group_memberships(records_df, changes_df)
        .select(*SLICE_KEYS, deltas)
        .groupBy(*SLICE_KEYS, "moved_in")
        .agg(F.sum("sign").alias("balance"))
        .withColumn("month", explode(lit(months).cast("array<int>")))
        .filter("moved_in <= month")
        .groupBy(month_start(col("month")).alias("known_on"), *SLICE_KEYS)
        .agg(F.sum("balance").alias("nrecs"))
    )
    return add_share_of_total(
        counts_df.filter("nrecs > 0"), ("known_on", *PANEL_KEYS)
    ).drop("perc")


def _build_group_memberships(records_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the groups of each record version; ``since`` is null for the exported version."""
    membership_keys = (*SLICE_KEYS, "regulation_id")
    first_changes_df = changes_df.groupBy("regulation_id").agg(
        F.min("since").alias("until")
    )
    exported_df = (
        expand_countable_records(records_df).select(*membership_keys).distinct()
    )
    updated_df = (
        expand_countable_records(_build_validity_intervals(changes_df))
        .select(*membership_keys, "since", "until")
        .distinct()
    )
    return union_by_name(
        [
            updated_df,
            join_null_safe(exported_df, first_changes_df, ["regulation_id"], "left"),
        ]
    )


def _build_validity_intervals(changes_df: DataFrame) -> DataFrame:
    """Return each record's latest known state per [``since``, ``until``) interval of months."""
    record_window = Window.partitionBy("regulation_id").orderBy("since")
    monthly_latest_df = changes_df.groupBy("regulation_id", "since").agg(
        latest_change(changes_df.drop("since")).alias("latest")
    )
    intervals_df = monthly_latest_df.withColumns(
        {
            "latest": F.max("latest").over(record_window),
            "until": lead("since").over(record_window),
        }
    )
    return intervals_df.select("regulation_id", "since", "until", "latest.*").filter(
        ~is_delete()
    )
