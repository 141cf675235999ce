"""Build record version history and diff the current database state against the export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    expr,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tidebook.changes.feed import (
    CHANGE_ORDER,
    first_deliveries,
    is_delete,
    latest_changes,
)
from tidebook.functions.logic import matching_condition_names, all_not_null
from tidebook.operators.cleaning import blanks_to_null
from tidebook.operators.joins import join_lookup
from tidebook.operators.sizing import shuffle_partitions
from tidebook.schema import CONTENT_COLUMNS, RECORD_COLUMNS
from tidebook.sources.scratch import materialize


def diff_export(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return records added, removed or changed since the export, with any changed columns."""
    latest = blanks_to_null(latest_changes(changes))
    new_values = latest.select("regulation_id", struct(*CONTENT_COLUMNS).alias("newer"))
    joined = join_lookup(
        blanks_to_null(records), new_values, "regulation_id", how="inner"
    )
    diff_conditions = {
        name: expr(f"any(NOT `{name}` <=> newer.`{name}`)") for name in CONTENT_COLUMNS
    }
    column_diffs = joined.groupBy("regulation_id").agg(
        array_join(matching_condition_names(diff_conditions), ",").alias("differing")
    )
    changed_columns = col("differing")
    kind = (
        when(changed_columns.isNull(), when(~is_delete(), "added"))
        .when(is_delete(), "removed")
        .when(changed_columns != "", "changed")
    )
    classified = latest.join(column_diffs, "regulation_id", "left").withColumn(
        "kind", kind
    )
    return classified.filter(all_not_null("kind")).select(
        "regulation_id",
        "kind",
        when(col("kind") == "changed", changed_columns).alias("changed_columns"),
        "change_id",
    )


def build_record_versions(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every record version with its validity period. Version 0 is the exported record."""
    first_changes = changes.groupBy("regulation_id").agg(
        F.min("changed_at").alias("held_until")
    )
    exported = join_lookup(records, first_changes, "regulation_id").select(
        *RECORD_COLUMNS, lit(0).alias("version_no"), "held_until"
    )
    edited = (
        first_deliveries(changes)
        .join(_compute_version_periods(changes), "change_id")
        .select(
            *RECORD_COLUMNS,
            "version_no",
            "change_id",
            col("changed_at").alias("held_from"),
            "held_until",
        )
    )
    return edited.unionByName(exported, allowMissingColumns=True)


def range_partition_changes(changes: DataFrame) -> DataFrame:
    """Range-partition the changes' sort keys evenly, storing the partition ID in ``slice``.

    To avoid skew, one record's changes can span partitions, even if they share a timestamp.
    """
    sort_keys = ("regulation_id", *CHANGE_ORDER)
    num_partitions = shuffle_partitions(changes)
    change_keys = changes.select(
        *sort_keys, (~is_delete()).alias("makes_version")
    ).distinct()
    partitioned = change_keys.repartitionByRange(num_partitions, *sort_keys).withColumn(
        "slice", spark_partition_id()
    )
    return materialize(partitioned, "change-slices").repartitionById(
        num_partitions, "slice"
    )


def _compute_version_periods(changes: DataFrame) -> DataFrame:
    """Compute ``version_no`` and ``held_until`` for each ``change_id`` that creates a version.

    Changes are sorted within each partition. At most two records per partition cross a boundary.
    For those, per-partition aggregates provide the version offset and the next change time.
    """
    keys = ["regulation_id", "slice"]
    partitioned = range_partition_changes(changes)
    record_window = Window.partitionBy("regulation_id").orderBy("slice")
    partition_stats = partitioned.groupBy(keys).agg(
        count_if("makes_version").alias("n_versions"),
        F.min("changed_at").alias("first_change"),
    )
    offsets = partition_stats.select(
        struct(*keys).alias("part"),
        (F.sum("n_versions").over(record_window) - col("n_versions")).alias(
            "n_earlier"
        ),
        lead("first_change").over(record_window).alias("next_change"),
    )
    boundary_offsets = materialize(
        offsets.filter("n_earlier > 0 OR next_change IS NOT NULL"), "divided"
    )

    partition_window = Window.partitionBy(*keys).orderBy(*CHANGE_ORDER)
    ranked = partitioned.withColumns(
        {
            "part": struct(*keys),
            "place": count_if("makes_version").over(partition_window),
            "next_in_slice": lead("changed_at").over(partition_window),
        }
    )
    return join_lookup(
        ranked.filter("makes_version"), boundary_offsets, "part", ["change_id"]
    ).selectExpr(
        "change_id",
        "int(zeroifnull(n_earlier) + place) AS version_no",
        "coalesce(next_in_slice, next_change) AS held_until",
    )
