"""Select and keep one canonical document per duplicate group, regardless of detection method."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from tidebook.llm.rows import content_hash, pack_rows, unpack_rows
from tidebook.operators.joins import join_lookup
from tidebook.operators.sizing import broadcast_if_small
from tidebook.sources.scratch import materialize


def assign_canonical_keys(members: DataFrame, group_column: str) -> DataFrame:
    """Add ``group_size`` and ``keeper`` (the group's canonical document ``key``) to each row.

    The canonical document has the smallest id, with nulls last. Groups are partially aggregated
    before the shuffle, and only those with multiple members are joined back.
    """
    sort_key = struct(col("key.id").isNull().alias("lacks_id"), "key")
    groups = members.groupBy(group_column).agg(
        F.min(sort_key)["key"].alias("keeper"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter("group_size > 1"), "copy-groups")
    return join_lookup(members, duplicate_groups, group_column, ["key"]).withColumns(
        {
            "keeper": coalesce("keeper", "key"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def keep_canonical_rows(
    documents: DataFrame, key: Column, members: DataFrame
) -> DataFrame:
    """Keep one row per group from ``assign_canonical_keys``, even if its canonical key repeats."""
    key_counts = (
        members.filter("group_size > 1")
        .groupBy("key", (col("key") == col("keeper")).alias("is_keeper"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT is_keeper OR count > 1"), "surplus-copies"
    )
    keyed = pack_rows(documents, key=key, tie_break=content_hash(documents))
    unique_rows = unpack_rows(
        keyed.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    )
    repeated_canonical_keys = duplicate_keys.filter("is_keeper")
    if repeated_canonical_keys.isEmpty():
        return unique_rows
    tied_rows = keyed.join(
        broadcast_if_small(repeated_canonical_keys), "key", "left_semi"
    )
    return unique_rows.union(
        unpack_rows(
            tied_rows.groupBy("key").agg(min_by("row", "tie_break").alias("row"))
        )
    )
