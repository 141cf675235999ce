"""Read and write the regulation history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    input_file_name,
    lit,
    pmod,
)

from tidebook.operators.shares import filter_plan
from tidebook.sources.keyed_table import KeyedTable, record_table
from tidebook.sources.table import MAX_UNSORTED_PARTITIONS, Table

# Large enough to make hash collisions between plans rare. Empty buckets create no directories.
PLAN_BUCKETS = 1 << 16

_BUCKET_COLUMN = "plan_bucket"


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores the history at ``path``.

    It is partitioned by a hash of the plan name, so names with accents or that differ only in
    case are safe on any file system, and mistyped names cannot add unbounded directories.
    """
    return record_table(Table(spark, path, partition_by=[_BUCKET_COLUMN]))


def with_plan_bucket(history: DataFrame) -> DataFrame:
    """Add the partition column of the history table."""
    return history.withColumn(_BUCKET_COLUMN, _plan_bucket(col("fmp")))


def write_history(
    history: DataFrame,
    path: str,
    commit_number: int | None = None,
    plans: DataFrame | None = None,
) -> None:
    """Atomically overwrite the history at ``path``.

    Rows are written by the tasks that computed them, so the largest plan causes no write skew.
    ``plans`` holds the ``fmp`` of each source record. If provided, large plans are written without
    a sort however many plan names there are. It only affects which task writes each row.
    """
    bucketed = with_plan_bucket(history)
    if plans is not None:
        bucketed = _repartition_rare_plans(bucketed, plans)
    history_table(history.sparkSession, path).replace(bucketed, commit_number)


def load_history(
    spark: SparkSession, path: str, view: str | None = None, plan: str | None = None
) -> DataFrame:
    """Load the latest history snapshot at ``path``, including all changes merged since.

    ``view`` registers the result as a temporary view with that name. ``plan`` filters it to one
    plan, using partition pruning.
    """
    df = history_table(spark, path).read()
    if plan is not None:
        df = filter_plan(
            df.filter(col(_BUCKET_COLUMN) == _plan_bucket(lit(plan))), plan
        )
    history = df.drop(_BUCKET_COLUMN)
    if view:
        history.createOrReplaceTempView(view)
    return history


def describe_layout(spark: SparkSession, path: str) -> DataFrame:
    """Return each plan's partition, file count and row count, including superseded rows."""
    stored = (
        history_table(spark, path).table.read().withColumn("file", input_file_name())
    )
    return stored.groupBy("fmp", _BUCKET_COLUMN).agg(
        count_distinct("file").alias("n_files"), count("*").alias("n_rows")
    )


def _repartition_rare_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Rebalance the smallest plans into separate tasks if the open file limit would be exceeded.

    Otherwise a few mistyped names would make every task sort and spill all its other rows too.
    """
    bucket_counts = with_plan_bucket(plans).groupBy(_BUCKET_COLUMN).count()
    top_buckets = bucket_counts.orderBy(desc("count"), _BUCKET_COLUMN).head(
        MAX_UNSORTED_PARTITIONS + 1
    )
    if len(top_buckets) <= MAX_UNSORTED_PARTITIONS:
        return df
    is_top_bucket = col(_BUCKET_COLUMN).isin(
        [bucket for bucket, _ in top_buckets[:MAX_UNSORTED_PARTITIONS]]
    )
    return df.filter(is_top_bucket).union(
        df.filter(~is_top_bucket).hint("rebalance", _BUCKET_COLUMN)
    )


def _plan_bucket(plan: Column) -> Column:
    return pmod(F.hash(plan), PLAN_BUCKETS)
