"""Size-based join and partitioning heuristics. None of them triggers a Spark job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# The smallest file split that Spark assigns to a separate task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# The minimum compressed input size that justifies an additional task.
_MIN_BYTES_PER_TASK = 256 * 1024

# Once a scan has this many tasks, more parallelism is not worth a shuffle.
_SUFFICIENT_PARALLELISM = 16

# Compressed input bytes per task, small enough for the derived rows to be sorted in memory.
_GATHERED_PER_TASK = 2 * 1024 * 1024
_MAX_TASKS = 1 << 15

# The optimizer's default size estimate for an input with no statistics.
_UNKNOWN_BYTES = (1 << 63) - 1


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size scaled to the selected columns."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the size of the query plan's largest leaf input, which joins do not inflate."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def needs_shuffle_hash_join(df: DataFrame) -> bool:
    """Return whether ``df`` exceeds an enabled broadcast threshold but fits a shuffle hash join."""
    return (
        0
        < _broadcast_threshold(df)
        < estimated_bytes(df)
        < _MAX_TASKS * _GATHERED_PER_TASK
    )


def hash_join_partition_count(df: DataFrame) -> int:
    """Return enough partitions for each to fit in memory, or the default if the size is unknown."""
    num_partitions = estimated_bytes(df) // _GATHERED_PER_TASK + 1
    is_size_known = scanned_bytes(df) < _UNKNOWN_BYTES
    return min(num_partitions, _MAX_TASKS) if is_size_known else shuffle_partitions(df)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join, since size estimates ignore the rows added by ``explode``."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` in the next join if it fits, and never broadcast the other side."""
    return broadcast(df) if fits_broadcast(df) else force_shuffle_join(df)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return the shuffle partition count, reduced to as few as one per core for small inputs."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        shuffle_partitions(df), max(cores, estimated_bytes(df) // bytes_per_task)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` so later windows and aggregations on them share one shuffle.

    Spark would size partitions by compressed shuffle bytes, a poor estimate of the memory needed
    for rows with repeated strings. Here a larger input gets more partitions instead of larger ones.
    """
    size = scanned_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = (
        shuffle_partitions(df) if size >= _UNKNOWN_BYTES else size // _GATHERED_PER_TASK
    )
    return df.repartition(max(cores, min(num_tasks, _MAX_TASKS)), *keys)


def repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition before a fan-out, as Spark would consider the input too small to parallelize."""
    return df.repartition(task_count(df, _MIN_BYTES_PER_TASK))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if its scan would leave most cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    scan_tasks = size // _MIN_SPLIT_BYTES + 1
    num_tasks = min(cores, size // _MIN_BYTES_PER_TASK, 2 * _SUFFICIENT_PARALLELISM)
    return df.repartition(num_tasks) if num_tasks > 2 * scan_tasks else df


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
