"""Run multiple aggregations and windows per packed key, with one shuffle for all but hot keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tidebook.operators.joins import find_hot_key_hashes
from tidebook.operators.keys import KEY_COLUMNS
from tidebook.operators.sizing import repartition_by_keys

Job = Callable[[DataFrame], DataFrame]


def apply_per_key(df: DataFrame, job: Job, hot_key_job: Job | None = None) -> DataFrame:
    """Repartition by key once, then run a job that processes each key independently.

    Hot keys, which have too many rows for one task, skip the repartition. They go to
    ``hot_key_job`` (default: ``job``), which must reduce a key's rows before shuffling by key.
    """
    hot_hashes = find_hot_key_hashes(df, "key_hash")
    if not hot_hashes:
        return job(repartition_by_keys(df, KEY_COLUMNS))
    is_hot = xxhash64("key_hash").isin(hot_hashes)
    regular_rows = repartition_by_keys(df.filter(~is_hot), KEY_COLUMNS)
    hot_rows = df.filter(is_hot)
    return job(regular_rows).unionByName((hot_key_job or job)(hot_rows))
