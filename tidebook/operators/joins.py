"""Null-safe joins that handle data skew from hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidebook.operators.sizing import (
    fits_broadcast,
    force_shuffle_join,
    hash_join_partition_count,
    shuffle_partitions,
)
from tidebook.schema import HIGH_CARDINALITY_COLUMNS

SALTED_KEYS = 1000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality, keeping the left side's key columns.

    Spark broadcasts a side that is small enough. Otherwise, a null-safe key gives each side its
    own shuffle, even directly after a grouping by that key. That is the plan shape adaptive query
    execution needs in order to split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str] = ("regulation_id", *HIGH_CARDINALITY_COLUMNS),
    how: str = "left",
) -> DataFrame:
    """Join a large fact table to a lookup of any size. Duplicate lookup keys fan out fact rows.

    A small enough lookup is broadcast to avoid shuffling the facts. Otherwise both sides are
    shuffled by ``join_salted``.
    """
    if fits_broadcast(lookup):
        return join_null_safe(facts, broadcast(lookup), [key], how)
    return join_salted(facts, lookup, key, spread_by, how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Shuffle-join facts to a lookup, salting hot keys.

    Fact rows with hot keys are spread across all tasks by hashing whichever ``spread_by`` columns
    are present. Only the lookup rows for those keys are replicated to every task.
    """
    hashes_sql = ", ".join(
        f"{key_hash}L" for key_hash in find_hot_key_hashes(facts, key)
    )
    if not hashes_sql:
        return join_null_safe(facts, force_shuffle_join(lookup), [key], how)
    salt_count = expr(
        f"if(xxhash64(`{key}`) IN ({hashes_sql}), {4 * shuffle_partitions(facts)}, 1)"
    )
    salt_columns = [name for name in spread_by if name in facts.columns]
    salted = facts.withColumn("_salt", pmod(F.hash(key, *salt_columns), salt_count))
    replicated = lookup.withColumn(
        key, col(key).cast(dict(facts.dtypes)[key])
    ).withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return join_null_safe(
        salted, force_shuffle_join(replicated), [key, "_salt"], how
    ).drop("_salt")


def join_wide_facts(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join facts that are expensive to shuffle to a lookup that is too large to broadcast.

    The most frequent keys use a broadcast join, so their fact rows are not shuffled. The rest use
    a shuffle hash join, so no fact rows are sorted or spilled. Each of the two branches scans the
    facts separately.
    """
    top_keys, _ = _find_frequent_key_hashes(facts, key)
    hashes_sql = ", ".join(f"{key_hash}L" for key_hash, _ in top_keys)
    key_hash_sql = f"xxhash64(CAST(`{key}` AS {dict(facts.dtypes)[key]}))"
    is_frequent = (
        expr(f"{key_hash_sql} IN ({hashes_sql})") if hashes_sql else lit(False)
    )
    broadcast_lookup = broadcast(lookup.filter(is_frequent))
    shuffle_lookup = lookup.filter(~is_frequent)
    broadcast_joined = join_null_safe(
        facts.filter(is_frequent), broadcast_lookup, [key], "left"
    )
    return broadcast_joined.union(
        _shuffle_hash_join(facts.filter(~is_frequent), shuffle_lookup, key)
    )


def join_as_of(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    as_of_dates: Mapping[str, Column],
) -> DataFrame:
    """Add one column per entry in ``as_of_dates`` with the state of each row's key on that date.

    ``states`` has one row per key and ``day`` on which a new, non-null ``state`` begins. Only
    the distinct requested dates are unioned with the states, so each window partition is bounded
    by the number of dates, regardless of how many rows the key has.
    """
    key_dates = df.select(
        *keys, explode(array(*as_of_dates.values())).alias("day")
    ).distinct()
    running_window = Window.partitionBy(*keys).orderBy("day")
    filled = (
        key_dates.unionByName(states, allowMissingColumns=True)
        .withColumn("answer", last("state", ignorenulls=True).over(running_window))
        .filter(col("state").isNull() & col("answer").isNotNull())
    )
    for name, as_of_date in as_of_dates.items():
        lookup = filled.select(
            *keys, col("day").alias("_day"), col("answer").alias(name)
        )
        df = join_null_safe(
            df.withColumn("_day", as_of_date), lookup, [*keys, "_day"], "left"
        )
    return df.drop("_day")


def find_hot_key_hashes(facts: DataFrame, key: str) -> list[int]:
    """Return the hashes of keys with more than half an average shuffle partition's rows.

    Scans the key column once. Each core keeps a fixed-size frequent-items sketch, so no keys are
    shuffled. The sketch only affects the plan: a hot key that it misses is joined like any other.
    """
    top_keys, total_rows = _find_frequent_key_hashes(facts, key)
    partition_count = shuffle_partitions(facts)
    skew_threshold = max(total_rows / (2 * partition_count), partition_count)
    return [key_hash for key_hash, count in top_keys if count > skew_threshold]


def _shuffle_hash_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join by shuffle hash. Hash tables cannot spill, so large lookups get more partitions."""
    partition_count = hash_join_partition_count(lookup)
    if partition_count <= shuffle_partitions(facts):
        return join_null_safe(facts, lookup.hint("shuffle_hash"), [key], "left")
    # Wrap the keys in arrays so that nulls match. Spark would reshuffle both sides for <=>.
    left_key = array(key)
    right_key = array("_right_key")
    cast_lookup = lookup.withColumn(
        "_right_key", col(key).cast(dict(facts.dtypes)[key])
    ).drop(key)
    build_side = cast_lookup.repartition(partition_count, right_key).hint(
        "shuffle_hash"
    )
    joined = facts.repartition(partition_count, left_key).join(
        build_side, left_key == right_key, "left"
    )
    return joined.drop("_right_key")


def _find_frequent_key_hashes(
    facts: DataFrame, key: str
) -> tuple[list[tuple[int, int]], int]:
    """Return (hash, estimated count) pairs for the most frequent keys, and the total row count."""
    cores = facts.sparkSession.sparkContext.defaultParallelism
    return (
        facts.select(xxhash64(key).alias("key_hash"))
        .coalesce(cores)
        .selectExpr(
            f"approx_top_k(key_hash, {SALTED_KEYS}, {8 * SALTED_KEYS})", "count(*)"
        )
        .first()
    )
