"""Uniformly shuffle rows into exact-size shards using a hypergeometric communication matrix.

Implements Gustedt (2003): sample how many rows each partition sends to each destination, permute
each partition, split it into blocks of those sizes, exchange them, and permute the received rows.
A shard may be far too large for one task, so the destinations are *slices*: contiguous ranges of a
shard's slots. Executors sample the matrix in SQL, and no task holds more than a few of its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidebook.llm.columns import bind, uniform
from tidebook.llm.rows import add_row_identity, unpack_rows
from tidebook.operators.sizing import shuffle_partitions

# Number of times a task bisects its part of the matrix before the results are repartitioned.
_BISECTIONS_PER_TASK = 4


def shard_rows(
    df: DataFrame,
    num_shards: int,
    key_columns: Sequence[str] = (),
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one. Initial partitioning depends on row content, not file layout,
    so the same rows, ``seed`` and ``partitions`` (default: the session setting) give the same result
    on any cluster and after executor loss. If ``key_columns`` form a unique key, only they are read
    to compute partition sizes. Nulls are treated as regular values. Duplicate keys and rows are
    shuffled like any others, across all tasks if there are many. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    partitions = partitions or shuffle_partitions(df)
    slices_per_shard = -(-partitions // num_shards)
    slices = num_shards * slices_per_shard

    row_hash = xxhash64(lit(seed), "identity")
    packed_df = add_row_identity(df, key_columns).withColumns(
        {"draw": row_hash, "partition": pmod(F.hash(row_hash), lit(partitions))}
    )
    matrix_df = communication_matrix(
        packed_df.groupBy("partition").count(), partitions, slices, seed
    )

    duplicate_rank = row_number().over(
        Window.partitionBy("partition", "draw").orderBy("tie_break")
    )
    partitioned_df = packed_df.repartitionById(partitions, "partition").withColumn(
        "repeat", duplicate_rank
    )
    outgoing_df = _permute(partitioned_df, "partition", seed, "draw", "repeat").join(
        matrix_df.repartitionById(partitions, "partition").hint("shuffle_hash"),
        "partition",
    )
    assigned_df = _assign_slices(outgoing_df, slices).selectExpr(
        "row",
        "slice",
        f"int(slice DIV {slices_per_shard}) AS shard",
        f"slice * total DIV {slices} - shard * total DIV {num_shards} AS first_slot",
        f"bigint(place) * {partitions} + partition AS origin",
    )
    shuffled_df = _permute(
        assigned_df.repartitionById(slices, "slice"), "slice", seed, "origin"
    )
    return unpack_rows(
        shuffled_df.withColumn("slot", col("first_slot") + col("place")),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shard_rows`` to one new directory per shard, with files in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(path)
    )


def communication_matrix(
    sizes: DataFrame, partitions: int, slices: int, seed: int
) -> DataFrame:
    """Sample how many of its ``count`` rows each ``partition`` sends to each equal-size slice.

    Slice j receives positions from ``bounds[j]`` up to, but excluding, ``bounds[j + 1]``; ``total``
    is the overall row count. The set of partitions is bisected recursively, each time sampling the
    first half's share of the capacity that both halves have in every slice.
    """
    groups_df = sizes.agg(
        sort_array(collect_list(struct("partition", "count"))).alias("senders"),
        zeroifnull(F.sum("count")).alias("total"),
    ).selectExpr(
        "*", f"transform(sequence(0, {slices}), j -> j * total DIV {slices}) AS bounds"
    )

    senders = col("senders")
    bounds = col("bounds")
    midpoint = shiftright(size(senders), 1)
    first_half = F.slice(senders, 1, midpoint)
    first_half_bounds = _sample_multivariate_hypergeometric(
        bounds,
        aggregate(
            first_half["count"], lit(0).cast("long"), lambda acc, count: acc + count
        ),
        xxhash64(lit(seed), get(senders, 0), size(senders)),
    )
    halves = array(
        struct(first_half.alias("senders"), col("share").alias("bounds")),
        struct(
            F.slice(senders, midpoint + 1, size(senders)).alias("senders"),
            zip_with(bounds, "share", lambda combined, first: combined - first).alias(
                "bounds"
            ),
        ),
    )
    for level in range((partitions - 1).bit_length()):
        if level and level % _BISECTIONS_PER_TASK == 0:
            groups_df = groups_df.repartition(2**level)
        bisected_df = groups_df.withColumn("share", first_half_bounds).select(
            "total", inline(halves)
        )
        groups_df = bisected_df.filter(size(senders) > 0)
    return groups_df.select(
        get(senders, 0)["partition"].alias("partition"), "bounds", "total"
    )


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, salt: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement from ``total`` items.

    Uses weighted reservoir sampling over the outcomes in ascending order, which needs only the
    ratio of successive probabilities. Outcomes more than ``max_deviation`` from the mean are
    skipped: their combined probability is under 1e-19, which is below double precision.
    """
    mean = draws * (successes / greatest(total, lit(1)))
    max_deviation = 10 * sqrt(mean) + 30
    lower_bound = greatest(
        lit(0), draws + successes - total, floor(mean - max_deviation)
    )
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        ratio = ((successes - outcome + 1) / outcome) * (
            (draws - outcome + 1) / (total - successes - draws + outcome)
        )
        accept_prob = 1 / (1 + 1 / (state["share"] * ratio + 1e-300))
        choice = when(uniform(salt, outcome) < accept_prob, outcome).otherwise(
            state["choice"]
        )
        return struct(accept_prob.alias("share"), choice.alias("choice"))

    initial_state = struct(lit(1.0).alias("share"), lower_bound.alias("choice"))
    final_state = aggregate(
        sequence(lower_bound + 1, upper_bound), initial_state, update_reservoir
    )
    return when(lower_bound < upper_bound, final_state["choice"]).otherwise(lower_bound)


def _sample_multivariate_hypergeometric(
    bounds: Column, draws: Column, salt: Column
) -> Column:
    """Draw a multivariate hypergeometric sample. ``bounds`` and the result are prefix sums from 0."""

    def sample_all_categories(sample_size: Column) -> Column:
        def sample_category(acc: Column, j: Column) -> Column:
            count = sample_hypergeometric(
                bounds[j + 1] - bounds[j],
                element_at(bounds, -1) - bounds[j],
                sample_size - acc[j],
                xxhash64(salt, j),
            )
            return concat(acc, array(acc[j] + count))

        initial_sums = array(lit(0)).cast("array<bigint>")
        return aggregate(
            sequence(lit(0), size(bounds) - 2), initial_sums, sample_category
        )

    return bind(draws, sample_all_categories)


def _permute(
    df: DataFrame, partition_column: str, seed: int, *identity: str
) -> DataFrame:
    """Add ``place``, each row's random zero-based position within its partition."""
    window = Window.partitionBy(partition_column).orderBy(
        xxhash64(lit(seed), *identity), *identity
    )
    return df.withColumn("place", row_number().over(window) - 1)


def _assign_slices(df: DataFrame, slices: int) -> DataFrame:
    """Add the ``slice`` whose bounds contain ``place``, using a binary search in generated code."""
    df = df.withColumn("slice", lit(0))
    for bit in reversed(range((slices - 1).bit_length())):
        candidate = col("slice") + (1 << bit)
        should_advance = get("bounds", candidate) <= col("place")
        df = df.withColumn(
            "slice", when(should_advance, candidate).otherwise(col("slice"))
        )
    return df
