"""Exact nearest-name search within an edit distance of two, without a cross join.

Each name is split into blocks. Two edits affect at most two blocks, so a name and a matching text
agree on all the others. The blocks that remain after dropping each pair therefore form a bucket
key, and a text only needs to be compared with the names in its buckets.

Names that follow a template ("OFF POINT ...") skew the bucket that drops exactly the part where
they differ. Only the dropped blocks matter within a bucket, so an oversized bucket is split by
applying the same method to those blocks, which are a third as long. This repeats until no bucket
is oversized. No candidate is ever discarded.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from tidebook.functions.logic import all_not_null
from tidebook.operators.compose import union_by_name
from tidebook.operators.joins import join_null_safe
from tidebook.operators.sizing import broadcast_if_small, repartition_for_fanout
from tidebook.sources.scratch import materialize

MAX_EDITS = 2

_BLOCKS = 6
_BLOCK_PAIRS = list(combinations(range(_BLOCKS), 2))
_LENGTH_DELTAS = list(product((-1, 0, 1), repeat=2))


def find_nearest_names(
    texts: DataFrame, names: DataFrame, max_bucket_size: int = 64
) -> DataFrame:
    """Return the nearest ``name`` and its ``distance`` for each ``text`` within two edits of one.

    Both inputs must contain distinct, non-null values. Ties go to the name that sorts first.
    Buckets with more than ``max_bucket_size`` names are split, which only affects performance.
    """
    is_exact_match = col("text") == col("name")
    candidate_pairs = [texts.join(names, is_exact_match)]
    texts = _assign_initial_bucket(
        texts.join(names, is_exact_match, "left_anti"), "text"
    )
    names = _assign_initial_bucket(names, "name")
    while True:
        names = materialize(_split_buckets(names, "name", [(0, 0)]), "name-buckets")
        is_oversized = (count("*") > max_bucket_size) & (
            F.max(length("rest")) > MAX_EDITS
        )
        buckets = broadcast_if_small(
            names.groupBy("bucket").agg(is_oversized.alias("crowded"))
        )
        matches = join_null_safe(
            _split_buckets(texts, "text", _LENGTH_DELTAS), buckets, ["bucket"]
        )
        texts = materialize(matches.distinct(), "text-buckets")
        leaf_bucket_texts = texts.filter(~col("crowded")).select("text", "bucket")
        candidate_pairs.append(
            leaf_bucket_texts.join(names, "bucket").select("text", "name")
        )
        texts = texts.filter("crowded")
        if texts.isEmpty():
            return _select_best_match(union_by_name(candidate_pairs))
        names = join_null_safe(
            names, texts.select("bucket").distinct(), ["bucket"], "left_semi"
        )


def _assign_initial_bucket(df: DataFrame, column: str) -> DataFrame:
    return df.select(
        column, lit(0).cast("bigint").alias("bucket"), col(column).alias("rest")
    )


def _split_buckets(
    df: DataFrame, column: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Explode rows into one sub-bucket per pair of dropped blocks, storing the pair in ``rest``.

    Block boundaries are based on the name's length. For a text, the effect of the edits on each
    dropped block's length is unknown, so every possible delta is tried.
    """
    splits_sql = ", ".join(
        f"struct{pair + deltas}"
        for pair, deltas in product(_BLOCK_PAIRS, length_deltas)
    )
    split_columns = ("one", "two", "one_grew", "two_grew")
    first_block, second_block, first_delta, second_delta = map(col, split_columns)
    name_length = col("name_length")

    def get_block_offset(block: Column) -> Column:
        return floor(block * name_length / _BLOCKS).cast("int")

    bounds = [
        lit(0),
        get_block_offset(first_block),
        get_block_offset(first_block + 1) + first_delta,
        get_block_offset(second_block) + first_delta,
        get_block_offset(second_block + 1) + first_delta + second_delta,
        length("rest"),
    ]
    parts = [
        substring("rest", start + 1, end - start)
        for start, end in zip(bounds, bounds[1:])
    ]
    return (
        repartition_for_fanout(df)
        .select(
            column,
            "bucket",
            "rest",
            inline(expr(f"array({splits_sql})")).alias(*split_columns),
        )
        .withColumn("name_length", length("rest") - first_delta - second_delta)
        .filter(
            (name_length >= 0) & (bounds[1] <= bounds[2]) & (bounds[3] <= bounds[4])
        )
        .select(
            column,
            xxhash64(
                "bucket", name_length, first_block, second_block, *parts[0::2]
            ).alias("bucket"),
            concat(*parts[1::2]).alias("rest"),
        )
    )


def _select_best_match(candidate_pairs: DataFrame) -> DataFrame:
    distance = col("distance")
    scored = candidate_pairs.withColumn(
        "distance", levenshtein("text", "name", MAX_EDITS)
    )
    best_match = F.min(when(distance >= 0, struct(distance, "name")))
    nearest = (
        scored.groupBy("text")
        .agg(best_match.alias("best"))
        .filter(all_not_null("best"))
    )
    return nearest.select("text", "best.name", "best.distance")
