"""Helpers that corpus operators use to pack, identify and sample input rows.

Operators pack each input row into a struct so that input columns cannot collide with their working
columns. In the output, an added column replaces any input column with the same name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    count,
    explode,
    lit,
    sequence,
    sha2,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from tidebook.llm.columns import named
from tidebook.operators.sizing import broadcast_if_small, shuffle_partitions
from tidebook.sources.scratch import materialize

# Limits skew: rows that share an identity are processed by the same task.
_MAX_ROWS_PER_IDENTITY = 256


def pack_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the working columns."""
    aliased_columns = (column.alias(name) for name, column in working_columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(packed: DataFrame, *added_columns: str) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, followed by ``added_columns``."""
    input_columns = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in input_columns), *added_columns
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that identifies a document without shuffling its text.

    The key includes a hash of the text because ids may be null or non-unique.
    """
    return struct(
        named(id_column).alias("id"), xxhash64(named(text_column)).alias("text_hash")
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all columns to get a tie-breaker that is deterministic across task retries.

    Spark's hash skips nulls, so a null indicator for each column is hashed too.
    """
    values = (
        (
            named(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else named(name)
        )
        for name, dtype in df.dtypes
    )
    return xxhash64(*values, *(named(name).isNull() for name in df.columns))


def add_row_identity(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Pack the rows and add a near-unique ``identity``, with a ``tie_break`` for rows sharing one.

    The identity is a hash of the key columns, so checking it for skew reads only those columns. If
    any key is skewed, the whole row is hashed instead, and heavily duplicated rows are also salted.
    The identity thus depends only on the data and distributes rows evenly despite duplicates.
    """
    row_hash = content_hash(df)
    key_hashes = [xxhash64(*map(named, key_columns))] if key_columns else []
    for identity in (*key_hashes, row_hash):
        packed = pack_rows(df, identity=identity, tie_break=row_hash)
        skewed_keys = (
            packed.groupBy("identity")
            .count()
            .filter(col("count") > _MAX_ROWS_PER_IDENTITY)
        )
        skewed_keys = materialize(skewed_keys, "crowded-rows")
        if skewed_keys.isEmpty():
            return packed
    skewed_keys = broadcast_if_small(skewed_keys)
    salted = _salt_duplicates(packed.join(skewed_keys, "identity", "left_semi"))
    return packed.join(skewed_keys, "identity", "left_anti").unionByName(salted)


def bounded_sample(
    df: DataFrame, limit: int, random_value: Column, probability: Column | float
) -> DataFrame:
    """Sample up to ``limit`` rows whose uniform ``random_value`` is below their ``probability``."""
    prioritised = pack_rows(df, place=random_value / probability)
    return unpack_rows(prioritised.filter("place < 1").orderBy("place").limit(limit))


def _salt_duplicates(packed: DataFrame) -> DataFrame:
    """Salt duplicate rows so that each copy has its own identity.

    Duplicates are collapsed to a count before the shuffle. The n copies of a row are then
    regenerated in about sqrt(n) chunks of sqrt(n) rows each.
    """
    row_counts = packed.groupBy(
        "tie_break", sha2(to_json("row"), 256).alias("digest")
    ).agg(count("*").alias("count"), any_value("row").alias("row"))
    step = ceil(sqrt("count"))
    first_index = explode(sequence(lit(1), step)).alias("first")
    # Keep ``row`` last: when Spark prunes a struct below an explode, it misplaces later columns.
    chunks = materialize(row_counts, "repeated-rows").select(first_index, "*")
    copies = chunks.repartition(
        shuffle_partitions(packed), "digest", "first"
    ).withColumn("copy", explode(sequence("first", "count", step)))
    return copies.select(
        "row", xxhash64("digest", "copy").alias("identity"), "tie_break"
    )
