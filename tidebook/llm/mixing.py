"""Mix sources to target weights using systematic sampling, entirely in Spark SQL.

Each source's documents get consecutive intervals, starting at a random offset, with lengths equal
to their expected copy counts. A document is emitted once per integer in its interval. Documents are
sorted by size, so a source's sampled word count differs from its target by less than its longest
document. The cumulative sum is computed over cells (hash buckets of documents with the same source
and size), so no single task has to process a whole source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tidebook.llm.columns import word_count
from tidebook.llm.rows import add_row_identity, unpack_rows
from tidebook.operators.joins import join_lookup, join_null_safe
from tidebook.operators.sizing import force_shuffle_join
from tidebook.sources.scratch import materialize

# Expected copy counts are fixed-point multiples of 2^-24, so sums are exact and order-independent.
_FRACTION_BITS = 24

_NUM_SLICES = 4096


def explicit_weights(weights: Mapping[str | None, float]) -> Column:
    """Return a column mapping each source to its weight, defaulting to zero."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Assign weights by cycling through ``pattern``, with sources sorted by name, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit(list(pattern)), source_index % len(pattern))


@dataclass(frozen=True)
class Mixture:
    """Settings for allocating ``volume`` times the corpus word count across sources by ``weight``.

    The weight is an expression over ``source`` and ``source_size``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources.
    """

    weight: Column
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def plan_mix(
    documents: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add the ``size`` (word count), ``source_size``, ``target`` and ``copies`` columns.

    A null source is treated as a regular source. Null text has size 0, and sources with no words
    or zero weight get no copies. Duplicate rows and rows with null ids are sampled like any other,
    and are spread across tasks when numerous. The result depends only on the rows and the mixture.
    """
    sampled = _sample_copy_counts(
        documents, mixture, id_column, text_column, source_column
    )
    return unpack_rows(sampled, "size", "source_size", "target", "copies")


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count from ``plan_mix``."""
    sampled = _sample_copy_counts(
        documents, mixture, id_column, text_column, source_column
    )
    return unpack_rows(
        sampled.selectExpr("row", "explode(array_repeat(true, int(copies)))")
    )


def _sample_copy_counts(
    documents: DataFrame,
    mixture: Mixture,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    row_hash = xxhash64(lit(mixture.seed), "identity")
    packed = add_row_identity(documents, [id_column]).withColumn("draw", row_hash)
    cell_columns = (
        col("row")[source_column].alias("source"),
        word_count(col("row")[text_column]).alias("size"),
        pmod("draw", lit(_NUM_SLICES)).alias("slice"),
    )
    cells = materialize(packed.groupBy(*cell_columns).count(), "mix-cells")
    sources = cells.groupBy("source").agg(
        expr("sum(size * count)").alias("source_size")
    )
    targets = materialize(_compute_source_targets(sources, mixture), "mix-targets")

    cell_offsets = _compute_cell_offsets(cells, targets, mixture.seed)
    # Match the join key types so the window can reuse the join's partitioning.
    join_key = struct(*cell_columns).cast(cell_offsets.schema["cell"].dataType)
    joined = packed.withColumn("cell", join_key).join(
        force_shuffle_join(cell_offsets), "cell"
    )
    cell_window = Window.partitionBy("cell").orderBy("draw", "tie_break")
    start = col("start") + _exclusive_cumsum("expected", cell_window)
    copies = shiftright(start % (1 << _FRACTION_BITS) + col("expected"), _FRACTION_BITS)
    return joined.withColumns({"size": col("cell.size"), "copies": copies})


def _compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's ``target`` word count and ``expected`` copies per document.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming that all
    preceding sources are saturated gives a candidate level (words per unit weight), and the true
    level is the maximum candidate. These are the only unpartitioned windows, and they process just
    one row per source.
    """
    weighted = sources.select(
        "*",
        greatest(mixture.weight, lit(0.0)).alias("weight"),
        (col("source_size") * float(mixture.max_epochs)).alias("room"),
    )
    weight = col("weight")
    capacity = col("room")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    level = try_divide(
        mixture.volume * F.sum("source_size").over(global_window)
        - _exclusive_cumsum("room", saturation_window),
        F.sum(weight).over(global_window)
        - _exclusive_cumsum("weight", saturation_window),
    )
    target = least(capacity, weight * zeroifnull(F.max("level").over(global_window)))
    epochs = zeroifnull(try_divide("target", "source_size"))
    return (
        weighted.withColumn("level", when(weight > 0, level))
        .select("source", "source_size", target.alias("target"))
        .withColumn("expected", F.round(epochs * (1 << _FRACTION_BITS)).cast("long"))
    )


def _compute_cell_offsets(cells: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the start offset of each cell.

    This is the source's random offset plus the expected copies of all longer documents and of
    earlier slices of the same size.
    """
    cells = join_lookup(
        cells, targets, "source", ["size", "slice"], "inner"
    ).withColumn("length", col("count") * col("expected"))
    source_offset = pmod(xxhash64(lit(seed), "source"), lit(1 << _FRACTION_BITS))
    size_offset = _exclusive_cumsum(
        "length", Window.partitionBy("source").orderBy(desc("size"))
    )
    size_starts = (
        cells.groupBy("source", "size")
        .agg(F.sum("length").alias("length"))
        .select("source", "size", (source_offset + size_offset).alias("start"))
    )
    slice_offset = _exclusive_cumsum(
        "length", Window.partitionBy("source", "size").orderBy("slice")
    )
    return join_null_safe(
        cells.withColumn("earlier", slice_offset), size_starts, ["source", "size"]
    ).select(
        struct("source", "size", "slice").alias("cell"),
        (col("start") + col("earlier")).alias("start"),
        "source_size",
        "target",
        "expected",
    )


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
