"""Approximate nearest neighbour search by Euclidean distance, over learned partitions.

The router (see ``router``) is fitted on a bounded sample and then assigns every row to a partition.
A query probes its most probable partitions, and their rows are reranked by exact distance. Rows and
queries are cogrouped in blocks of bounded size, so a skewed partition is split across tasks.

A row is excluded if its id is null, or if its vector is null, is all zeros, contains a null or
non-finite component, or does not have the most common length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from tidebook.llm.columns import named, uniform
from tidebook.llm.router import Router
from tidebook.llm.rows import bounded_sample
from tidebook.sources.scratch import materialize

# Caps both the vector components per block and the distances a task holds in memory at once.
_ELEMENTS_PER_BLOCK = 1 << 21

_RESULT_SCHEMA = "query_id long, neighbour_id long, distance double, partition int"


@dataclass(frozen=True)
class VectorIndex:
    """Materialised ``rows`` (``id``, ``vector``, ``partition``), router and partition sizes."""

    rows: DataFrame
    dimensions: int
    router: Router
    sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    sample_rows: int = 8192,
    max_partitions: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all valid rows, using a router fitted on at most ``sample_rows`` of them.

    The partition count is roughly the square root of the row count, capped at ``max_partitions``
    and at one eighth of the sample size. Duplicate rows are retained in the index.
    """
    rows = _filter_valid_vectors(vectors, id_column, vector_column)
    length_counts = rows.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_rows = length_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    rows = rows.filter(F.size("vector") == dimensions)
    sample_key = uniform(lit(seed), "id", "vector")
    sample_df = bounded_sample(
        rows, sample_rows, sample_key, sample_rows / max(num_rows, 1)
    )
    sample = np.unique(_to_matrix(sample_df.toArrow()["vector"], dimensions), axis=0)
    num_partitions = max(1, min(max_partitions, isqrt(num_rows), len(sample) // 8))
    sample = sample if len(sample) else np.zeros((1, dimensions))
    router = Router(sample, num_partitions.bit_length() - 1, seed)

    @arrow_udf("int")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_to_matrix(batch, dimensions)).argmax(axis=1), pa.int32()
        )

    indexed = materialize(
        rows.withColumn("partition", assign_partition("vector")), "vector-index"
    )
    return VectorIndex(
        indexed, dimensions, router, _compute_partition_sizes(indexed, router)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int,
    probes: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``neighbour_id`` and ``distance`` for each neighbour found.

    Each query searches ``probes`` partitions, or more if those contain too few rows. The query's
    own id is excluded, and ties go to the smaller id. Queries are deduplicated by id, keeping the
    lexicographically smallest vector. An empty index returns no rows.
    """
    unique_queries = _deduplicate_queries(index, queries, id_column, vector_column)
    return _search(index, unique_queries, neighbours, probes).drop("partition")


def tune_probes(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int,
    recall: float = 0.95,
    sample_queries: int = 200,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> int:
    """Return the fewest probes that reach ``recall`` against brute force on a query sample."""
    unique_queries = _deduplicate_queries(index, queries, id_column, vector_column)
    sample_key = uniform(lit(seed), "id")
    fraction = sample_queries / max(unique_queries.count(), 1)
    sample = materialize(
        bounded_sample(unique_queries, sample_queries, sample_key, fraction),
        "tuning-queries",
    )
    ground_truth = _search(index, sample, neighbours, index.router.partitions).toArrow()
    if not len(ground_truth):
        return 1
    sample = sample.toArrow()
    probe_ranks = index.router.ranking(
        _to_matrix(sample["vector"], index.dimensions)
    ).argsort(axis=1)
    query_indices = pc.index_in(ground_truth["query_id"], sample["id"]).to_numpy()
    required_probes = (
        np.sort(probe_ranks[query_indices, ground_truth["partition"].to_numpy()]) + 1
    )
    return int(required_probes[ceil(recall * len(required_probes)) - 1])


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int,
    probes: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the fraction of true nearest neighbours that ``search`` finds, or 1 if none exist.

    Every query is compared with every row, so pass a small query set held out from probe tuning.
    """
    unique_queries = _deduplicate_queries(index, queries, id_column, vector_column)
    ground_truth, retrieved = (
        _search(index, unique_queries, neighbours, num_probes).select(
            "query_id", "neighbour_id"
        )
        for num_probes in (index.router.partitions, probes)
    )
    ground_truth = materialize(ground_truth, "true-neighbours")
    num_relevant = ground_truth.count()
    return (
        ground_truth.intersectAll(retrieved).count() / num_relevant
        if num_relevant
        else 1.0
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda v: v != 0)
    )


def _deduplicate_queries(
    index: VectorIndex, queries: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column).filter(
        F.size("vector") == index.dimensions
    )
    return valid_queries.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )


def _compute_partition_sizes(rows: DataFrame, router: Router) -> np.ndarray:
    sizes = np.zeros(router.partitions, np.int64)
    for partition, size in rows.groupBy("partition").count().collect():
        sizes[partition] = size
    return sizes


def _search(
    index: VectorIndex, queries: DataFrame, neighbours: int, probes: int
) -> DataFrame:
    routed = _route_queries(index, queries, neighbours, probes)
    dimensions = index.dimensions
    max_block_rows = max(1, _ELEMENTS_PER_BLOCK // dimensions)
    row_blocks = _block_count(
        index.sizes, min(max_block_rows, 2 * int(index.sizes.mean()) + 1)
    )
    query_blocks = _block_count(
        _compute_partition_sizes(routed, index.router), max_block_rows
    )

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(F.hash("id", "vector"), num_blocks)

    def explode_blocks(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), num_blocks - 1))

    def rerank(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        return _rerank(query_table, index_table, dimensions, neighbours)

    group_keys = ("partition", "row_block", "query_block")
    query_df = routed.select(
        "*",
        explode_blocks(row_blocks).alias("row_block"),
        hash_to_block(query_blocks).alias("query_block"),
    )
    index_df = index.rows.select(
        "*",
        hash_to_block(row_blocks).alias("row_block"),
        explode_blocks(query_blocks).alias("query_block"),
    )
    candidates = (
        query_df.groupBy(*group_keys)
        .cogroup(index_df.groupBy(*group_keys))
        .applyInArrow(rerank, _RESULT_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    rank = row_number().over(rank_window).alias("rank")
    ranked = candidates.select(
        "query_id", rank, "neighbour_id", "distance", "partition"
    )
    return ranked.filter(col("rank") <= neighbours)


def _route_queries(
    index: VectorIndex, queries: DataFrame, neighbours: int, probes: int
) -> DataFrame:
    """Return one row per query and probed ``partition``."""
    router = index.router
    sizes = index.sizes
    dimensions = index.dimensions

    @arrow_udf("array<int>")
    def route(batch: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(batch, dimensions))
        rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        is_probed = (np.arange(router.partitions) < probes) | (
            rows_before <= neighbours
        )
        offsets = np.append(0, np.cumsum(is_probed.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ranking[is_probed].astype(np.int32))

    routed = materialize(queries.withColumn("route", route("vector")), "query-routes")
    return routed.select("id", "vector", explode("route").alias("partition"))


def _block_count(sizes: np.ndarray, block_rows: int) -> Column:
    counts = np.maximum(-(-sizes // block_rows), 1)
    return expr(f"array({', '.join(map(str, counts))})[partition]")


def _rerank(
    query_table: pa.Table, index_table: pa.Table, dimensions: int, neighbours: int
) -> pa.Table:
    """Return the nearest indexed rows for each query, ranked by exact distance."""
    index_table = index_table.sort_by("id")
    queries, rows = (
        _to_matrix(table["vector"], dimensions) for table in (query_table, index_table)
    )
    query_ids = query_table["id"].to_numpy()
    row_ids = index_table["id"].to_numpy()
    nearest = np.full((len(queries), neighbours), -1)
    distances = np.empty(nearest.shape)
    for i, candidates in enumerate(
        _iter_candidates(queries, query_ids, rows, row_ids, neighbours)
    ):
        exact_distances = np.sqrt(np.square(rows[candidates] - queries[i]).sum(axis=1))
        top_k = np.argsort(exact_distances, kind="stable")[:neighbours]
        nearest[i, : len(top_k)], distances[i, : len(top_k)] = (
            candidates[top_k],
            exact_distances[top_k],
        )
    is_found = nearest >= 0
    return pa.table(
        {
            "query_id": np.repeat(query_ids, is_found.sum(axis=1)),
            "neighbour_id": row_ids[nearest[is_found]],
            "distance": distances[is_found],
            "partition": index_table["partition"].take(nearest[is_found]),
        }
    )


def _iter_candidates(
    queries: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    row_ids: np.ndarray,
    neighbours: int,
) -> Iterator[np.ndarray]:
    """Yield each query's candidate row indices, allowing for matrix product rounding error."""
    if not len(rows):
        return
    tolerance = 4 * (rows.shape[1] + 4) * np.finfo(np.float64).eps
    sq_norms = np.square(rows).sum(axis=1)
    kth = min(neighbours, len(rows)) - 1
    batch_size = max(1, _ELEMENTS_PER_BLOCK // len(rows))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        is_not_self = query_ids[batch, None] != row_ids
        magnitudes = np.square(queries[batch]).sum(axis=1, keepdims=True) + sq_norms
        sq_distances = np.where(
            is_not_self, magnitudes - 2 * queries[batch] @ rows.T, np.inf
        )
        cutoff = np.partition(sq_distances + tolerance * magnitudes, kth, axis=1)[
            :, [kth]
        ]
        yield from map(
            np.flatnonzero,
            is_not_self & ~(sq_distances - tolerance * magnitudes > cutoff),
        )
