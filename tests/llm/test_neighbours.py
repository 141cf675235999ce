"""Tests for nearest neighbour search on learned partitions, using brute force as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.rows import collect_tuples
from tidebook.llm.neighbours import build_index, measure_recall, search, tune_probes
from tidebook.llm.router import partition_graph, build_knn_graph


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def generate_clustered_vectors(num_vectors):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 2, (30, 12))
    return (
        rng.choice(centroids, num_vectors) + rng.normal(size=(num_vectors, 12))
    ).astype("f4")


def brute_force_knn(rows, query_id, query_vector, k):
    candidates = [
        (np.linalg.norm(np.subtract(v, query_vector, dtype="f8")), i) for i, v in rows
    ]
    return sorted(pair for pair in candidates if pair[1] != query_id)[:k]


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(generate_clustered_vectors(2000), 10)
    partition_ids = partition_graph(graph, 4, np.random.default_rng(0))
    assert np.bincount(partition_ids, minlength=16) == pytest.approx(125, rel=0.1)
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8


def test_tuned_search_meets_recall_on_held_out_queries_with_few_probes(spark):
    vectors = generate_clustered_vectors(3000)
    rows = list(enumerate(vectors))
    embeddings_df = create_embeddings_df(spark, rows)
    index = build_index(embeddings_df, sample_rows=1500)
    probes = tune_probes(index, embeddings_df.filter("vec_id % 10 = 1"), 10)
    assert index.sizes.sum() == 3000 and probes <= len(index.sizes) / 4

    neighbours = search(
        index, embeddings_df.filter("vec_id % 50 = 0"), 10, probes
    ).collect()
    ground_truth = {
        (i, neighbour_id)
        for i, v in rows[::50]
        for _, neighbour_id in brute_force_knn(rows, i, v, 10)
    }
    assert len(neighbours) == 600
    assert (
        len(ground_truth & {(row.query_id, row.neighbour_id) for row in neighbours})
        >= 0.9 * 600
    )
    for row in neighbours:
        difference = vectors[row.query_id].astype("f8") - vectors[row.neighbour_id]
        assert row.distance == pytest.approx(np.linalg.norm(difference), rel=1e-14)


def test_recall_is_measured_against_brute_force(spark):
    rows = list(enumerate(generate_clustered_vectors(600)))
    index = build_index(create_embeddings_df(spark, rows))
    query_df = create_embeddings_df(spark, rows[::30])
    ground_truth = {
        (i, neighbour_id)
        for i, v in rows[::30]
        for _, neighbour_id in brute_force_knn(rows, i, v, 25)
    }
    neighbours = collect_tuples(
        search(index, query_df, 25, probes=1), "query_id", "neighbour_id"
    )
    assert (
        measure_recall(index, query_df, 25, probes=1)
        == len(ground_truth.intersection(neighbours)) / 500
        < 1
    )


def test_breaks_ties_by_id_for_duplicate_vectors_far_from_origin(spark):
    vectors = generate_clustered_vectors(600) + 1e6
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors))
    index = build_index(create_embeddings_df(spark, rows))
    neighbours_df = search(
        index, create_embeddings_df(spark, rows[:4]), 5, len(index.sizes)
    )
    assert collect_tuples(neighbours_df, "query_id", "rank", "neighbour_id") == [
        (i, rank, neighbour_id)
        for i, vector in rows[:4]
        for rank, (_, neighbour_id) in enumerate(brute_force_knn(rows, i, vector, 5), 1)
    ]
    assert (
        search(index, create_embeddings_df(spark, rows[1:2]), 300, probes=1).count()
        == 300
    )


def test_ignores_invalid_rows_and_keeps_duplicate_neighbours(spark):
    valid_rows = [(1, [1, 0]), (2, [1, 3]), (2, [1, 3]), (3, [5, 0])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, np.nan],
        [-np.inf, 1],
        [1, 0, 0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, rows), "vector", "partition", "rank"
    )
    assert collect_tuples(
        search(build_index(embeddings_df), embeddings_df, 10, probes=1)
    ) == [
        (1, 1, 2, 3.0),
        (1, 2, 2, 3.0),
        (1, 3, 3, 4.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 5.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, 5.0),
        (3, 3, 2, 5.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(create_embeddings_df(spark, []))
    query_df = create_embeddings_df(spark, [(1, [1])])
    assert search(index, query_df, 10, tune_probes(index, query_df, 10)).isEmpty()
    assert measure_recall(index, query_df, 10, probes=1) == 1
