"""Tests for exact shard sizes, contiguous slots and the communication matrix distribution."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_counts,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.rows import create_df, collect_tuples
from tidebook.llm.sharding import (
    communication_matrix,
    sample_hypergeometric,
    shard_rows,
    write_shards,
)


def assert_exact_shards(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] - len(rows) // num_shards for shard in range(num_shards)} <= {
        0,
        1,
    }
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def draw_samples(spark, num_samples, *params):
    sample_col = sample_hypergeometric(
        *(lit(param).cast("long") for param in params), col("id")
    )
    return spark.range(num_samples).select(sample_col).toArrow()[0].to_numpy()


def test_samples_follow_hypergeometric_distribution(spark):
    frequencies = (
        np.bincount(draw_samples(spark, 20_000, 12, 20, 11), minlength=12) / 20_000
    )
    expected_pmf = [comb(12, k) * comb(8, 11 - k) / comb(20, 11) for k in range(12)]
    assert frequencies == pytest.approx(expected_pmf, abs=0.01)


def test_samples_from_large_population_have_expected_moments(spark):
    samples = draw_samples(spark, 600, 10**10, 4 * 10**10, 4800)
    assert samples.mean() == pytest.approx(
        1200, abs=4
    ) and samples.std() == pytest.approx(30, rel=0.1)


def test_communication_matrix_has_exact_marginals_and_expected_chi_square(spark):
    counts = [
        (partition, 200 + 30 * partition) for partition in range(21) if partition != 5
    ]
    matrix_df = communication_matrix(
        create_df(spark, counts, "partition int, count bigint"), 21, 25, 0
    )
    cells = np.diff(
        [bounds for _, bounds in collect_tuples(matrix_df, "partition", "bounds")]
    )
    assert cells.sum(axis=1).tolist() == [count for _, count in counts]
    assert np.ptp(cells.sum(axis=0)) <= 1 and cells.min() >= 0
    expected = np.outer(cells.sum(axis=1), cells.sum(axis=0)) / cells.sum()
    assert ((cells - expected) ** 2 / expected).sum() == pytest.approx(19 * 24, rel=0.2)


def test_shuffle_is_independent_of_input_order_and_partitioning(spark):
    single_partition_df, multi_partition_df = (
        shard_rows(spark.range(3001, numPartitions=n), 3, ["id"]) for n in (1, 5)
    )
    rows = single_partition_df.collect()
    assert_exact_shards(rows, 3)
    assert sorted(rows) == sorted(multi_partition_df.collect())
    assert np.abs(np.corrcoef(np.array(rows).T)[0, 1:]).max() < 0.06
    assert sorted(rows) != sorted(
        shard_rows(spark.range(3001), 3, ["id"], seed=1).collect()
    )


def test_duplicate_rows_are_sharded_independently(spark):
    rows = shard_rows(spark.range(4000).selectExpr("id DIV 2 AS id"), 4).collect()
    num_colocated_pairs = 4000 - len({(row.id, row.shard) for row in rows})
    assert num_colocated_pairs == pytest.approx(2000 / 4, rel=0.15)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_with_more_shards_than_rows(spark, rows):
    sharded = shard_rows(
        with_conflicting_columns(create_documents_df(spark, rows), "SHARD", "slice"), 13
    ).collect()
    assert_exact_shards(sharded, 13)
    assert row_counts(sharded, "doc_id", "text", "lang", "source") == Counter(rows)
    for row in sharded:
        assert_extra_columns_preserved(row)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shard_rows(spark.range(100), 2, ["id"], partitions=4), tmp_path / "out"
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) == 2 and slots == list(range(50))
