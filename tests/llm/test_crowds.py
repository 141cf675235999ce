"""Data skew tests: tasks stay balanced when a third of rows share an id, lack one, or are equal."""

from collections import Counter
from statistics import median

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_counts,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_sharding import assert_exact_shards
from tests.rows import NO_BROADCAST
from tidebook.llm import sharding
from tidebook.llm.mixing import Mixture, plan_mix

COLUMNS = ("doc_id", "text", "lang", "source")

SKEWED_DATASETS = {
    "no id": [(None, f"text {n}", "aa", "web") for n in range(1000)],
    "one id": [(0, f"text {n}", "aa", "web") for n in range(1000)],
    "one row": [(0, "same text", "aa", "web")] * 1000,
}


@pytest.fixture(params=SKEWED_DATASETS)
def crowded(request):
    return SKEWED_DATASETS[request.param] + [
        (n, f"other {n}", "aa", "web") for n in range(1, 2001)
    ]


def assert_balanced_partitions(partition_sizes):
    counts = [row["count"] for row in partition_sizes.collect()]
    assert (
        len(counts) == 8 and sum(counts) == 3000 and max(counts) < 1.5 * median(counts)
    )


def test_sharding_balances_skewed_rows_across_partitions(spark, monkeypatch, crowded):
    original_communication_matrix = sharding.communication_matrix

    def checked_communication_matrix(partition_sizes, *args):
        assert_balanced_partitions(partition_sizes)
        return original_communication_matrix(partition_sizes, *args)

    monkeypatch.setattr(sharding, "communication_matrix", checked_communication_matrix)
    sharded = sharding.shard_rows(
        create_documents_df(spark, crowded), 7, ["doc_id"]
    ).collect()
    assert_exact_shards(sharded, 7)
    assert row_counts(sharded, *COLUMNS) == Counter(crowded)


def test_mixing_balances_skewed_rows_across_partitions(spark, configure, crowded):
    configure({"spark.sql.adaptive.enabled": "false"})
    plan_df = plan_mix(
        create_documents_df(spark, crowded), Mixture(lit(1), volume=1.25)
    )
    assert_balanced_partitions(
        plan_df.filter("copies > 0").groupBy(spark_partition_id()).count()
    )
    rows = plan_df.collect()
    assert row_counts(rows, *COLUMNS) == Counter(crowded)
    assert sum(row.copies for row in rows) == 3750


def test_sharding_handles_hash_collisions_regardless_of_partitioning(spark, configure):
    configure(NO_BROADCAST)
    rows = (
        [(1, "null", None, "web")] * 400
        + [(1, None, "null", "web")] * 301
        + [(1, "", "", "")]
    )
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "identity", "copy"
    )
    baseline, repartitioned = (
        sharding.shard_rows(input_df.repartition(n), 3).collect() for n in (1, 5)
    )
    assert row_counts(baseline, *COLUMNS) == Counter(rows)
    assert row_counts(baseline, *COLUMNS, "shard", "slot") == row_counts(
        repartitioned, *COLUMNS, "shard", "slot"
    )
    assert_extra_columns_preserved(baseline[0])
