"""Tests for the physical plan properties required to run at scale."""

import re
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.rows import (
    NO_BROADCAST,
    ZONES,
    make_change,
    create_df,
    make_record,
    collect_tuples,
)
from tidebook.catalog import QUERIES
from tidebook.changes.merge import get_export_table, merge_into_export, write_export
from tidebook.changes.versions import range_partition_changes
from tidebook.operators.joins import join_null_safe
from tidebook.operators.lookups import join_zone_names
from tidebook.operators.sizing import repartition_if_small
from tidebook.plans.history import build_history, run_build
from tidebook.plans.report import category_report
from tidebook.sources.history_store import load_history
from tidebook.sources.inputs import read_export, read_lookups


@pytest.fixture
def explain(capsys, configure):
    configure(
        {
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_build_has_no_shuffle_or_python_udfs(spark, sample_dir, explain):
    plan = explain(
        build_history(read_export(spark, sample_dir), *read_lookups(spark, sample_dir))
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(r"\bExchange|Python", plan)


def test_build_codegen_methods_stay_under_jit_size_limit(
    spark, sample_dir, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    history_df = build_history(
        read_export(spark, sample_dir), *read_lookups(spark, sample_dir)
    )
    history_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_single_fmp_report_prunes_partitions_and_columns(
    spark, sample_dir, tmp_path, explain
):
    run_build(spark, sample_dir, str(tmp_path))
    plan = explain(category_report(load_history(spark, tmp_path, plan="PLAN A")))
    assert re.search(r"PartitionFilters: \[[^]]*plan_bucket#\d+ = \d+", plan)
    assert "EqualTo(fmp,PLAN A)" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


def test_each_fmp_has_its_own_partition(spark, sample_dir):
    buckets = collect_tuples(
        QUERIES["history_partitions"](spark, sample_dir), "plan_bucket"
    )
    assert len(set(buckets)) == len(buckets) >= 16


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("filter_plan", "EqualTo(fmp,LEDGE FISH"),
        ("closure_periods", "In(management_type, [CLOSURE,REOPENING])"),
        ("closed_days_by_year", "In(management_type, [CLOSURE,REOPENING])"),
    ],
)
def test_filters_are_pushed_down_to_scan(
    spark, larger_sample_dir, explain, name, pushed
):
    assert pushed in explain(QUERIES[name](spark, larger_sample_dir))


def test_small_merge_joins_only_affected_key_bucket(spark, tmp_path, explain):
    ids = (None, 1, 5 << 20, 9 << 20)
    write_export(
        create_df(spark, [make_record(regulation_id=record_id) for record_id in ids]),
        tmp_path,
    )
    change = make_change(1, "UPDATE", 1, regulation_id=5 << 20, value="new")
    merge_into_export(create_df(spark, [change], "regulation_changes"), tmp_path)
    export_table = get_export_table(spark, tmp_path)
    assert collect_tuples(export_table.read(), "regulation_id", "value") == [
        *zip(ids, ["5", "5", "new", "5"])
    ]
    for join_plan in (
        explain(export_table.effect_of(1)),
        explain(export_table.read()).partition("Join")[2],
    ):
        scans = [line for line in join_plan.splitlines() if "-full-" in line]
        pruning_pattern = re.compile(r"PartitionFilters: [^]]*key_bucket#\w+ = 5")
        assert scans and all(map(pruning_pattern.search, scans))


def test_hot_zone_key_is_spread_across_partitions_without_broadcast(spark, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    records_df = spark.range(30_000).selectExpr(
        "id AS regulation_id", "if(id < 10000, 'NORTH BANK', string(id)) AS zone"
    )
    joined_df = join_zone_names(records_df, create_df(spark, ZONES, "zone_names"))
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("zone_use"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 30_000
        and sum(row[2] for row in partition_counts) == 10_000
    )
    assert max(row[1] for row in partition_counts) < 30_000 / 4


def assert_balanced_partitions(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and sum(sizes) == 30_000 and max(sizes) < 2 * median(sizes)


def test_hot_zone_key_with_null_ids_is_spread_across_partitions(spark, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    records_df = spark.range(30_000).selectExpr(
        "if(id < 10000, NULL, id) AS regulation_id",
        "if(id < 10000, 'NORTH BANK', string(id)) AS zone",
        "concat('85 FR ', id % 500) AS fr_citation",
    )
    assert_balanced_partitions(
        join_zone_names(records_df, create_df(spark, ZONES, "zone_names"))
    )


def test_range_partitioning_balances_changes_with_same_key_and_timestamp(spark):
    changes_df = spark.range(30_000).selectExpr(
        "id AS change_id",
        "if(id < 10000, 0, id) AS regulation_id",
        "TIMESTAMP_NTZ '2025-01-01' AS changed_at",
        "'UPDATE' AS op",
    )
    assert_balanced_partitions(range_partition_changes(changes_df))


def test_aqe_splits_skewed_partition_in_join_with_own_aggregate(
    spark, configure, explain
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    configure(NO_BROADCAST | skew_join_conf)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id < 20000, NULL, id) AS key"
    )
    joined_df = join_null_safe(
        df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in explain(joined_df)


def test_small_input_is_repartitioned_evenly_and_large_input_is_unchanged(spark):
    small_df = spark.range(200_000, numPartitions=1)
    large_df = spark.range(10**10)
    assert repartition_if_small(large_df) is large_df
    sizes_df = repartition_if_small(small_df).groupBy(spark_partition_id()).count()
    assert sizes_df.agg(F.max("count") - F.min("count")).first()[0] <= 1
