"""Tests for shuffle and sort volumes, which determine disk and memory usage at scale."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, md5

from tests.rows import (
    NO_BROADCAST,
    ZONES,
    make_change,
    create_df,
    create_history_df,
    make_record,
    rule,
    collect_tuples,
    write_tables,
)
from tests.work import measured
from tidebook.catalog import QUERIES
from tidebook.operators.joins import join_null_safe, join_wide_facts
from tidebook.operators.keys import pack_key
from tidebook.timelines import closures

NUM_RECORDS = 4000
WEEKENDS = 1000
LAST_SUNDAY = date.fromordinal(date(2000, 1, 2).toordinal() + 7 * (WEEKENDS - 1))


@pytest.fixture
def work_of(spark, configure, monkeypatch, tmp_path_factory):
    """Return a function that collects a query's rows and metrics, broadcasting only lookups."""

    def join_broadcast_lookup(records, lookup, key):
        return join_null_safe(records, lookup.hint("broadcast"), [key], "left")

    configure(NO_BROADCAST)
    monkeypatch.setattr("tidebook.operators.lookups.join_lookup", join_broadcast_lookup)

    def run_query(name, *args):
        with measured(spark, tmp_path_factory.mktemp("log")) as metrics:
            rows = QUERIES[name](spark, *args).collect()
        return rows, metrics

    return run_query


@pytest.fixture(scope="module")
def weekends_dir(tmp_path_factory):
    """Write a dataset with one closure recurring every weekend from Saturday, 1 January 2000."""
    closure = make_record(
        management_type="CLOSURE",
        management_status="WEEKLY RECURRING",
        start_day_of_week="SATURDAY",
        end_day_of_week="SUNDAY",
        effective_date="1/1/2000",
    )
    return write_tables(tmp_path_factory.mktemp("weekends"), regulations=[closure])


@pytest.fixture(scope="module")
def edited_dir(tmp_path_factory):
    """Write many records, each in its own series, with one duplicate ID and one update."""
    records = [
        make_record(regulation_id=i, common_name=f"SPECIES {i}")
        for i in range(NUM_RECORDS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("edited"),
        regulations=[*records, records[0] | {"value": "6"}],
        regulation_changes=[
            make_change(1, "UPDATE", 1, common_name="SPECIES 1", value="7")
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "history_publish",
        "plan_report",
        "history_partitions",
        "history_build",
        "history_by_name",
    ],
)
def test_history_write_avoids_sort(spark, tmp_path, weekends_dir, name):
    with measured(spark, tmp_path) as metrics:
        QUERIES[name](spark, weekends_dir)
    write_plans = [plan for plan in metrics.plans if "WriteFiles" in plan]
    assert write_plans and not any(") Sort" in plan for plan in write_plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_restatements_do_not_shuffle_unchanged_series(work_of, edited_dir):
    rows, metrics = work_of("restated_periods", edited_dir)
    assert [(row.spp_name, row.old_value, row.new_value) for row in rows] == [
        ("SPECIES 1", "5", "7")
    ]
    assert metrics.shuffled_rows < 100


def test_duplicate_check_shuffles_unique_ids_only_for_counting(work_of, edited_dir):
    rows, metrics = work_of("repeated_ids", edited_dir)
    assert list(map(tuple, rows)) == [(0, 2, 2, "value")]
    assert metrics.shuffled_rows < 1.1 * NUM_RECORDS


def test_calendar_does_not_shuffle_individual_occurrences(work_of, weekends_dir):
    rows, metrics = work_of("fishery_calendar", weekends_dir, LAST_SUNDAY)
    assert len(rows) == 2 * WEEKENDS - 1 and metrics.shuffled_rows < 100


def test_season_lengths_do_not_shuffle_individual_occurrences(work_of, weekends_dir):
    rows, metrics = work_of("season_lengths", weekends_dir, LAST_SUNDAY)
    assert (
        sum(row.closed_days for row in rows) == 2 * WEEKENDS
        and metrics.shuffled_rows < 100
    )


def test_streaming_report_shuffles_unchanged_records_only_for_initial_count(
    work_of, edited_dir
):
    rows, metrics = work_of("stream_category_report", edited_dir)
    assert [row.nrecs for row in rows] == [
        NUM_RECORDS
    ] and metrics.shuffled_rows < 1.1 * NUM_RECORDS


@pytest.mark.parametrize("name", ["closed_days_by_year", "closure_periods"])
def test_shuffle_partitions_scale_with_closure_count(spark, capsys, name):
    closure_df = create_history_df(
        spark, [make_record(management_type="CLOSURE")]
    ).drop("spp_name")

    def get_partition_count(num_rows):
        species_df = spark.range(num_rows).selectExpr("string(id) AS spp_name")
        getattr(closures, name)(species_df.crossJoin(closure_df)).explain()
        plan = capsys.readouterr().out
        return int(re.search(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)[1])

    assert get_partition_count(10 << 24) == 10 * get_partition_count(1 << 24)


def test_overlaps_are_counted_with_one_shuffle(work_of, edited_dir):
    rows, metrics = work_of("rule_overlaps", edited_dir)
    assert not rows and metrics.shuffled_rows < 1.1 * NUM_RECORDS


def test_overlap_counts_for_skewed_and_small_series(run):
    skewed_series = [rule(i, 1 + i % 2, 3) for i in range(100)] + [rule(100, 4)]
    small_series = [
        rule(*args, common_name="SPECIES Y")
        for args in [(1, 1, 5), (2, 5), (3, 6), (3, 6)]
    ]
    assert collect_tuples(
        run("rule_overlaps", skewed_series + small_series),
        "spp_name",
        "regulation_id",
        "n_overlaps",
    ) == [
        *[("SPECIES X", regulation_id, 99) for regulation_id in range(100)],
        *[
            ("SPECIES Y", regulation_id, count)
            for regulation_id, count in [(1, 1), (2, 2), (3, 1)]
        ],
    ]


@pytest.fixture(scope="module")
def reefs_dir(tmp_path_factory):
    """Write a skewed dataset: half the records share a zone; the rest have unique mapped zones."""
    reefs = [f"REEF {i}" for i in range(NUM_RECORDS // 2)]
    zones = reefs + ["NORTH BANK"] * len(reefs)
    return write_tables(
        tmp_path_factory.mktemp("reefs"),
        regulations=[
            make_record(regulation_id=i % 10, zone=zone) for i, zone in enumerate(zones)
        ],
        zone_names=ZONES + [(reef, reef.lower()) for reef in reefs],
    )


@pytest.fixture
def with_large_sheet(spark, configure, reefs_dir, tmp_path):
    """Return a function that collects a query's rows with a zone lookup too large to broadcast.

    The function asserts that no build sorts its records or shuffles those with the hot zone key.
    """
    broadcast_threshold = Path(reefs_dir, "zone_names.parquet").stat().st_size // 2
    configure({"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)})

    def run_query(name, *args, num_builds=1):
        with measured(spark, tmp_path) as metrics:
            rows = QUERIES[name](spark, reefs_dir, *args).collect()
        write_plans = [plan for plan in metrics.plans if "WriteFiles" in plan]
        assert write_plans and not any(") Sort" in plan for plan in write_plans)
        assert 0 < metrics.shuffled_rows < num_builds * 0.6 * NUM_RECORDS
        return rows

    return run_query


def test_publish_avoids_sort_with_large_zone_lookup(with_large_sheet):
    rows = with_large_sheet("history_publish", num_builds=2)
    assert [row[:3] for row in rows] == [("PLAN A", NUM_RECORDS, 10)]


@pytest.mark.parametrize("common", [None, "twice", "unlisted"])
def test_wide_fact_join_matches_null_safe_join_for_hot_and_rare_keys(
    spark, monkeypatch, common
):
    monkeypatch.setattr("tidebook.operators.joins.SALTED_KEYS", 1)
    keys = [None, "", "twice", "unlisted"] + [common] * 5
    facts_df = create_df(spark, list(enumerate(keys)), "id int, zone string")
    lookup_rows = [(None, 1), ("", 2), ("twice", 3), ("twice", 4), ("unused", 5)]
    lookup_df = create_df(spark, lookup_rows, "zone string, entry int")
    expected = collect_tuples(join_null_safe(facts_df, lookup_df, ["zone"], "left"))
    assert collect_tuples(join_wide_facts(facts_df, lookup_df, "zone")) == expected
    assert not collect_tuples(
        join_wide_facts(facts_df.filter("id < 0"), lookup_df, "zone")
    )


def test_season_lengths_exclude_names_from_occurrence_sort(
    work_of, weekends_dir, tmp_path
):
    (closure,) = pq.read_table(f"{weekends_dir}/regulations.parquet").to_pylist()
    long_name_dir = write_tables(
        tmp_path, regulations=[closure | {"common_name": "X" * 50_000}]
    )
    rows, metrics = work_of("season_lengths", weekends_dir, LAST_SUNDAY)
    long_name_rows, long_name_metrics = work_of(
        "season_lengths", long_name_dir, LAST_SUNDAY
    )
    assert sorted(row[5:] for row in long_name_rows) == sorted(row[5:] for row in rows)
    assert {row.spp_name for row in long_name_rows} == {"X" * 50_000}
    assert long_name_metrics.task_memory < metrics.task_memory + WEEKENDS * 50_000


def test_hash_collisions_do_not_merge_fishery_seasons(run, monkeypatch):
    def pack_key_with_collisions(df, columns):
        return pack_key(df, columns).withColumn("key_hash", col("key_hash") % 1)

    monkeypatch.setattr(
        "tidebook.timelines.calendars.pack_key", pack_key_with_collisions
    )
    closure_rules = [
        rule(n, n, 2 * n, management_type="CLOSURE", common_name=f"S{n}")
        for n in (1, 2, 3)
    ]
    seasons_df = run("season_lengths", closure_rules).filter("calendar_year = 2020")
    assert collect_tuples(seasons_df, "spp_name", "closed_days") == [
        ("S1", 2),
        ("S2", 3),
        ("S3", 4),
    ]


def test_plan_report_avoids_sort_with_large_zone_lookup(with_large_sheet):
    rows = with_large_sheet("plan_report", "PLAN A")
    assert [(row.nrecs, row.labels) for row in rows] == [(10, "100%")]


def test_partition_listing_avoids_sort_with_large_zone_lookup(with_large_sheet):
    rows = with_large_sheet("history_partitions")
    assert [(row.fmp, row.n_rows) for row in rows] == [("PLAN A", NUM_RECORDS)]


def test_history_build_avoids_sort_with_large_zone_lookup(with_large_sheet):
    zone_counts = Counter(
        (row.zone, row.zone_use) for row in with_large_sheet("history_build")
    )
    expected_reef_counts = {
        (f"REEF {i}", f"reef {i}"): 1 for i in range(NUM_RECORDS // 2)
    }
    assert zone_counts == expected_reef_counts | {
        ("NORTH BANK", "AREA 1"): NUM_RECORDS // 2
    }


def test_history_by_name_is_independent_of_zone_join_strategy(
    spark, configure, with_large_sheet, reefs_dir
):
    rows = with_large_sheet("history_by_name")
    configure(NO_BROADCAST)
    assert Counter(rows) == Counter(
        QUERIES["history_unstored"](spark, reefs_dir).collect()
    )


def test_closures_are_sorted_only_after_size_based_repartition(spark, capsys):
    closure_df = create_history_df(
        spark, [make_record(management_type="CLOSURE")]
    ).drop("spp_name")
    species_df = spark.range(1 << 24).selectExpr("string(id) AS spp_name")
    closures.closure_periods(species_df.crossJoin(closure_df)).explain()
    plan = capsys.readouterr().out
    _, repartition_marker, upstream_plan = plan.rpartition("REPARTITION_BY_NUM")
    assert (
        repartition_marker
        and "Sort" not in upstream_plan
        and "ENSURE_REQUIREMENTS" not in plan
    )


@pytest.fixture
def with_huge_sheet(with_large_sheet, configure, reefs_dir):
    """Like ``with_large_sheet``, but even one lookup partition exceeds the broadcast threshold."""
    broadcast_threshold = Path(reefs_dir, "zone_names.parquet").stat().st_size // 12
    configure({"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)})
    return with_large_sheet


def test_plan_report_avoids_sort_with_huge_zone_lookup(with_huge_sheet):
    rows = with_huge_sheet("plan_report", "PLAN A")
    assert [(row.nrecs, row.labels) for row in rows] == [(10, "100%")]


def test_join_partitions_scale_with_lookup_size_without_extra_shuffle(spark, capsys):
    facts_df = spark.range(10).selectExpr("string(id) AS zone")

    def get_partition_count(num_rows):
        lookup_df = spark.range(num_rows).selectExpr(
            "string(id) AS zone", "id AS entry"
        )
        join_wide_facts(facts_df, lookup_df, "zone").explain()
        plan = capsys.readouterr().out
        left_partitions, right_partitions = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", plan
        )
        assert (
            left_partitions == right_partitions
            and "ShuffledHashJoin" in plan
            and "Sort" not in plan
        )
        return int(left_partitions)

    assert get_partition_count(10 << 24) == pytest.approx(
        10 * get_partition_count(1 << 24), abs=10
    )


def test_null_and_duplicate_keys_match_in_multi_partition_lookup(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("tidebook.operators.joins.SALTED_KEYS", 1)
    monkeypatch.setattr("tidebook.operators.sizing._GATHERED_PER_TASK", 32)
    keys = [None, "", "twice", "unlisted"] + ["NORTH BANK"] * 5
    facts_df = create_df(spark, list(enumerate(keys)), "id int, zone string")
    data_dir = write_tables(
        tmp_path, zone_names=ZONES + [("twice", "A"), ("twice", "B")]
    )
    lookup_df = spark.read.parquet(f"{data_dir}/zone_names.parquet")
    expected = collect_tuples(join_null_safe(facts_df, lookup_df, ["zone"], "left"))
    assert collect_tuples(join_wide_facts(facts_df, lookup_df, "zone")) == expected


def test_partition_listing_avoids_sort_with_huge_zone_lookup(with_huge_sheet):
    rows = with_huge_sheet("history_partitions")
    assert [(row.fmp, row.n_rows) for row in rows] == [("PLAN A", NUM_RECORDS)]


def test_history_build_maps_all_zones_with_multi_partition_lookup(
    with_huge_sheet, monkeypatch
):
    monkeypatch.setattr("tidebook.operators.sizing._GATHERED_PER_TASK", 1024)
    zone_counts = Counter(
        (row.zone, row.zone_use) for row in with_huge_sheet("history_build")
    )
    expected_reef_counts = {
        (f"REEF {i}", f"reef {i}"): 1 for i in range(NUM_RECORDS // 2)
    }
    assert zone_counts == expected_reef_counts | {
        ("NORTH BANK", "AREA 1"): NUM_RECORDS // 2
    }


def test_history_by_name_is_independent_of_zone_lookup_size(
    spark, configure, with_huge_sheet, reefs_dir
):
    rows = with_huge_sheet("history_by_name")
    configure(NO_BROADCAST)
    assert Counter(rows) == Counter(
        QUERIES["history_unstored"](spark, reefs_dir).collect()
    )


# Synthetic data: 200 misspellings of a plan name, followed by the valid and blank names.
SPELLINGS = [f"PLAN A{i}" for i in range(200)] + ["PLAN A", ""] * (NUM_RECORDS // 2)


@pytest.fixture
def with_mistyped_plans(spark, tmp_path):
    """Return a function that runs a query with more fishery plans per task than open file writers.

    The function asserts that records of the large plans are neither sorted nor shuffled.
    """
    notes = "X" * 25_000
    records = [
        make_record(regulation_id=i, fmp=plan, notes=notes)
        for i, plan in enumerate(SPELLINGS)
    ]
    data_dir = write_tables(tmp_path / "data", regulations=records)

    def run_query(name):
        with measured(spark, tmp_path) as metrics:
            result_df = QUERIES[name](spark, data_dir)
        assert metrics.task_heap < NUM_RECORDS * len(notes)
        assert metrics.shuffled_rows < NUM_RECORDS // 4
        return result_df

    return run_query


def test_partition_listing_avoids_sorting_large_plans_despite_mistyped_plans(
    with_mistyped_plans,
):
    partitions = with_mistyped_plans("history_partitions").collect()
    assert {row.fmp: row.n_rows for row in partitions} == Counter(
        plan or None for plan in SPELLINGS
    )
    assert {row.n_files for row in partitions} == {1}


def test_history_build_writes_each_record_once_with_mistyped_plans(with_mistyped_plans):
    stored_rows = collect_tuples(
        with_mistyped_plans("history_build"), "regulation_id", "fmp"
    )
    assert Counter(stored_rows) == Counter(
        enumerate(plan or None for plan in SPELLINGS)
    )


def test_history_by_name_matches_unstored_history_with_mistyped_plans(
    spark, tmp_path, with_mistyped_plans
):
    named_df = with_mistyped_plans("history_by_name")
    unstored_df = QUERIES["history_unstored"](spark, str(tmp_path / "data"))
    actual_df, expected_df = (
        df.withColumn("notes", md5("notes")) for df in (named_df, unstored_df)
    )
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
