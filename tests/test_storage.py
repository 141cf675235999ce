"""Tests for table storage: overwrites, merges and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import (
    TYPES,
    ZONES,
    make_change,
    create_df,
    create_history_df,
    make_record,
    collect_tuples,
)
from tidebook.changes.merge import (
    get_export_table,
    merge_into_export,
    merge_into_history,
    write_export,
)
from tidebook.sources.history_store import (
    describe_layout,
    history_table,
    load_history,
    write_history,
)
from tidebook.sources.scratch import materialize, get_checkpoint_dir
from tidebook.sources.table import AppendLog, Table


def plans(spark, *names):
    return create_df(spark, list(enumerate(names)), "regulation_id bigint, fmp string")


def create_changes_df(spark, *changes):
    return create_df(spark, changes, "regulation_changes")


def test_overwrite_replaces_all_rows_without_affecting_existing_reader(spark, tmp_path):
    write_history(plans(spark, "OLD", "KEPT"), tmp_path)
    snapshot_df = load_history(spark, tmp_path)
    write_history(plans(spark, "KEPT"), tmp_path)
    load_history(spark, tmp_path, view="published")
    assert collect_tuples(spark.sql("SELECT fmp FROM published")) == [("KEPT",)]
    assert snapshot_df.count() == 2
    (superseded_dir,) = Table(spark, tmp_path).superseded_folders()
    assert all(Path(superseded_dir).name in path for path in snapshot_df.inputFiles())


def test_failed_write_preserves_previous_version_and_retry_succeeds(spark, tmp_path):
    write_history(plans(spark, "OLD"), tmp_path)
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "id AS regulation_id", "if(id = 99, raise_error('stopped'), 'NEW') AS fmp"
    )
    with pytest.raises(Exception, match="stopped"):
        write_history(failing_df, tmp_path)
    assert collect_tuples(load_history(spark, tmp_path), "fmp") == [("OLD",)]
    assert Table(spark, tmp_path).superseded_folders() == []
    write_history(plans(spark, "NEW"), tmp_path)
    assert collect_tuples(load_history(spark, tmp_path), "fmp") == [("NEW",)]
    assert len(Table(spark, tmp_path).superseded_folders()) == 2


def test_arbitrary_plan_names_round_trip_through_storage(spark, tmp_path):
    names = ["ÎLE ST. É", "île st. é", "007", "a/b=c", " ", "", None]
    write_history(plans(spark, *names), tmp_path)
    assert collect_tuples(load_history(spark, tmp_path)) == list(enumerate(names))
    assert collect_tuples(load_history(spark, tmp_path, plan="007")) == [(2, "007")]
    assert collect_tuples(describe_layout(spark, tmp_path), "n_files", "n_rows") == [
        (1, 1)
    ] * len(names)


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_history(spark, tmp_path / "nothing")


def test_append_is_idempotent_per_commit_number(spark, tmp_path):
    table = Table(spark, tmp_path)
    for commit_number, name in [(1, "A"), (2, "B"), (2, "AGAIN")]:
        table.append(plans(spark, name), commit_number)
    assert collect_tuples(table.read(), "fmp") == [("A",), ("B",)]
    assert collect_tuples(table.read(through=1), "fmp") == [("A",)]


def test_append_log_compacts_without_losing_rows(spark, tmp_path):
    log = AppendLog(spark, tmp_path)
    log.fold_every = 2
    for commit_number in (1, 2, 3, 4, 4, 5, 6, 7):
        assert collect_tuples(
            log.append(plans(spark, str(commit_number)), commit_number), "fmp"
        ) == [(str(commit_number),)]
    assert [commit[:2] for commit in log.live_commits()] == [(4, 1), (6, 5), (7, 7)]
    assert collect_tuples(Table(spark, tmp_path).read(), "fmp") == list(zip("1234567"))
    assert collect_tuples(log.read(through=3), "fmp") == list(zip("123"))
    assert len(log.superseded_folders()) == 7


def test_append_shadowed_by_overwrite_is_rejected(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(plans(spark, "A"), 1)
    with pytest.raises(ValueError, match="would be hidden"):
        table.append(plans(spark, "B"), 1)


@pytest.mark.parametrize("order", [(0, 1, 1, 2), (2, 1, 0, 2)])
def test_merge_is_order_independent_and_idempotent_across_compaction(
    spark, tmp_path, order
):
    write_export(
        create_df(
            spark,
            [
                make_record(regulation_id=record_id)
                for record_id in (None, None, 1, 1, 2, 3, 3)
            ],
        ),
        tmp_path,
    )
    batches = [
        [
            make_change(1, "UPDATE", 1, value="stale"),
            make_change(2, "UPDATE", 1, regulation_id=2),
        ],
        [
            make_change(3, "UPDATE", 5, value="tied"),
            make_change(4, "DELETE", 5, regulation_id=2),
        ],
        [
            make_change(5, "UPDATE", 5, value=None),
            make_change(6, "INSERT", 6, regulation_id=9, value=""),
        ],
    ]
    export_table = get_export_table(spark, tmp_path)
    for step, batch_index in enumerate(order):
        merge_into_export(create_changes_df(spark, *batches[batch_index]), tmp_path)
        if step == 1:
            export_table.compact()
    expected = [(None, "5"), (None, "5"), (1, None), (3, "5"), (3, "5"), (9, "")]
    assert collect_tuples(export_table.read(), "regulation_id", "value") == expected


def test_table_auto_compacts_at_merge_threshold(spark, tmp_path):
    export_table = get_export_table(spark, tmp_path)
    export_table.compact_every = 2
    for names in (["A", "B"], ["C"], ["D"]):
        export_table.merge(plans(spark, *names))
    assert collect_tuples(export_table.table.read(), "fmp") == [("B",), ("C",), ("D",)]
    assert collect_tuples(export_table.read(), "fmp") == [("B",), ("D",)]
    assert collect_tuples(export_table.effect_of(2), "fmp", "sign") == [
        ("C", -1),
        ("D", 1),
    ]


def test_merge_removes_stale_rows_when_plan_changes_or_species_is_cleared(
    spark, tmp_path
):
    write_history(
        create_history_df(
            spark,
            [
                make_record(regulation_id=record_id, sector="ALL")
                for record_id in (1, 2, 3)
            ],
        ),
        tmp_path,
    )
    changes_df = create_changes_df(
        spark,
        make_change(1, "UPDATE", 1, fmp="PLAN B"),
        make_change(2, "UPDATE", 1, regulation_id=2, common_name=""),
    )
    lookups = create_df(spark, TYPES, "management_types"), create_df(
        spark, ZONES, "zone_names"
    )
    merge_into_history(changes_df, *lookups, tmp_path)
    assert collect_tuples(
        load_history(spark, tmp_path, plan="PLAN A"), "regulation_id"
    ) == [(3,), (3,)]
    history_table(spark, tmp_path).compact()
    assert collect_tuples(load_history(spark, tmp_path), "regulation_id") == [
        (1,),
        (3,),
        (3,),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 3 and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
