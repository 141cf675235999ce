"""Tests that streaming jobs recover from mid-batch failures and produce correct tables."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.csv_reading import read_export_files, expected_records
from tests.faults import Stopped, stop_before_writing
from tests.rows import to_csv_bytes, make_record, collect_tuples
from tidebook.sources.inputs import read_export, read_lookups
from tidebook.sources.table import Table
from tidebook.sql import load_sql
from tidebook.streaming import monitors, queries, records
from tidebook.streaming.downloads import folder_ingest_job
from tidebook.streaming.replay import replay
from tidebook.streaming.report import category_report_job
from tidebook.streaming.runner import StreamJob
from tidebook.streaming.sources import stream_table


def run_batch_without_commit(job: StreamJob) -> None:
    """Write one micro-batch, then fail before Spark commits it to the checkpoint."""

    def write_then_fail(batch_df, batch_id):
        job.write(batch_df, batch_id)
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        StreamJob(job.stream, write_then_fail, job.first_table, job.mode).catch_up()


def create_job_and_table(name, changes_df, data_dir, output):
    spark = changes_df.sparkSession
    lookups = read_lookups(spark, data_dir)
    match name:
        case "stream_history_log":
            return records.history_log_job(changes_df, *lookups, output), Table(
                spark, output
            )
        case "stream_current_records":
            job = records.current_records_job(changes_df, output)
            return job, records.current_records_table(spark, output)
        case "stream_category_report":
            job = category_report_job(changes_df, read_export(spark, data_dir), output)
            return job, Table(spark, f"{output}/report")
        case "stream_change_activity":
            return monitors.activity_job(changes_df, output), monitors.activity_table(
                spark, output
            )
        case "stream_lookup_alerts":
            job = monitors.lookup_alerts_job(changes_df, *lookups, output)
            return job, monitors.alerts_table(spark, output)


@pytest.mark.parametrize(
    "name",
    [
        "stream_history_log",
        "stream_current_records",
        "stream_category_report",
        "stream_change_activity",
        "stream_lookup_alerts",
    ],
)
def test_restart_handles_out_of_order_and_duplicate_changes(
    spark, awkward_dir, tmp_path, name
):
    changes = pq.read_table(f"{awkward_dir}/regulation_changes.parquet")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def build_pipeline():
        changes_df = stream_table(spark, str(input_dir), "regulation_changes")
        return create_job_and_table(
            name, changes_df, awkward_dir, str(tmp_path / "output")
        )

    pq.write_table(changes[150:], input_dir / "newer.parquet")
    run_batch_without_commit(build_pipeline()[0])
    pq.write_table(changes[:200], input_dir / "older.parquet")
    job, table = build_pipeline()
    job.catch_up()
    assert_matches_sql(table.read(), load_sql(name), awkward_dir)


def test_file_ingest_deduplicates_resent_files(spark, awkward_dir):
    files_by_content = {
        file["content"]: file for file in read_export_files(awkward_dir)
    }
    expected = expected_records(list(files_by_content.values())).drop(["file_id"])
    assert_same_rows(queries.stream_file_ingest(spark, awkward_dir).toArrow(), expected)


def test_small_replay_limits_state_partitions_and_restores_session_config(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    job_factory = partial(monitors.activity_job, output=str(tmp_path))
    replay(spark, awkward_dir, "regulation_changes", job_factory, batches=2)
    assert len(Table(spark, tmp_path / "log").commits()) == 2
    state_partitions = list(tmp_path.glob("log/_checkpoint/state/0/[0-9]*"))
    assert len(state_partitions) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_folder_ingest_recovers_from_failure_between_table_writes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = tmp_path / "output"
    input_dir.mkdir()

    def run_ingest():
        folder_ingest_job(spark, str(input_dir), str(output)).catch_up()

    for file_name in ("first.csv", "copy.csv"):
        (input_dir / file_name).write_bytes(
            to_csv_bytes([make_record(), make_record()])
        )
    (input_dir / "faulty.csv").write_bytes(to_csv_bytes([make_record(end_day="TBD")]))
    with (
        stop_before_writing("records"),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        run_ingest()
    (input_dir / "later copy.csv").write_bytes(
        to_csv_bytes([make_record(), make_record()])
    )
    (input_dir / "backdated.csv").write_bytes(
        to_csv_bytes([make_record(regulation_id=2)])
    )
    os.utime(input_dir / "backdated.csv", (1e9, 1e9))
    run_ingest()
    assert collect_tuples(Table(spark, output / "records").read(), "regulation_id") == [
        (1,),
        (1,),
        (2,),
    ]
    (input_dir / "empty.csv").touch()
    run_ingest()
    assert collect_tuples(
        Table(spark, output / "rejected").read(), "file_name", "status"
    ) == [
        ("empty.csv", "missing_columns"),
        ("faulty.csv", "bad_numbers"),
    ]
