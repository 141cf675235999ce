"""Tests for parsing CSV downloads and the ingestion jobs that consume them."""

import csv
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_same_rows
from tests.csv_reading import (
    read_export_files,
    expected_records,
    expected_validation_results,
)
from tests.faults import Stopped, stop_before_writing
from tests.rows import (
    to_csv_bytes,
    create_df,
    make_record,
    collect_tuples,
    write_tables,
)
from tidebook.plans import ingest, queries
from tidebook.sources.downloads import validate_downloads
from tidebook.sources.inputs import read_lookups
from tidebook.sources.table import Table
from tidebook.sql import load_sql


def make_file_rows(*contents):
    metadata = {"file_name": "rules.csv", "exported_at": datetime(2025, 1, 1)}
    return [
        metadata | {"file_id": i, "content": content}
        for i, content in enumerate(contents)
    ]


def write_export_from_downloads(data_dir: str, output_dir: Path) -> str:
    """Write a data directory whose export holds the records parsed from data_dir's downloads."""
    lookups = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("management_types", "zone_names")
    }
    write_tables(output_dir, **lookups)
    records = expected_records(read_export_files(data_dir))
    pq.write_table(records.drop(["entry_desk"]), output_dir / "regulations.parquet")
    return str(output_dir)


def test_sample_ingest_matches_csv_module(spark, larger_sample_dir, tmp_path):
    files = read_export_files(larger_sample_dir)
    records_df = ingest.run_ingest(
        spark, f"{larger_sample_dir}/export_files.parquet", str(tmp_path)
    )
    assert_same_rows(records_df.toArrow(), expected_records(files))
    assert collect_tuples(Table(spark, tmp_path / "verdicts").read()) == sorted(
        expected_validation_results(files)
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(',"\r\n\\ \tNA€—é', max_size=6), min_size=60, max_size=60))
def test_text_round_trips_across_quoting_modes(spark, texts):
    records = [make_record(zone=text, notes=text[::-1]) for text in texts]
    all_quoted = to_csv_bytes(records, lineterminator="\n", quoting=csv.QUOTE_ALL)
    files = make_file_rows(to_csv_bytes(records), all_quoted.rstrip(b"\n"))
    parsed_df = validate_downloads(create_df(spark, files, "export_files")).records
    assert_same_rows(parsed_df.toArrow(), expected_records(files))


def test_long_field_is_not_truncated(spark):
    notes = 'a "quoted", broken\r\nline ' * 40_000
    files_df = create_df(
        spark, make_file_rows(to_csv_bytes([make_record(notes=notes)])), "export_files"
    )
    assert collect_tuples(validate_downloads(files_df).records, "notes") == [(notes,)]


def test_validates_integer_fields(spark):
    texts = [
        "+5",
        "-0",
        "007",
        "2147483647",
        "2147483648",
        "5.0",
        "1e2",
        " 5",
        "5\n",
        "-",
        "na",
    ]
    files = make_file_rows(
        *[to_csv_bytes([make_record(end_day=text)]) for text in texts]
    )
    results = collect_tuples(
        validate_downloads(create_df(spark, files, "export_files")).verdicts
    )
    assert [result[2] for result in results] == ["accepted"] * 4 + ["bad_numbers"] * 7


def test_large_file_is_split_across_tasks_but_validated_as_a_whole(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [make_record(regulation_id=i) for i in range(400)]
    files = make_file_rows(
        to_csv_bytes(records),
        to_csv_bytes([make_record()]),
        to_csv_bytes([*records, make_record(end_day="x")]),
    )
    downloads_df = create_df(spark, files, "export_files").coalesce(1)
    validation_df, rejected_df, parsed_df = validate_downloads(
        downloads_df, large_file_bytes=2000
    )
    assert collect_tuples(validation_df) == expected_validation_results(files)
    assert collect_tuples(rejected_df, "file_id", "content") == [
        (2, files[2]["content"])
    ]
    assert_same_rows(parsed_df.toArrow(), expected_records(files))
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() >= 8


def test_each_download_is_read_once_for_all_results(spark):
    reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    contents = to_csv_bytes([make_record()]), b"", to_csv_bytes([make_record()] * 50)
    files_df = create_df(spark, make_file_rows(*contents), "export_files")
    results = validate_downloads(
        files_df.mapInArrow(count_reads, files_df.schema), large_file_bytes=2000
    )
    assert [len(df.collect()) for df in results] == [3, 1, 51] and reads.value == 3


def test_ingest_revalidates_changed_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(to_csv_bytes([make_record()]))
    ingest.run_validation(spark, str(input_dir), output_dir)
    (input_dir / "a.csv").write_bytes(to_csv_bytes([make_record(end_day="TBD")]))
    (input_dir / "b.csv").write_bytes(to_csv_bytes([make_record(regulation_id=2)]))
    assert collect_tuples(
        ingest.run_ingest(spark, str(input_dir), output_dir), "regulation_id"
    ) == [(2,)]
    assert collect_tuples(
        Table(spark, f"{output_dir}/rejected").read(), "file_name"
    ) == [("a.csv",)]


def test_rejected_files_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    files = read_export_files(awkward_dir)
    expected_results = expected_validation_results(files)
    assert (
        collect_tuples(
            queries.export_file_validation(spark, awkward_dir, str(tmp_path))
        )
        == expected_results
    )
    assert collect_tuples(
        Table(spark, tmp_path / "rejected").read(), "file_id", "content", "status"
    ) == [
        (file["file_id"], file["content"], result[2])
        for file, result in zip(files, expected_results)
        if result[2] != "accepted"
    ]


def test_history_from_files(spark, awkward_dir, tmp_path):
    history_df = queries.history_from_files(spark, awkward_dir)
    assert collect_tuples(history_df.select("entry_desk").distinct()) == [
        (None,),
        ("Pier 4",),
    ]
    reference_dir = write_export_from_downloads(awkward_dir, tmp_path)
    assert_matches_sql(
        history_df.drop("entry_desk"), load_sql("history_build"), reference_dir
    )


def test_directory_run_resumes_from_every_stage(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    (input_dir / "readme.txt").write_text("not a download")
    for file in read_export_files(awkward_dir):
        (input_dir / f"office {file['file_id']}.csv").write_bytes(file["content"])
    stages = ("verdicts", "rejected", "records", "history", "report")

    def run():
        return ingest.run_file_report(
            str(input_dir), *read_lookups(spark, awkward_dir), str(output_dir)
        )

    for stage in stages:
        with stop_before_writing(stage), pytest.raises(Stopped):
            run()
    reference_dir = write_export_from_downloads(awkward_dir, tmp_path / "same")
    assert_matches_sql(run(), load_sql("category_shares"), reference_dir)
    assert [len(Table(spark, output_dir / stage).commits()) for stage in stages] == [
        1
    ] * 5
    validated_files = collect_tuples(
        Table(spark, output_dir / "verdicts").read(), "file_name"
    )
    assert validated_files == sorted((path.name,) for path in input_dir.glob("*.csv"))

    (input_dir / "new.CSV").write_bytes(to_csv_bytes([make_record(fmp="NEW PLAN")]))
    assert run().filter("fmp = 'NEW PLAN'").count() == 1
