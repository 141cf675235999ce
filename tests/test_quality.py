"""Tests for the data quality checks, using records with known issues."""

from pyspark.sql.functions import col

from tests.rows import create_df, make_record, collect_tuples, write_tables
from tidebook.quality import queries
from tidebook.quality.duplicates import find_duplicate_rules, repeated_ids
from tidebook.quality.profile import profile_columns
from tidebook.schema import RECORD_COLUMNS
from tidebook.sources.table import Table


def test_review_table_stores_invalid_records_as_exported(spark, tmp_path):
    invalid_record = make_record(
        regulation_id=None, fmp="", ineffective_date="2/30/2020", end_day_of_week="Mon"
    )
    data_dir = write_tables(
        tmp_path / "data", regulations=[make_record(), invalid_record]
    )
    issues = ["bad_ineffective_date", "bad_weekday", "no_id"]
    issues_df = queries.record_issues(spark, data_dir, str(tmp_path / "review"))
    assert collect_tuples(issues_df) == [(None, None, issue) for issue in issues]
    (stored_row,) = Table(spark, tmp_path / "review").read().collect()
    assert stored_row.asDict() == invalid_record | {"issues": issues}


def test_profile_of_empty_export_has_one_row_per_column(spark):
    expected = [(name, 0, 0, 0, 0, 0, 0, None) for name in sorted(RECORD_COLUMNS)]
    assert collect_tuples(profile_columns(create_df(spark, []))) == expected


def test_duplicate_checks_use_columns_present_in_export(spark):
    records = [
        make_record(notes="north", value=""),
        make_record(notes="south", value=None),
        make_record(regulation_id=2, notes="south", value=""),
        make_record(regulation_id=3, notes="west", value=""),
    ]
    export_df = create_df(spark, records).drop("value_units")
    assert collect_tuples(find_duplicate_rules(export_df)) == [(2, 1), (3, 1)]
    with_desk_df = export_df.withColumn("desk", col("notes")).drop("notes")
    assert collect_tuples(find_duplicate_rules(with_desk_df)) == [(2, 1)]
    assert collect_tuples(repeated_ids(with_desk_df)) == [(1, 2, 2, "desk")]
