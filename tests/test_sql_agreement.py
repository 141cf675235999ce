"""Tests that each query with a reference SQL statement returns exactly the same result."""

import pytest

from tests.compare import assert_matches_sql
from tests.rows import NO_BROADCAST, write_tables
from tidebook.catalog import QUERIES
from tidebook.sql import has_sql, load_sql


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir).drop("series_id"), load_sql(name), data_dir
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_matches_sql_on_edge_cases_in_dst_time_zone(
    spark, configure, awkward_dir, name
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["history_build", "category_report", "zone_rename_chains", "species_identities"],
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name",
    ["zone_class_report", "export_diff", "zone_fix_status", "stream_history_log"],
)
def test_matches_sql_without_broadcast(spark, configure, awkward_dir, name):
    configure(NO_BROADCAST)
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["category_report", "report_as_known", "stream_change_activity"]
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_query_matches_sql(spark, name, write_tables(tmp_path))
