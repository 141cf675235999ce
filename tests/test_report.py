"""Tests for the category report and its chart data."""

import math
from fractions import Fraction

import pytest

from tests.compare import assert_same_rows
from tests.rows import create_df
from tidebook.operators.shares import add_percent_label
from tidebook.plans.history import run_build
from tidebook.plans.report import category_report, chart_bundles, plan_report
from tidebook.sources.inputs import read_export

# Input: plan, sector, category, history row IDs. Expected: nrecs, tot, labels, panel, ymin.
SLICES = [
    ("PLAN A", "COMMERCIAL", "CATCH", [1], 1, 16, "6.2%", 1, 15 / 16),
    ("PLAN A", "COMMERCIAL", "EFFORT", range(2, 17), 15, 16, "93.8%", 1, 0),
    ("PLAN A", "RECREATIONAL", "EFFORT", [2, 2, 2], 1, 2, "50%", 2, 1 / 2),
    ("PLAN A", "RECREATIONAL", "OTHER", [2], 1, 2, "50%", 2, 0),
    ("PLAN B", "ALL", "CATCH", [20, None, None], 2, 3, "66.7%", 1, 1 / 3),
    ("PLAN B", "ALL", None, [21], 1, 3, "33.3%", 1, 0),
    ("PLAN B", None, "OTHER", [22], 1, 1, "100%", 2, 0),
    (None, "ALL", "OTHER", [23], 1, 1, "100%", 1, 0),
]


@pytest.fixture
def rows(spark):
    schema = "fmp string, sector_use string, management_category string, regulation_id bigint"
    return create_df(
        spark,
        [(*case[:3], record_id) for case in SLICES[::-1] for record_id in case[3]],
        schema,
    )


def test_report_returns_counts_labels_and_geometry_in_display_order(rows):
    report = category_report(rows).collect()
    assert [(*row[:5], row.labels, row.panel, row.ymin) for row in report] == [
        case[:3] + case[4:] for case in SLICES
    ]
    for row in report:
        assert row.theta_end - row.theta_start == pytest.approx(math.tau * row.perc)
        assert row.theta_label == pytest.approx((row.theta_start + row.theta_end) / 2)


@pytest.mark.parametrize(
    "plan, size", [("PLAN A", 4), ("plan a", 0), (None, len(SLICES))]
)
def test_report_filters_by_plan(rows, plan, size):
    assert plan_report(rows, plan).count() == size


def test_chart_bundles_order_slices_bottom_to_top(rows):
    bundles = chart_bundles(rows).orderBy("plan_no").collect()
    assert [(row.title, row.n_panels) for row in bundles] == [
        ("PLAN A", 2),
        ("PLAN B", 2),
        (None, 1),
    ]
    assert [
        (chart_slice.panel, chart_slice.n_below) for chart_slice in bundles[0].slices
    ] == [
        (1, 0),
        (1, 15),
        (2, 0),
        (2, 1),
    ]


def test_percent_labels_match_exact_arithmetic(spark):
    fractions = [
        (count, total) for total in (3, 16, 2000, 4000) for count in range(1, total + 1)
    ]
    for row in add_percent_label(
        create_df(spark, fractions, "nrecs bigint, tot bigint")
    ).collect():
        assert row.labels == f"{round(Fraction(1000 * row.nrecs, row.tot)) / 10:g}%"


def test_report_from_stored_history_matches_report_from_export(
    spark, awkward_dir, tmp_path
):
    history_df = run_build(spark, awkward_dir, str(tmp_path))
    export_df = read_export(spark, awkward_dir).repartition(5)
    assert_same_rows(
        category_report(history_df).toArrow(), category_report(export_df).toArrow()
    )
