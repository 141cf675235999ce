"""Tests for the built-in timeline queries, using small inputs and hand-calculated results."""

from datetime import date

import pytest

from tests.rows import (
    make_change,
    collect_with_day_of_month,
    make_record,
    rule,
    collect_tuples,
)

ADJUSTMENT = {"management_type": "BAG LIMIT ADJUSTMENT"}
CLOSURE = {"management_type": "CLOSURE"}
REOPENING = {"management_type": "REOPENING"}


def between(start_date, end_date, **overrides):
    return make_record(
        effective_date=start_date, ineffective_date=end_date, **overrides
    )


def collect_as_strings(df, *columns):
    return [tuple(map(str, row)) for row in collect_tuples(df, *columns)]


def test_adjustment_baselines(run):
    rules = [rule(1, 5), rule(2, 11, 20)]
    rules += [rule(3, 1, 4, **ADJUSTMENT), rule(4, 10, 19, **ADJUSTMENT)]
    rules += [
        rule(5, 11, 20, **ADJUSTMENT),
        rule(6, 20, **ADJUSTMENT),
        rule(6, 20, **ADJUSTMENT),
    ]
    assert collect_tuples(
        run("adjustment_baselines", rules), "regulation_id", "base_id", "reverts_to"
    ) == [
        (3, None, "1"),
        (4, 1, "2"),
        (5, 2, None),
        (6, 2, None),
    ]


def test_yearly_limits(run):
    rules = [
        between("12/30/2019", "1/10/2020", value="10"),
        rule(20, 3, 4, **ADJUSTMENT),
    ]
    assert [row[7:] for row in collect_tuples(run("yearly_limits", rules))] == [
        (2019, 2, 0, 10, 10, 10),
        (2020, 10, 2, 10, 20, 12),
    ]


def test_same_day_conflicts(run):
    rules = [
        rule(1, 1),
        rule(1, 1),
        rule(2, 1),
        rule(None, 1),
        rule(3, 1, **ADJUSTMENT),
    ]
    rules += [rule(4, 5), rule(5, 5, 5), rule(6, 5, value="4")]
    rules += [rule(7, 9, **CLOSURE), rule(8, 9, **REOPENING)]
    columns = ("start_date", "n_values", "n_regulations", "first_id", "last_id")
    result_df = run("same_day_conflicts", rules)
    assert collect_with_day_of_month(result_df, *columns) == [
        (1, 3, 2, 1, 2),
        (9, 2, 2, 7, 8),
    ]


def test_rule_overlaps(run):
    rules = [rule(1, 1, 4), rule(2, 5, 10), rule(3, 10), rule(3, 10), rule(4, 20, 21)]
    result_df = run("rule_overlaps", [*rules, rule(5, 7, 7)])
    assert collect_tuples(result_df, "regulation_id", "n_overlaps") == [
        (2, 1),
        (3, 2),
        (4, 1),
    ]


def test_coverage_gaps(run):
    rules = [
        rule(1, 1, 10),
        rule(2, 2, 3),
        rule(3, 11, 12),
        rule(4, 14, 14),
        rule(5, 16),
    ]
    result_df = run("coverage_gaps", [*rules, rule(6, 20, 21), rule(7, 25, 26)])
    assert collect_with_day_of_month(result_df, "gap_from", "gap_to", "n_days") == [
        (13, 15, 3)
    ]


def test_in_force_by_month(run):
    rules = [between("1/2/2020", "3/1/2020"), between("2/1/2020", "2/20/2020")]
    rules += [
        between("3/1/2020", "3/31/2020", regulation_id=2),
        make_record(regulation_id=None),
    ]
    rules += [between("11/2/2024", "", regulation_id=3)]
    assert collect_as_strings(
        run("in_force_by_month", rules), "month_start", "n_regulations"
    ) == [
        ("2020-02-01", "1"),
        ("2020-03-01", "2"),
        ("2024-12-01", "1"),
    ]


def test_closure_periods(run):
    rules = [
        rule(1, 1, 10, **CLOSURE),
        rule(2, 4, 6, **REOPENING),
        rule(3, 11, 12, **CLOSURE),
    ]
    rules += [rule(4, 20, 22, **CLOSURE), rule(4, 20, 25, **REOPENING)]
    rules += [rule(5, 27, management_status="DAILY", **CLOSURE)]
    assert collect_with_day_of_month(
        run("closure_periods", rules), "closed_from", "closed_to", "n_days"
    ) == [
        (1, 3, 3),
        (7, 12, 6),
        (20, 22, 3),
    ]


def test_closed_days_by_year(run):
    rules = [
        between("12/30/2023", "1/3/2024", **CLOSURE),
        between("12/10/2024", "", **CLOSURE),
    ]
    assert [row[5:] for row in collect_tuples(run("closed_days_by_year", rules))] == [
        (2023, 2, 1, 2, date(2023, 12, 30), 2 / 365),
        (2024, 10, 2, 7, date(2024, 1, 1), 10 / 351),
    ]


def test_restated_periods(run):
    def make_rule_change(change_id, op, record, hour=1):
        return make_change(change_id, op, hour, **record)

    rules = [rule(1, 1, 10), rule(2, 3, 4, value="1", **ADJUSTMENT)]
    rules += [rule(3, 15, 20), rule(4, 25, 28)]
    changes = [
        make_rule_change(1, "DELETE", rule(2, 1)),
        make_rule_change(2, "UPDATE", rule(3, 18, 22, value_units="KG")),
        make_rule_change(3, "UPDATE", rule(3, 1), hour=0),
        make_rule_change(4, "UPDATE", rule(4, 25, 28, zone="SOUTH BANK")),
    ]
    result_df = run("restated_periods", rules, regulation_changes=changes * 2)
    columns = (
        "zone_use",
        "first_day",
        "last_day",
        "n_days",
        "kind",
        "old_value",
        "new_units",
    )
    assert collect_with_day_of_month(result_df, *columns) == [
        ("AREA 1", 15, 17, 3, "removed", "3", None),
        ("AREA 1", 18, 20, 3, "changed", "3", "KG"),
        ("AREA 1", 21, 22, 2, "added", None, "KG"),
        ("AREA 1", 25, 28, 4, "removed", "4", None),
        ("SOUTH BANK", 25, 28, 4, "added", None, None),
    ]
