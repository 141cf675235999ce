"""Timeline tests with hand-calculated expected results."""

from datetime import date

from tests.rows import (
    create_history_df,
    collect_with_day_of_month,
    rule,
    collect_tuples,
)
from tidebook.timelines import queries
from tidebook.timelines.in_force import rules_in_force
from tidebook.timelines.values import build_value_periods

MONTH_END = date(2020, 1, 31)
ADJUSTMENT = "BAG LIMIT ADJUSTMENT"


def test_previous_value_resumes_after_adjustment_ends(spark):
    records = [
        rule(1, 1),
        rule(2, 5, 20, management_type=ADJUSTMENT),
        rule(3, 10, 12, management_type=ADJUSTMENT),
    ]
    periods_df = build_value_periods(create_history_df(spark, records), MONTH_END)
    assert collect_with_day_of_month(periods_df, "first_day", "last_day", "value") == [
        (1, 4, "1"),
        (5, 9, "2"),
        (10, 12, "3"),
        (13, 20, "2"),
        (21, 31, "1"),
    ]


def test_rules_in_force_on_given_date(spark):
    history_df = create_history_df(
        spark, [rule(1, 1, 9), rule(2, 2, 10), rule(3, 10), rule(4, 11)]
    )
    in_force_df = rules_in_force(history_df, date(2020, 1, 10))
    assert collect_tuples(in_force_df, "regulation_id", "is_newest") == [
        (2, False),
        (3, True),
    ]
