"""Tests for record versioning, point-in-time counts and zone fixes, using handwritten cases."""

from datetime import date, datetime

from tests.rows import make_change, create_df, make_record, collect_tuples
from tidebook.changes.as_known import compute_point_in_time_counts
from tidebook.changes.versions import build_record_versions
from tidebook.changes.zone_fixes import apply_zone_fixes

HOURS_PER_DAY = 24


def create_changes_df(spark, *changes):
    return create_df(spark, changes, "regulation_changes")


def test_version_numbering_handles_deletes_and_timestamp_ties(spark):
    reinsert = make_change(9, "INSERT", 3)
    changes_df = create_changes_df(
        spark,
        reinsert,
        reinsert,
        make_change(8, "UPDATE", 3),
        make_change(7, "DELETE", 2),
        make_change(10, "UPDATE", 1),
    )
    versions_df = build_record_versions(
        create_df(spark, [make_record()]), changes_df
    ).selectExpr(
        "version_no",
        "change_id",
        "hour(held_from) AS since",
        "hour(held_until) AS until",
    )
    assert collect_tuples(versions_df) == [
        (0, None, None, 1),
        (1, 10, 1, 2),
        (2, 8, 3, 3),
        (3, 9, 3, None),
    ]


def test_late_changes_affect_only_later_reports_and_stale_changes_are_ignored(spark):
    changes_df = create_changes_df(
        spark,
        make_change(1, "UPDATE", 5, management_category="MOVED"),
        make_change(
            2, "UPDATE", 1, late_hours=40 * HOURS_PER_DAY, management_category="STALE"
        ),
        make_change(3, "DELETE", 1, late_hours=100 * HOURS_PER_DAY, regulation_id=2),
    )
    counts_df = compute_point_in_time_counts(
        create_df(spark, [make_record(), make_record(regulation_id=2)]), changes_df
    )
    assert collect_tuples(counts_df, "known_on", "management_category", "tot") == [
        (date(2025, 2, 1), "EFFORT LIMITS", 2),
        (date(2025, 2, 1), "MOVED", 2),
        (date(2025, 3, 1), "EFFORT LIMITS", 2),
        (date(2025, 3, 1), "MOVED", 2),
        (date(2025, 5, 1), "MOVED", 1),
    ]


def test_apply_zone_fixes_is_idempotent(spark):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 2, 1)
    fix_rows = [
        (5, 1, "OLD", earlier),
        (6, 1, "NEW", earlier),
        (1, 1, "", later),
        (2, 99, "STRAY", later),
    ]
    fixes_df = create_df(spark, fix_rows, "zone_fixes")
    first_pass_df = apply_zone_fixes(
        create_df(spark, [make_record(), make_record(regulation_id=None, zone="")]),
        fixes_df,
    )
    expected = [(None, "", None), (1, "NEW", 6)]
    for corrected_df in (first_pass_df, apply_zone_fixes(first_pass_df, fixes_df)):
        assert (
            collect_tuples(corrected_df, "regulation_id", "zone", "fix_id") == expected
        )
