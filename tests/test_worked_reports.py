"""Tests for the built-in reports and checks, using small inputs and hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.rows import (
    ZONES,
    make_change,
    collect_with_day_of_month,
    make_record,
    rule,
    collect_tuples,
)


def make_record_with_id(record_id, **overrides):
    return make_record(regulation_id=record_id, **overrides)


def test_type_report(run):
    types = ["BAG LIMIT", "BAG LIMIT ADJUSTMENT", "REOPENING", "NET RULE"]
    records = [
        make_record_with_id(record_id, management_type=type_name)
        for record_id, type_name in zip([1, 2, 2, None], types)
    ]
    records += [make_record_with_id(9, common_name="")]
    assert [row[2:] for row in collect_tuples(run("type_report", records))] == [
        ("BAG LIMIT", 2, 2, 4, 0.5),
        ("CLOSURE", 1, 1, 4, 0.25),
        ("NET RULE", 1, 0, 4, 0.25),
    ]


def test_category_trend(run):
    later_date = {"effective_date": "6/1/2022"}
    records = [
        make_record_with_id(1),
        make_record_with_id(1),
        make_record_with_id(2, **later_date),
        make_record_with_id(4, effective_date="soon"),
    ]
    records += [make_record_with_id(3, management_category="OTHER", **later_date)]
    assert [row[1:] for row in collect_tuples(run("category_trend", records))] == [
        ("EFFORT LIMITS", 2020, 1, 1.0, 1),
        ("EFFORT LIMITS", 2021, 0, None, 1),
        ("EFFORT LIMITS", 2022, 1, 0.5, 2),
        ("OTHER", 2020, 0, 0.0, 0),
        ("OTHER", 2021, 0, None, 0),
        ("OTHER", 2022, 1, 0.5, 1),
    ]


def test_regulation_totals(run):
    records = [make_record_with_id(1, sector="ALL", management_category="C")]
    records += [make_record_with_id(2, management_category="")]
    rows = collect_tuples(run("regulation_totals", records))
    plan_totals = [
        (0, "COMMERCIAL", None, 1),
        (0, "COMMERCIAL", "C", 1),
        (0, "RECREATIONAL", "C", 1),
        (1, "COMMERCIAL", None, 2),
        (1, "RECREATIONAL", None, 1),
        (2, None, None, 1),
        (2, None, "C", 1),
        (3, None, None, 2),
    ]
    assert rows[:8] == [
        (grouping_id, "PLAN A", *rest) for grouping_id, *rest in plan_totals
    ]
    assert rows[8:] == [
        (grouping_id + 4, None, *rest) for grouping_id, *rest in plan_totals
    ]


def test_zone_class_report(run):
    # The mis-encoded (mojibake) zone name is synthetic test data.
    classes = [("9Â° REEF ", "LOCAL"), ("9° REEF", "PROTECTED"), ("AREA 1", "LOCAL")]
    classes += [(None, "LOCAL")]
    records = [
        make_record_with_id(1),
        make_record_with_id(2, zone="9° REEF"),
        make_record_with_id(3, zone="UNLISTED"),
    ]
    zones = [*ZONES, ("9° REEF", "")]
    assert collect_tuples(
        run("zone_class_report", records, zone_names=zones, zone_classes=classes)
    ) == [
        ("PLAN A", "LOCAL", 2, 2, 0.5),
        ("PLAN A", "PROTECTED", 1, 1, 0.25),
        ("PLAN A", "UNCLASSED", 1, 0, 0.25),
    ]


def test_notice_summary(run):
    records = [
        rule(1, 9),
        rule(2, 3, fr_citation="85 FR 0100 B", fmp="PLAN B", common_name=""),
    ]
    records += [make_record_with_id(None, fr_citation="86 FR 1", effective_date="")]
    records += [make_record(fr_citation="PENDING")]
    assert collect_tuples(run("notice_summary", records)) == [
        (85, 100, 2, 2, 1, 1, date(2020, 1, 3), date(2020, 1, 9)),
        (86, 1, 0, 1, 1, 1, None, None),
    ]


def test_sector_comparison(run):
    records = [
        make_record_with_id(1, sector="ALL"),
        make_record_with_id(2),
        make_record_with_id(2, sector="RECREATIONAL"),
    ]
    records += [
        make_record_with_id(4, sector="RECREATIONAL/FOR-HIRE"),
        make_record_with_id(5, sector=""),
        make_record_with_id(None),
    ]
    records += [
        make_record_with_id(3),
        make_record_with_id(6, sector="ALL", management_category="CATCH LIMITS"),
    ]
    assert collect_tuples(run("sector_comparison", records)) == [
        ("PLAN A", "SPECIES X", 2, 1, 1, 2)
    ]


def test_top_species(run):
    records = [make_record_with_id(1, common_name=letter) for letter in "KJIHGFEDCBA"]
    records += [
        make_record_with_id(
            2, common_name="K", management_type="CLOSURE", zone="SOUTH BANK"
        )
    ]
    assert [row[1:] for row in collect_tuples(run("top_species", records))] == [
        (1, "K", 2, 1, 2, 1.0),
        *((rank, letter, 1, 0, 1, 0.5) for rank, letter in enumerate("ABCDEFGHI", 2)),
    ]


def test_species_inherited_rules(run):
    records = [
        make_record_with_id(1, species_group="G"),
        make_record_with_id(2, common_name="Y", species_aggregate="G"),
    ]
    records += [
        make_record_with_id(record_id, common_name="", species_group="G")
        for record_id in (1, 3, 4)
    ]
    records += [make_record_with_id(5, common_name="", species_group="G", fmp="PLAN B")]
    result_df = run("species_inherited_rules", records)
    assert collect_tuples(
        result_df, "common_name", "n_direct", "n_inherited", "n_total"
    ) == [
        ("SPECIES X", 1, 2, 3),
        ("Y", 1, 0, 1),
    ]


def test_rule_survival(run):
    records = [rule(1, 1, 3), rule(1, 1, 3), rule(2, 1, 11), rule(3, 1), rule(4, 5, 5)]
    records += [
        make_record_with_id(5, effective_date="12/11/2024", ineffective_date="1/1/2025")
    ]
    rows = collect_tuples(
        run("rule_survival", records), "age_days", "n_at_risk", "n_lapsed", "survival"
    )
    assert rows == [(2, 4, 1, pytest.approx(0.75)), (10, 2, 1, pytest.approx(0.375))]


def test_export_diff(run):
    changes = [
        make_change(1, "UPDATE", 1, notes=None),
        make_change(2, "UPDATE", 1, regulation_id=2, zone="ELSEWHERE"),
        make_change(3, "DELETE", 2, regulation_id=3),
        make_change(4, "UPDATE", 1, regulation_id=3),
        make_change(5, "UPDATE", 1, regulation_id=4),
        make_change(6, "DELETE", 1, regulation_id=5),
    ]
    records = [
        make_record_with_id(1),
        make_record_with_id(2),
        make_record_with_id(2, value="6"),
        make_record_with_id(3),
    ]
    assert collect_tuples(run("export_diff", records, regulation_changes=changes)) == [
        (2, "changed", "value,zone", 2),
        (3, "removed", None, 3),
        (4, "added", None, 5),
    ]


def test_zone_fix_status(run):
    tickets = [
        (1, "OLD"),
        (1, "NORTH BANK"),
        (1, ""),
        (2, "NORTH BANK"),
        (9, "ANY"),
        (9, None),
    ]
    fixes = [
        (ticket_id, *ticket, datetime(2024, 1, 1))
        for ticket_id, ticket in enumerate(tickets)
    ]
    records = [
        make_record_with_id(1),
        make_record_with_id(2),
        make_record_with_id(2, zone=None),
    ]
    result_df = run("zone_fix_status", records, zone_fixes=fixes)
    assert [row[2:] for row in collect_tuples(result_df)] == [
        (1, "superseded"),
        (1, "reflected"),
        (1, "empty"),
        (2, "pending"),
        (0, "unknown_record"),
        (0, "empty"),
    ]


def test_date_rule_audit(run):
    def make_date_fields(prefix, day):
        return {f"{prefix}_year": 2020, f"{prefix}_month": 1, f"{prefix}_day": day}

    records = [
        rule(1, 10, **make_date_fields("start", 5)),
        rule(2, 10, 20, **make_date_fields("end", 25)),
    ]
    records += [rule(3, 10, 9)]
    records += [
        rule(4, 10, management_status="SEASONAL", **make_date_fields("start", 5)),
        rule(5, 10, 20),
    ]
    assert collect_with_day_of_month(
        run("date_rule_audit", records).drop("stated_start", "stated_end")
    ) == [
        (1, 10, None, True, False, False),
        (2, 10, 20, False, True, False),
        (3, 10, 9, False, False, True),
    ]


def test_unlisted_lookup_keys(run):
    records = [
        make_record_with_id(record_id, zone="north bank") for record_id in (7, 7, None)
    ]
    records += [make_record_with_id(None, management_type="", zone="")]
    assert collect_tuples(run("unlisted_lookup_keys", records)) == [
        ("type", None, 1, 0, None),
        ("zone", "north bank", 3, 1, 7),
    ]


def test_zone_lookup_conflicts(run):
    zones = [
        ("A", ""),
        ("A", "A"),
        ("A", None),
        (None, "X"),
        (None, "X"),
        ("", "X"),
        ("", "Y"),
    ]
    records = [make_record(zone=zone) for zone in ("A", "A", "", "B")]
    assert collect_tuples(
        run("zone_lookup_conflicts", records, zone_names=[*zones, ("B", "")])
    ) == [
        (None, 2, 1, 1, 1),
        ("", 2, 2, 0, 0),
        ("A", 3, 2, 2, 4),
    ]


def test_category_mismatches(run):
    def make_categorized_record(type_name, category, sector="ALL"):
        return make_record(
            management_type=type_name, management_category=category, sector=sector
        )

    records = [
        make_categorized_record("QUOTA", ""),
        make_categorized_record("QUOTA", "Catch Limits"),
        make_categorized_record("QUOTA", "CATCH LIMITS"),
    ]
    records += [
        make_categorized_record("NET RULE", ""),
        make_categorized_record("NET RULE", None, "COMMERCIAL"),
        make_categorized_record("OTHER", ""),
    ]
    assert collect_tuples(run("category_mismatches", records)) == [
        ("NET RULE", None, "GEAR RULES", 2, 1),
        ("QUOTA", None, "CATCH LIMITS", 1, 0),
        ("QUOTA", "Catch Limits", "CATCH LIMITS", 1, 1),
    ]


def test_build_reconciliation(run):
    records = [
        make_record(sector="ALL", species_group="G"),
        make_record(common_name=""),
        make_record(zone="NEW"),
    ]
    records += [
        make_record(fmp="", common_name=None),
        make_record(fmp=None, common_name=None),
    ]
    zones = [("NORTH BANK", "A"), ("NORTH BANK", "B")]
    assert collect_tuples(run("build_reconciliation", records, zone_names=zones)) == [
        (None, 2, 2, 2, 0, 0),
        ("PLAN A", 3, 1, 4, 5, 9),
    ]


def test_name_spelling_variants(run):
    groups = ["A—B c", "A—B c", "A-B C", " a-b\tc", "ALONE", " ", "  "]
    records = [make_record(species_group=name) for name in groups] + [
        make_record(species_aggregate="alone")
    ]
    assert collect_tuples(run("name_spelling_variants", records)) == [
        ("species_group", " a-b\tc", "A-B C", 1, "A—B c"),
        ("species_group", "A-B C", "A-B C", 1, "A—B c"),
        ("species_group", "A—B c", "A-B C", 2, "A—B c"),
    ]
