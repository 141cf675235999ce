"""Tests for the history build, using single records with hand-computed expected output."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.rows import (
    TYPES,
    ZONES,
    create_df,
    create_history_df,
    make_record,
    collect_tuples,
)
from tidebook.operators.cleaning import MISFILED_ZONE, patch_by_key
from tidebook.operators.reshape import split_to_rows
from tidebook.plans.history import build_history
from tidebook.schema import DERIVED_COLUMNS, MissingColumnsError

LATE, EARLY = "11:59:00 PM", "12:01:00 AM"
REOPENING = {"management_category": "TEMPORAL CONTROLS", "management_type": "REOPENING"}


def start_date_fields(year, month, day):
    return {"start_year": year, "start_month": month, "start_day": day}


def end_date_fields(year, month, day):
    return {"end_year": year, "end_month": month, "end_day": day}


# Each case is (record overrides, expected column values). A list holds one value per output row.
CASES = {
    "sound record": (
        {},
        dict(detailed="YES", zone_use="AREA 1", vol=85, page=100, status_type="SIMPLE")
        | dict(
            adjustment=0,
            reg_removed=0,
            general=0,
            start_date=date(2020, 1, 15),
            end_date=None,
        ),
    ),
    "padded, trailed and impossible dates": (
        dict(effective_date=" 01/05/2020 0:00", ineffective_date="2/30/2021"),
        dict(effective_date=date(2020, 1, 5), ineffective_date=None),
    ),
    "short year and year zero": (
        dict(effective_date="1/5/20", ineffective_date="1/5/0000"),
        dict(effective_date=None, ineffective_date=None),
    ),
    "wrapped code": (dict(species_itis='="\t0123"'), dict(species_itis="0123")),
    "empty code, but a space": (
        dict(species_itis='=""', value=" "),
        dict(species_itis=None, value=" "),
    ),
    "one suffix": (
        dict(fr_citation="85 FR 100 B"),
        dict(fr_citation="85 FR 100", page=100),
    ),
    "two suffixes": (
        dict(fr_citation="85 FR 100 A B"),
        dict(fr_citation="85 FR 100 B", page=None),
    ),
    "misfiled zone": (
        dict(regulation_id=11538),
        dict(zone=MISFILED_ZONE, zone_use=None),
    ),
    "all sectors and two namings": (
        dict(sector="ALL", species_group="GROUP Y"),
        dict(
            sector_use=["COMMERCIAL"] * 2 + ["RECREATIONAL"] * 2,
            o_common_name=["SPECIES X"] * 4,
        )
        | dict(spp_type=["COMMON_NAME"] * 2 + ["SPECIES_GROUP"] * 2),
    ),
    "pooled limit": (
        dict(sector="ALL", management_category="CATCH LIMITS"),
        dict(sector_use="ALL"),
    ),
    "all without a category": (
        dict(sector="ALL", management_category=""),
        dict(sector_use="ALL"),
    ),
    "hyphenated sector": (dict(sector="FOR-HIRE"), dict(sector_use=["FOR", "HIRE"])),
    "sector with a space": (dict(sector="CÔTIER. "), dict(sector_use=["", "CÔTIER."])),
    "no sector": (dict(sector=""), dict(sector_use=None)),
    "no species": (dict(common_name=""), dict(spp_name=[])),
    "unlisted keys": (
        dict(management_type="ODD", zone="NOWHERE"),
        dict(detailed=None, zone_use=None),
    ),
    "no zone": (dict(zone=""), dict(zone=None, zone_use="UNSPECIFIED")),
    "zone keeps its name": (dict(zone="SOUTH BANK"), dict(zone_use="SOUTH BANK")),
    "zone's new name unknown": (dict(zone="LOST BANK"), dict(zone_use=None)),
    "adjustment": (
        dict(management_type="BAG LIMIT ADJUSTMENT"),
        dict(adjustment=1, management_type_use="BAG LIMIT"),
    ),
    "brief reopening": (
        REOPENING | dict(ineffective_date="6/30/2020"),
        dict(adjustment=1, management_type_use="CLOSURE", value="OPEN"),
    ),
    "reopening to year's end": (
        REOPENING | dict(ineffective_date="12/31/2020"),
        dict(adjustment=0),
    ),
    "closure": (
        dict(management_type="CLOSURE", value=""),
        dict(value="CLOSE", general=0),
    ),
    "nothing filled in": (
        dict(management_status="", value="", effective_date=""),
        dict(management_status_use="ONCE", general=1, reg_removed=0),
    ),
    "unknown status": (
        dict(management_status="IRREGULAR"),
        dict(status_type="COMPLEX", complex=1),
    ),
    "removal": (
        dict(ineffective_date="1/15/2020", end_time=EARLY),
        dict(reg_removed=1, start_date=date(2020, 1, 15), end_date=date(2020, 1, 14)),
    ),
    "start is raised, then moved": (
        start_date_fields(2020, 1, 1) | dict(start_time=LATE),
        dict(start_date=date(2020, 1, 16), start_day_use=2),
    ),
    "start at the year's last minute": (
        start_date_fields(2020, 12, 31)
        | dict(start_time=LATE, start_day_of_week="SUNDAY"),
        dict(start_date=date(2021, 1, 1), start_day_use=32, start_time_use=None)
        | dict(start_day_of_week_use="MONDAY"),
    ),
    "parts that form no date": (
        start_date_fields(2020, 2, 30)
        | end_date_fields(2020, 4, 31)
        | dict(ineffective_date="6/30/2020"),
        dict(start_date=None, end_date=None),
    ),
    "parts at the limits of their type": (
        start_date_fields(1, 1, 2**31 - 1)
        | end_date_fields(-(2**31), 1, 1)
        | dict(start_time=LATE, end_time=EARLY),
        dict(start_date=None, start_day_use=None, end_date=None, end_year_use=None),
    ),
    "season ignores its year": (
        start_date_fields(2020, 3, 1)
        | dict(management_status="SEASONAL", start_day_of_week="Mon"),
        dict(
            status_type="RECURRING",
            start_date=date(2020, 1, 15),
            start_day_of_week=None,
        ),
    ),
    "end as a leap March begins": (
        end_date_fields(2020, 3, 1) | dict(end_time=EARLY, end_day_of_week="SUNDAY"),
        dict(
            end_date=date(2020, 2, 29),
            end_day_use=29,
            end_month_use=2,
            end_time_use=None,
        )
        | dict(end_day_of_week_use="SUNDAY"),
    ),
    "end at New Year": (
        end_date_fields(2021, 1, 1) | dict(end_time=EARLY),
        dict(
            end_date=date(2020, 12, 31),
            end_day_use=31,
            end_month_use=12,
            end_year_use=2020,
        ),
    ),
    "end is capped, then moved": (
        end_date_fields(2021, 8, 9)
        | dict(end_time=EARLY, end_day_of_week="MONDAY", ineffective_date="6/30/2020"),
        dict(
            end_date=date(2020, 6, 29), end_year_use=2021, end_day_of_week_use="SUNDAY"
        ),
    ),
    "season to the turn of a month": (
        end_date_fields(None, 5, 1)
        | dict(management_status="SEASONAL", end_time=EARLY),
        dict(end_date=None, end_day_use=1, end_month_use=5, end_time_use=EARLY),
    ),
    "season that lapses": (
        end_date_fields(None, 5, 15)
        | dict(
            management_status="SEASONAL", end_time=EARLY, ineffective_date="10/1/2022"
        ),
        dict(
            end_date=date(2022, 9, 30),
            end_day_use=30,
            end_month_use=9,
            end_time_use=None,
        ),
    ),
    "weekly without an end day": (
        dict(
            management_status="WEEKLY RECURRING",
            end_time=EARLY,
            end_day_of_week="MONDAY",
        ),
        dict(end_day_of_week_use="MONDAY", end_time_use=None),
    ),
    "end in the last minute": (
        dict(end_time=LATE, ineffective_date="6/30/2020"),
        dict(end_date=date(2020, 6, 30), end_time_use=None),
    ),
    "end in the evening": (
        dict(end_time="06:00:00 PM"),
        dict(end_time_use="06:00:00 PM"),
    ),
}


@pytest.fixture(scope="module")
def rows_by_case(spark):
    records = [
        make_record(notes=case, **overrides) for case, (overrides, _) in CASES.items()
    ]
    grouped = defaultdict(list)
    for row in create_history_df(spark, records).collect():
        grouped[row.notes].append(row)
    return grouped


@pytest.fixture
def lookups(spark):
    return create_df(spark, TYPES, "management_types"), create_df(
        spark, ZONES, "zone_names"
    )


@pytest.mark.parametrize("case", CASES)
def test_single_record(rows_by_case, case):
    for column, expected in CASES[case][1].items():
        values = sorted(row[column] for row in rows_by_case[case])
        assert values == (
            expected if isinstance(expected, list) else [expected]
        ), column


def test_duplicate_zone_lookup_key_fans_out_records(spark):
    history_df = create_history_df(
        spark,
        [make_record(), make_record()],
        [("NORTH BANK", "A"), ("NORTH BANK", "B")],
    )
    assert collect_tuples(history_df, "zone_use") == [("A",), ("A",), ("B",), ("B",)]


def test_error_lists_all_missing_columns(spark, lookups):
    with pytest.raises(MissingColumnsError, match="sector, end_time$"):
        build_history(
            create_df(spark, [make_record()]).drop("end_time", "sector"), *lookups
        )


def test_extra_columns_pass_through_regardless_of_name(spark, lookups):
    records_df = create_df(spark, [make_record()]).withColumns(
        {"Desk No.": lit("4"), "remark": lit("")}
    )
    history_df = build_history(
        records_df.toDF(*map(str.upper, records_df.columns)), *lookups
    )
    assert history_df.columns[-len(DERIVED_COLUMNS) - 2 :] == [
        "desk no.",
        "remark",
        *DERIVED_COLUMNS,
    ]
    assert collect_tuples(history_df, "`desk no.`", "remark") == [("4", None)]


def test_patch_and_split_work_on_arbitrary_columns(spark):
    df = create_df(spark, [(1, "a;b"), (2, None), (None, "c")], "key int, gear string")
    exploded_df = split_to_rows(
        patch_by_key(df, "key", [2], "gear", "x-y"), "gear", ";"
    )
    assert collect_tuples(exploded_df) == [(None, "c"), (1, "a"), (1, "b"), (2, "x-y")]
