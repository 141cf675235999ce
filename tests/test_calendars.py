"""Tests for the fishery calendar, using handwritten cases and a minute-level reference."""

import random
from calendar import monthrange
from datetime import date, datetime, timedelta

import numpy as np

from tests.rows import create_history_df, make_record, collect_tuples
from tidebook.functions.dates import WEEKDAYS
from tidebook.timelines.calendars import fishery_calendar, season_lengths

ORIGIN = date(2023, 1, 1)
AS_OF = date(2024, 12, 16)
DAYS = (AS_OF - ORIGIN).days + 1
TIMES = [
    "",
    "11:59:00 PM",
    "12:01:00 AM",
    "06:00:00 AM",
    "12:00:00 PM",
    "06:30:00 PM",
    "dusk",
]


def make_closure(**overrides):
    return make_record(
        **{"management_type": "CLOSURE", "effective_date": "12/1/2024"} | overrides
    )


def test_reopening_overrides_nightly_and_weekend_closures(spark):
    records = [
        make_closure(
            management_status="DAILY", start_time="06:00:00 PM", end_time="06:00:00 AM"
        ),
        make_closure(
            management_status="WEEKLY RECURRING",
            start_day_of_week="SATURDAY",
            end_day_of_week="SUNDAY",
        ),
        make_closure(management_status="ON TRIGGER"),
        make_closure(
            management_type="REOPENING",
            effective_date="12/10/2024",
            start_time="12:00:00 PM",
            ineffective_date="12/15/2024",
            end_time="12:01:00 am",
        ),
    ]
    rows = collect_tuples(
        fishery_calendar(create_history_df(spark, records)),
        "first_day",
        "last_day",
        "status",
        "closed_hours",
    )
    assert [(first.day, last.day, *rest) for first, last, *rest in rows] == [
        (1, 1, "CLOSED", "00:00-24:00"),
        (2, 6, "PARTLY CLOSED", "00:00-06:00,18:00-24:00"),
        (7, 8, "CLOSED", "00:00-24:00"),
        (9, 9, "PARTLY CLOSED", "00:00-06:00,18:00-24:00"),
        (10, 10, "PARTLY CLOSED", "00:00-06:00"),
        (11, 14, "OPEN", ""),
        (15, 15, "CLOSED", "00:00-24:00"),
        (16, 16, "PARTLY CLOSED", "00:00-06:00,18:00-24:00"),
    ]


def test_start_and_end_times_apply_only_on_specified_days(spark):
    midnight_times = {"start_time": "11:59:00 PM", "end_time": "12:01:00 AM"}
    records = [
        make_closure(
            common_name="WEEKENDS",
            management_status="WEEKLY RECURRING",
            start_day_of_week="FRIDAY",
            end_day_of_week="MONDAY",
            effective_date="12/10/2024",
            **midnight_times,
        ),
        make_closure(
            common_name="NO TIME AT ALL", management_status="DAILY", **midnight_times
        ),
        make_closure(
            common_name="BACKDATED",
            ineffective_date="12/5/2024",
            **{
                "start_year": 2024,
                "start_month": 11,
                "start_day": 1,
                "start_time": "06:00:00 PM",
            },
            **{
                "end_year": 2024,
                "end_month": 12,
                "end_day": 9,
                "end_time": "06:00:00 AM",
            },
        ),
    ]
    calendar_df = fishery_calendar(create_history_df(spark, records))
    assert collect_tuples(
        calendar_df.selectExpr("spp_name", "day(first_day)", "day(last_day)", "status")
    ) == [
        ("BACKDATED", 1, 5, "CLOSED"),
        ("BACKDATED", 6, 16, "OPEN"),
        ("WEEKENDS", 14, 15, "CLOSED"),
        ("WEEKENDS", 16, 16, "OPEN"),
    ]


def test_season_lengths_counts_full_and_partial_days_per_year(spark):
    cross_year_closure = make_closure(
        effective_date="12/30/2023",
        start_time="12:00:00 PM",
        ineffective_date="1/31/2024",
    )
    rules_df = create_history_df(
        spark, [cross_year_closure, make_closure(ineffective_date="12/2/2024")]
    )
    assert [row[5:] for row in collect_tuples(season_lengths(rules_df, AS_OF))] == [
        (2023, 0, 1, 1, 12.0, 0),
        (2024, 318, 0, 33, 318 * 24.0, 304),
    ]


def test_calendar_matches_minute_level_reference(spark):
    rng = random.Random(2)
    rules_df = create_history_df(
        spark, [make_random_rule(rng, rule_id) for rule_id in range(300)]
    )
    expected = {}
    for rule in sorted(
        rules_df.filter("reg_removed = 0").collect(),
        key=lambda row: (row.start_date, row.regulation_id),
    ):
        closed_mask = expected.setdefault(rule.spp_name, np.zeros((DAYS, 1440), bool))
        closed_mask[covered_minutes(rule)] = rule.management_type == "CLOSURE"

    actual = {name: np.zeros((DAYS, 1440), bool) for name in expected}
    last_run_by_species = {}
    for run in fishery_calendar(rules_df, AS_OF).orderBy("first_day").collect():
        if prev_run := last_run_by_species.get(run.spp_name):
            assert run.first_day == prev_run.last_day + timedelta(1)
            assert run.closed_hours != prev_run.closed_hours
        last_run_by_species[run.spp_name] = run
        run_mask = actual[run.spp_name][
            offset(run.first_day) : offset(run.last_day) + 1
        ]
        for time_range in filter(None, run.closed_hours.split(",")):
            start_minute, end_minute = (
                int(time[:2]) * 60 + int(time[3:]) for time in time_range.split("-")
            )
            run_mask[:, start_minute:end_minute] = True
        assert run_mask.sum() == run.n_days * run.closed_minutes
    assert {run.last_day for run in last_run_by_species.values()} == {AS_OF}
    for name, closed_mask in expected.items():
        assert (actual[name] == closed_mask).all(), name


def make_random_rule(rng, rule_id):
    effective_date = ORIGIN + timedelta(rng.randrange(DAYS + 10))
    ineffective_date = effective_date + timedelta(rng.choice([-1, 0, 1, 2, 40, 400]))
    return make_closure(
        regulation_id=rule_id,
        common_name=f"SPECIES {rng.randrange(40)}",
        management_type=rng.choice(["CLOSURE", "CLOSURE", "REOPENING"]),
        management_status=rng.choice(
            ["ONCE", "SEASONAL", "MONTHLY RECURRING", "WEEKLY RECURRING", "DAILY"]
        ),
        effective_date=f"{effective_date:%m/%d/%Y}",
        ineffective_date=rng.choice(["", f"{ineffective_date:%m/%d/%Y}"]),
        **{
            f"{bound}_day": rng.choice([1, 2, 15, 29, 31]) for bound in ("start", "end")
        },
        **{f"{bound}_month": rng.choice([1, 2, 7, 12]) for bound in ("start", "end")},
        **{f"{bound}_time": rng.choice(TIMES) for bound in ("start", "end")},
        **{f"{bound}_day_of_week": rng.choice(WEEKDAYS) for bound in ("start", "end")},
    )


def offset(day):
    return (day - ORIGIN).days


def minute(time_str, default):
    if time_str in (None, "dusk"):
        return default
    time = datetime.strptime(time_str, "%I:%M:%S %p")
    return time.hour * 60 + time.minute


def covered_minutes(rule):
    """Return a mask of the minutes a rule covers, treating 23:59 and 00:01 as midnight."""
    mask = np.zeros((DAYS, 1440), bool)
    raw_minutes = minute(rule.start_time, 0), minute(rule.end_time, 1440)
    start_minute, end_minute = ({1: 0, 1439: 1440}.get(m, m) for m in raw_minutes)
    for first, last in stretches(rule, ends_earlier=raw_minutes[1] <= raw_minutes[0]):
        mask.flat[
            max(first * 1440 + start_minute, 0) : max(last * 1440 + end_minute, 0)
        ] = True
    mask[: offset(rule.effective_date)] = False
    mask[offset(rule.ineffective_date or AS_OF) + 1 :] = False
    return mask


def stretches(rule, ends_earlier):
    """Yield each occurrence's start and end day offsets, not clipped to the effective period."""
    months = [(year, month) for year in range(2022, 2026) for month in range(1, 13)]
    if rule.management_status == "ONCE":
        yield offset(rule.effective_date), offset(rule.ineffective_date or date.max)
    elif rule.management_status == "DAILY":
        for first in range(-1, DAYS):
            yield first, first + ends_earlier
    elif rule.management_status == "WEEKLY RECURRING":
        start_dow = WEEKDAYS.index(rule.start_day_of_week)
        end_dow = WEEKDAYS.index(rule.end_day_of_week)
        for first in range(start_dow - ORIGIN.weekday() - 14, DAYS, 7):
            yield first, first + ((end_dow - start_dow) % 7 or 7 * ends_earlier)
    elif rule.management_status == "MONTHLY RECURRING":
        for start_month, end_month in zip(
            months, months[rule.end_day < rule.start_day :]
        ):
            first = date(*start_month, min(rule.start_day, monthrange(*start_month)[1]))
            last = date(*end_month, min(rule.end_day, monthrange(*end_month)[1]))
            yield offset(first), offset(last)
    elif rule.management_status == "SEASONAL":
        start = (rule.start_month, rule.start_day)
        end = (rule.end_month, rule.end_day)
        for year in range(2022, 2025):
            first, last = (year, *start), (year + (end < start), *end)
            if all(
                day <= monthrange(year, month)[1] for year, month, day in (first, last)
            ):
                yield offset(date(*first)), offset(date(*last))
