"""Random tables drawn from small value sets, so ties, duplicates and bad values often coincide.

All values, including the mojibake and malformed text, are synthetic test data.
"""

import csv
import random
from datetime import date, datetime, timedelta

from tests.rows import TYPES, ZONES, make_change, to_csv_bytes, make_record
from tidebook.functions.dates import WEEKDAYS
from tidebook.schema import RECORD_COLUMNS, REQUIRED_COLUMNS

SKEWED_ID = 7

_DATES = [
    *(
        "12/31/2019",
        "1/1/2020",
        "01/02/2020",
        "2/28/2020",
        "2/29/2020",
        "3/1/2020 0:00",
    ),
    *(" 6/15/2021", "12/31/2021", "1/1/2022", "5/31/2023", "12/1/2024", "12/16/2024"),
    *("12/17/2024", "3/1/2025", "12/31/2099", "1/1/20231"),
]
_INVALID_DATES = [
    "",
    None,
    "2/30/2021",
    "2021-01-01",
    "1/5/20",
    "UNKNOWN",
    "13/1/2020",
    "\t1/1/2020",
]
_TIMES = [
    "",
    "",
    None,
    "11:59:00 PM",
    "12:01:00 AM",
    "06:00:00 AM",
    "06:00:00 PM",
    "11:59 PM",
]
_DAYS = [None, 0, 1, 1, 2, 15, 28, 29, 30, 31, 32]
_MONTHS = [None, 1, 1, 2, 2, 3, 4, 12, 12, 13]
_YEARS = [None, None, None, None, 0, 1969, 2020, 2020, 2021, 2024, 10000]
_WEEKDAYS = [*WEEKDAYS, "", None, "Mon"]
_ZONES = [
    *["NORTH BANK"] * 12,
    "SOUTH BANK",
    "TWIN BANK",
    "REEF 9°",
    "LOST BANK",
    "",
    None,
]
_ZONES += [
    "north  bank ",
    "NORTH BNAK",
    "SOUTH BANKS",
    "ELSEWHERE",
    "ALL WATERS OF THE BAY",
]

_COLUMN_VALUES = {
    "fmp": [
        *["PLAN A"] * 12,
        "LEDGE FISH OF THE KORVATH GULF",
        "Plan A",
        "ÎLE ST. É",
        "",
        None,
    ],
    "sector": [
        *["COMMERCIAL"] * 9,
        *["ALL"] * 4,
        "FOR-HIRE",
        "COMMERCIAL ",
        "CÔTE/MISC.",
        "",
        None,
    ],
    "management_category": [
        "CATCH LIMITS",
        "Catch Limits",
        *["TEMPORAL CONTROLS"] * 2,
        "",
        None,
    ],
    "management_type": [
        *["BAG LIMIT", "BAG LIMIT", "BAG LIMIT ADJUSTMENT", "CLOSURE", "REOPENING"] * 4,
        *(
            "QUOTA",
            "NET RULE",
            "ADJUSTMENT OF X",
            "A ADJUSTMENT ADJUSTMENT",
            "closure",
            "",
            None,
        ),
    ],
    "management_status": [
        *["ONCE", "ONCE", "", None] * 3,
        *(
            "SEASONAL",
            "SEASONAL",
            "WEEKLY RECURRING",
            "MONTHLY RECURRING",
            "DAILY",
            "Once",
        ),
    ],
    "value": [
        *["5"] * 5,
        "5.0",
        "0",
        "1,250",
        "14.5",
        "5.",
        "5\n",
        "SEE NOTES",
        " ",
        "",
        None,
    ],
    "value_units": ["FISH", "FISH", "FISH", "KG", "", None],
    "fr_citation": [
        *(
            "85 FR 100",
            "85 FR 100 A",
            "85 FR 0100 B",
            "85 FR 99",
            "86 FR 5",
            "85 FR 100 A B",
        ),
        *(
            "85 FR 12.5",
            "85FR 7",
            "PENDING",
            " A",
            "+7",
            "85 FR 99999999999",
            "85 FR 1\n",
            "",
            None,
        ),
    ],
    "zone": _ZONES,
    "species_itis": [*[""] * 400, '="012"', "\t012", "12", '=""', "=7", "8", "9", None],
    "common_name": [
        *["SPECIES X"] * 8,
        "Species  X",
        "SPECIES Y",
        "SPECIES Z",
        " ",
        "",
        "",
        None,
    ],
    "species_aggregate": [*[""] * 8, None, "ALL STOCKS", "DEEP—SET"],
    "species_group": [
        *[""] * 8,
        None,
        "DEEP—SET",
        "DEEP-SET",
        "DEEP–SET\N{NO-BREAK SPACE}",
    ],
    "effective_date": _DATES * 4 + _INVALID_DATES,
    "ineffective_date": _DATES + _INVALID_DATES,
    **dict.fromkeys(("start_day", "end_day"), _DAYS),
    **dict.fromkeys(("start_month", "end_month"), _MONTHS),
    **dict.fromkeys(("start_year", "end_year"), _YEARS),
    **dict.fromkeys(("start_time", "end_time"), _TIMES),
    **dict.fromkeys(("start_day_of_week", "end_day_of_week"), _WEEKDAYS),
    "notes": [
        "",
        None,
        'Fines of €5, "at once"',
        "two\r\nlines\n",
        "back\\slash\\",
        " padded\t",
    ],
}

_EXTRA_ZONES = [
    ("TWIN BANK", "AREA 1"),
    ("TWIN BANK", "AREA 2"),
    ("TWIN BANK", "AREA 2"),
    ("REEF 9°", ""),
    ("ALL WATERS OF THE BAY", ""),
    ("AREA 1", "AREA 0"),
    ("AREA 0", "AREA 0"),
    ("RING A", "RING B"),
    ("RING B", "RING A"),
    ("SPOKE", "RING A"),
    (None, None),
]
_CLASSES = [
    ("AREA 1", "LOCAL"),
    ("AREA 1 ", "PROTECTED"),
    ("AREA 1", "LOCAL"),
    ("REEF 9Â°", "GEAR LANE"),
    (None, "LOCAL"),
]


def generate_edge_case_tables(seed: int, num_records: int = 1200) -> dict[str, list]:
    """Generate all input tables. About a third of the records and changes share ``SKEWED_ID``."""
    rng = random.Random(seed)
    records = [_generate_record(rng, num_records) for _ in range(num_records)]
    records += rng.sample(records, 30)
    records += [row | {"regulation_id": None} for row in records[:20]]
    records += [
        row | {"regulation_id": rng.randrange(num_records)}
        for row in rng.sample(records, 30)
    ]
    records += [
        make_record(regulation_id=None),
        make_record(regulation_id=None),
        make_record(regulation_id=11538),
    ]
    return {
        "regulations": records,
        "management_types": TYPES,
        "zone_names": ZONES + _EXTRA_ZONES,
        "zone_classes": _CLASSES,
        "plan_wide_zones": [("PLAN A", "ALL WATERS OF THE BAY"), ("PLAN A", "AREA 2")],
        "species_memberships": [
            ("PLAN A", "SPECIES_AGGREGATE", "ALL STOCKS", "SPECIES X", None, None),
            (
                "PLAN A",
                "SPECIES_GROUP",
                "DEEP—SET",
                "SPECIES X",
                None,
                date(2021, 12, 31),
            ),
            (
                "PLAN A",
                "SPECIES_GROUP",
                "DEEP—SET",
                "SPECIES Y",
                date(2020, 2, 29),
                None,
            ),
        ],
        "regulation_changes": _generate_changes(rng, records),
        "zone_fixes": _generate_zone_fixes(rng),
        "export_files": _generate_export_files(rng, records),
    }


def _generate_record(rng: random.Random, num_ids: int) -> dict:
    regulation_id = SKEWED_ID if rng.random() < 1 / 3 else rng.randrange(num_ids)
    values = {name: rng.choice(choices) for name, choices in _COLUMN_VALUES.items()}
    return values | {"regulation_id": regulation_id}


def _generate_changes(rng: random.Random, records: list[dict]) -> list[dict]:
    records_with_id = [row for row in records if row["regulation_id"] is not None]
    changes = [
        make_change(
            change_id,
            rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
            hour=rng.choice([0, 0.001, 5, 743.9, 744, 1610.5, 1611.2, 2900]),
            late_hours=rng.choice([0, 0, -0.0001, 1, 1.0002, 1.001, 400]),
            **(
                rng.choice(records_with_id)
                if rng.random() < 0.1
                else _generate_record(rng, 120)
            ),
        )
        for change_id in rng.sample(range(1000), 300)
    ]
    return sorted(changes, key=lambda row: row["received_at"]) + rng.sample(changes, 30)


def _generate_zone_fixes(rng: random.Random) -> list[tuple]:
    return [
        (
            fix_id,
            rng.randrange(40),
            rng.choice(_ZONES),
            datetime(2024, 1, rng.randint(1, 3)),
        )
        for fix_id in rng.sample(range(500), 90)
    ]


def _generate_export_files(rng: random.Random, records: list[dict]) -> list[tuple]:
    def sample_records(**overrides):
        return [row | overrides for row in rng.sample(records, 25)]

    valid_csv = to_csv_bytes(sample_records())
    contents = [
        valid_csv,
        to_csv_bytes(
            sample_records(),
            sorted(RECORD_COLUMNS),
            lineterminator="\n",
            quoting=csv.QUOTE_ALL,
        ),
        to_csv_bytes(sample_records(), REQUIRED_COLUMNS).replace(b",\r\n", b"\r\n\r\n"),
        to_csv_bytes(
            sample_records(entry_desk="Pier 4", other="?"),
            ("other", "entry_desk", *RECORD_COLUMNS),
        ),
        to_csv_bytes(
            sample_records()
            + [make_record(start_day="1st"), make_record(end_year=1 << 31)]
        ),
        to_csv_bytes(sample_records(start_day="TBD"), RECORD_COLUMNS[2:]),
        to_csv_bytes([]),
        b"",
        valid_csv,
    ]
    return [
        (
            file_id,
            f"rules_{file_id % 4}.csv",
            datetime(2025, 1, 1) + timedelta(file_id),
            content,
        )
        for file_id, content in enumerate(contents)
    ]
