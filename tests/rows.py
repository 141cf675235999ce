"""Helpers for building small test inputs. All plans, zones, species and rules are synthetic."""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidebook.plans.history import build_history
from tidebook.schema import (
    NUMERIC_COLUMN_TYPES,
    RECORD_COLUMNS,
    TABLE_SCHEMAS,
    record_schema,
)

SCHEMAS = {"regulations": record_schema(), **TABLE_SCHEMAS}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

TYPES = [
    ("QUOTA", "Catch Limits", "YES"),
    ("BAG LIMIT", "Effort Limits", "YES"),
    ("BAG LIMIT ADJUSTMENT", "Effort Limits", "YES"),
    ("CLOSURE", "Temporal Controls", "YES"),
    ("REOPENING", "Temporal Controls", "YES"),
    ("NET RULE", "Gear Rules", "NO"),
]
ZONES = [
    ("NORTH BANK", "AREA 1"),
    ("SOUTH BANK", ""),
    ("LOST BANK", None),
    (None, "UNSPECIFIED"),
    ("", "LEFT BLANK"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_record(**overrides) -> dict:
    """Build an export record from valid defaults and the given column overrides."""
    empty_record = {
        name: None if name in NUMERIC_COLUMN_TYPES else "" for name in RECORD_COLUMNS
    }
    defaults = {
        "regulation_id": 1,
        "fmp": "PLAN A",
        "sector": "COMMERCIAL",
        "management_category": "EFFORT LIMITS",
        "management_type": "BAG LIMIT",
        "management_status": "ONCE",
        "value": "5",
        "fr_citation": "85 FR 100",
        "zone": "NORTH BANK",
        "common_name": "SPECIES X",
        "effective_date": "1/15/2020",
    }
    return empty_record | defaults | overrides


def rule(rule_id, first_day, last_day=None, **overrides) -> dict:
    """Build a record effective on the given days of January 2020. Its value defaults to its ID."""
    dates = {
        "effective_date": f"1/{first_day}/2020",
        "ineffective_date": last_day and f"1/{last_day}/2020",
    }
    return make_record(regulation_id=rule_id, value=str(rule_id), **dates) | overrides


def make_change(
    change_id: int, op: str, hour: float, late_hours: float = 0, **overrides
) -> dict:
    """Build a change event made ``hour`` hours into 2025 and received ``late_hours`` later."""
    changed_at = datetime(2025, 1, 1) + timedelta(hours=hour)
    payload = make_record(**overrides)
    if op == "DELETE":
        payload = {"regulation_id": payload["regulation_id"]}
    received_at = changed_at + timedelta(hours=late_hours)
    return payload | {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "received_at": received_at,
    }


def create_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a table name or a DDL string."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema: str = "regulations"):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_history_df(spark, records, zones=ZONES):
    lookups = create_df(spark, TYPES, "management_types"), create_df(
        spark, zones, "zone_names"
    )
    return build_history(create_df(spark, records), *lookups)


def write_tables(data_dir: Path, **tables) -> str:
    """Write the given tables and default lookups as Parquet. All other tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    rows_by_table = {"management_types": TYPES, "zone_names": ZONES} | tables
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), name),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def to_csv_bytes(records, columns=RECORD_COLUMNS, **dialect) -> bytes:
    """Serialize records in the source system's CSV export format."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(name.upper() for name in columns)
    for row in records:
        writer.writerow("NA" if row[name] is None else row[name] for name in columns)
    return buffer.getvalue().encode("cp1252")


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=sort_key)


def collect_with_day_of_month(df, *columns) -> list[tuple]:
    """Collect rows like ``collect_tuples``, replacing dates with their day of the month."""
    return [
        tuple(getattr(value, "day", value) for value in row)
        for row in collect_tuples(df, *columns)
    ]


def sort_key(values) -> tuple:
    """Return a sort key that matches Spark's nulls-first ordering."""
    return tuple((value is not None, value) for value in values)
