"""Reference implementation of export file parsing and validation, using Python's ``csv`` module."""

import csv
import io
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import create_arrow_table
from tidebook.schema import (
    DOWNLOAD_COLUMNS,
    NUMERIC_COLUMN_TYPES,
    REQUIRED_COLUMNS,
    record_schema,
)


def read_export_files(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/export_files.parquet").to_pylist()


def expected_validation_results(files: list[dict]) -> list[tuple]:
    return [
        (file["file_id"], file["file_name"], *_validate_file(file["content"]))
        for file in files
    ]


def expected_records(files: list[dict]) -> pa.Table:
    rows = [
        {"file_id": file["file_id"]}
        | {name: _cast_cell(name, row.get(name)) for name in DOWNLOAD_COLUMNS}
        for file in files
        if _validate_file(file["content"])[0] == "accepted"
        for row in _read_csv(file["content"])[1]
    ]
    return create_arrow_table(
        rows, f"file_id bigint, {record_schema(DOWNLOAD_COLUMNS)}"
    )


def _read_csv(content: bytes) -> tuple[list[str], list[dict]]:
    reader = csv.DictReader(
        io.StringIO(content.decode("cp1252"), newline=""), restval=""
    )
    reader.fieldnames = [name.lower() for name in reader.fieldnames or []]
    return reader.fieldnames, list(reader)


def _validate_file(content: bytes) -> tuple:
    header, rows = _read_csv(content)
    missing_cols = ",".join(
        sorted(name.upper() for name in set(REQUIRED_COLUMNS) - set(header))
    )
    num_invalid_rows = sum(
        any(_is_invalid_cell(name, row.get(name, "")) for name in NUMERIC_COLUMN_TYPES)
        for row in rows
    )
    status = (
        "missing_columns"
        if missing_cols
        else "bad_numbers" if num_invalid_rows else "accepted"
    )
    return status, missing_cols, len(rows), num_invalid_rows


def _is_invalid_cell(col_name: str, text: str) -> bool:
    bound = 2**63 if NUMERIC_COLUMN_TYPES[col_name] == "bigint" else 2**31
    is_valid_int = re.fullmatch("[+-]?[0-9]+", text) and -bound <= int(text) < bound
    return text not in ("", "NA") and not is_valid_int


def _cast_cell(col_name: str, text: str | None):
    if text in (None, "NA"):
        return None
    if col_name in NUMERIC_COLUMN_TYPES:
        return int(text) if text else None
    return text
