"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tidebook.schema import TABLE_SCHEMAS


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("regulations", *TABLE_SCHEMAS):
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for floats."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    connection = duckdb.connect()
    actual_rows, expected_rows = (
        connection.from_arrow(table.select(exact_cols + float_cols))
        for table in (actual, expected)
    )
    assert dict(zip(actual_rows.columns, actual_rows.types)) == dict(
        zip(expected_rows.columns, expected_rows.types)
    )

    connection.register("got", actual.select(exact_cols))
    connection.register("wanted", expected.select(exact_cols))
    extra = connection.execute(
        "FROM got EXCEPT ALL FROM wanted ORDER BY ALL LIMIT 3"
    ).fetchall()
    missing = connection.execute(
        "FROM wanted EXCEPT ALL FROM got ORDER BY ALL LIMIT 3"
    ).fetchall()
    assert (
        not extra and not missing
    ), f"{exact_cols}\nsurplus: {extra}\nlacking: {missing}"
    if float_cols:
        actual_rows, expected_rows = (
            rows.order("ALL").to_arrow_table() for rows in (actual_rows, expected_rows)
        )
        for name in float_cols:
            np.testing.assert_allclose(
                actual_rows[name],
                expected_rows[name],
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )


def assert_matches_sql(df, sql: str, data_dir) -> None:
    """Assert that ``df`` matches the result of running ``sql`` on the tables in ``data_dir``."""
    assert_same_rows(df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())
