"""DuckDB reference SQL that defines the expected result of each query.

Each statement is stored in the ``sql`` directory next to its query. The statements favour clarity
over performance, and the tests compare the Spark jobs against them.

A statement declares its dependencies in a line such as ``-- uses: history_build, weekdays``. An
entry like ``regulations_upsert AS regulations`` shadows that table in all later entries.
Dependencies listed after ``-- uses whole:`` are included with their own nested CTEs, so their
aliases stay locally scoped.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_USES_WHOLE_PATTERN = re.compile(r"^-- uses whole: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the named statement with all of its dependencies included as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_statements(entry: str, statements: dict[str, str]) -> None:
    name, _, alias = entry.partition(" AS ")
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_statements(dependency, statements)
    for line in _USES_WHOLE_PATTERN.findall(sql):
        statements.update(
            {dependency: load_sql(dependency) for dependency in line.split(", ")}
        )
    statements.setdefault(alias or name, sql)
