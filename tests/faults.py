"""Fault injection helpers for interrupting a job before a table write."""

from contextlib import contextmanager

import pytest

from tidebook.sources.table import Table


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_before_writing(table_name: str):
    """Raise ``Stopped`` before any replace or append on the named table within this context."""
    with pytest.MonkeyPatch.context() as patch:
        for method in ("replace", "append"):
            patch.setattr(
                Table, method, _with_fault_injection(getattr(Table, method), table_name)
            )
        yield


def _with_fault_injection(write_method, table_name: str):
    def wrapper(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise Stopped(table_name)
        return write_method(table, *args)

    return wrapper
