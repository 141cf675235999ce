"""Build and analyse fishery regulation histories on Apache Spark."""

from tidebook.plans.history import build_history
from tidebook.plans.release import load_released, release_history, released_path
from tidebook.plans.report import category_report, chart_bundles, plan_report
from tidebook.session import open_session
from tidebook.sources.history_store import load_history, write_history
from tidebook.sources.sheets import read_regulations, read_type_lookup, read_zone_lookup

__all__ = [
    "build_history",
    "category_report",
    "chart_bundles",
    "load_history",
    "load_released",
    "open_session",
    "plan_report",
    "read_regulations",
    "read_type_lookup",
    "read_zone_lookup",
    "release_history",
    "released_path",
    "write_history",
]
