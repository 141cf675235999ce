"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidebook.changes import queries as changes
from tidebook.learning import queries as learning
from tidebook.names import queries as names
from tidebook.operators import queries as stages
from tidebook.plans import queries as plans
from tidebook.quality import queries as quality
from tidebook.reports import queries as reports
from tidebook.streaming import queries as streaming
from tidebook.timelines import queries as timelines
from tidebook.tracing import columns, report, rows

_JOB_MODULES = (
    plans,
    stages,
    quality,
    changes,
    timelines,
    reports,
    names,
    learning,
    streaming,
)
_SINGLE_STEP_MODULES = (columns, rows, report)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (*_JOB_MODULES, *_SINGLE_STEP_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
