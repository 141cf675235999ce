"""Named history releases that any later session can load.

Each name maps to a directory under ``spark.sql.warehouse.dir``, so a release needs no metastore
and persists as long as the warehouse does.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tidebook.operators.compose import alias_columns
from tidebook.plans.ingest import run_file_build
from tidebook.sources.history_store import load_history
from tidebook.sources.sheets import read_type_lookup, read_zone_lookup
from tidebook.sources.table import Table


def release_history(
    spark: SparkSession, downloads: str, type_sheet: str, zone_sheet: str, name: str
) -> DataFrame:
    """Build the history from the downloads, publish it as ``name`` and return a release summary.

    An interrupted release resumes where it stopped, unless a download or lookup sheet has changed.
    """
    types = read_type_lookup(spark, type_sheet)
    zones = read_zone_lookup(spark, zone_sheet)
    run_file_build(downloads, types, zones, _release_path(spark, name))
    return summarize_release(spark, name)


def released_path(spark: SparkSession, name: str) -> str:
    """Return the storage path of the named history, for functions that take a path."""
    return f"{_release_path(spark, name)}/history"


def load_released(spark: SparkSession, name: str, plan: str | None = None) -> DataFrame:
    """Load the latest complete version of the named history, optionally filtered to one plan."""
    return load_history(spark, released_path(spark, name), plan=plan)


def summarize_release(spark: SparkSession, name: str) -> DataFrame:
    """Return the validation status and lookup match counts per download in the latest release."""
    zone_use = col("zone_use")
    metrics = {
        "n_rows": count("*"),
        "n_detailed": count_if(col("detailed") == "YES"),
        "n_unknown_type": count_if(isnull("detailed")),
        "n_unknown_zone": count_if(zone_use.isNull()),
        "n_renamed": count_if(zone_use.isNotNull() & ~zone_use.eqNullSafe(col("zone"))),
    }
    counts = load_released(spark, name).groupBy("file_id").agg(*alias_columns(metrics))
    run_id = Table(spark, released_path(spark, name)).live_commits()[0].number
    verdicts = Table(spark, f"{_release_path(spark, name)}/verdicts").read(run_id)
    files = verdicts.select("file_id", "status", "n_records")
    return files.join(counts, "file_id", "left").fillna(0)


def _release_path(spark: SparkSession, name: str) -> str:
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"a name consists of a-z, digits and underscores, unlike {name!r}"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tidebook/{name}"
