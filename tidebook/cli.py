"""Command-line interface."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tidebook.catalog import QUERIES
from tidebook.changes.merge import merge_into_history
from tidebook.plans.history import (
    build_history,
    select_plans,
    run_build,
    summarize_plans,
)
from tidebook.plans.ingest import run_file_report
from tidebook.plans.release import release_history, released_path
from tidebook.plans.report import category_report
from tidebook.schema import TABLE_SCHEMAS
from tidebook.session import open_session
from tidebook.sources import sheets
from tidebook.sources.history_store import load_history, write_history
from tidebook.sources.inputs import read_export, read_lookups
from tidebook.sources.table import Table
from tidebook.streaming.downloads import folder_ingest_job
from tidebook.streaming.monitors import activity_job, lookup_alerts_job
from tidebook.streaming.records import current_records_job, history_log_job
from tidebook.streaming.report import category_report_job
from tidebook.streaming.sources import stream_table

_MAX_DISPLAY_ROWS = 50

# Factories for change feed jobs. Each takes the stream, the data directory and the output path.
_STREAMING_JOBS = {
    "activity": lambda feed, data, output: activity_job(feed, output),
    "current-records": lambda feed, data, output: current_records_job(feed, output),
    "history-log": lambda feed, data, output: history_log_job(
        feed, *read_lookups(feed.sparkSession, data), output
    ),
    "lookup-alerts": lambda feed, data, output: lookup_alerts_job(
        feed, *read_lookups(feed.sparkSession, data), output
    ),
    "report": lambda feed, data, output: category_report_job(
        feed, read_export(feed.sparkSession, data), output
    ),
}


def _history_path(argument: str) -> str:
    return (
        released_path(open_session(), argument[1:])
        if argument.startswith("@")
        else argument
    )


# argparse settings by parameter name. Parameters with a default value become optional flags.
_PARAMETERS = {
    "data": {"help": "folder of input tables, each named <table>.parquet"},
    "history": {
        "type": _history_path,
        "help": "location of the stored history, or @ and its name",
    },
    "release_name": {"help": "name by which later sessions find the history"},
    "output": {"help": "location beneath which the job keeps its tables"},
    "export": {"help": "Windows-1252 CSV file of regulations"},
    "types": {"help": "CSV sheet of management types"},
    "zones": {"help": "CSV sheet of zone renames"},
    "single_line": {
        "action": "store_true",
        "help": "no field has line breaks: save a shuffle",
    },
    "downloads": {"help": "folder of CSV downloads"},
    "changes": {"help": "Parquet file or folder of edits"},
    "table": {"help": "location of a stored table"},
    "statement": {"help": "Spark SQL over the view 'history'"},
    "job": {"choices": _STREAMING_JOBS, "help": "the table to keep current"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query, as listed by 'queries'",
    },
    "plan": {"help": "exact name of one plan"},
    "day": {
        "type": date.fromisoformat,
        "help": "the day to report as of, as YYYY-MM-DD",
    },
    "every": {"help": "keep running at an interval such as '5 minutes'"},
    "save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
}


def build(data: str, history: str) -> None:
    """Build the history from a directory of tables and publish it."""
    _write_or_show(summarize_plans(run_build(open_session(), data, history)))


def build_csv(
    export: str, types: str, zones: str, history: str, single_line: bool = False
) -> None:
    """Build the history from a CSV export and its two lookup files, and publish it."""
    spark = open_session()
    records = sheets.read_regulations(spark, export, multiline=not single_line)
    lookups = sheets.read_type_lookup(spark, types), sheets.read_zone_lookup(
        spark, zones
    )
    write_history(
        build_history(records, *lookups), history, plans=select_plans(records)
    )
    _write_or_show(summarize_plans(load_history(spark, history)))


def load(downloads: str, types: str, zones: str, output: str) -> None:
    """Ingest CSV downloads and build the history and report, resuming any interrupted run.

    Lookup paths ending in ``.parquet`` are read as Parquet; all others are read as CSV.
    """
    spark = open_session()
    lookups = (
        spark.read.parquet(path) if path.endswith(".parquet") else read_csv(spark, path)
        for path, read_csv in (
            (types, sheets.read_type_lookup),
            (zones, sheets.read_zone_lookup),
        )
    )
    _write_or_show(run_file_report(downloads, *lookups, output))


def release(downloads: str, types: str, zones: str, release_name: str) -> None:
    """Build the history from CSV downloads and lookups, and publish it as a named release."""
    _write_or_show(
        release_history(open_session(), downloads, types, zones, release_name)
    )


def refresh(changes: str, data: str, history: str) -> None:
    """Merge a batch of changes into the stored history."""
    spark = open_session()
    batch = spark.read.schema(TABLE_SCHEMAS["regulation_changes"]).parquet(changes)
    merge_into_history(batch, *read_lookups(spark, data), history)


def report(history: str, plan: str | None = None, save: str | None = None) -> None:
    """Report category shares and pie chart data for one plan or all plans."""
    _write_or_show(
        category_report(load_history(open_session(), history, plan=plan)), save
    )


def sql(history: str, statement: str, save: str | None = None) -> None:
    """Query the stored history with SQL."""
    spark = open_session()
    load_history(spark, history, view="history")
    _write_or_show(spark.sql(statement), save)


def watch(downloads: str, output: str, every: str | None = None) -> None:
    """Ingest the CSV downloads that have arrived since the last run."""
    folder_ingest_job(open_session(), downloads, output).start(every).awaitTermination()


def follow(
    job: str, changes: str, data: str, output: str, every: str | None = None
) -> None:
    """Update a table with the changes that have arrived since the last run."""
    feed = stream_table(open_session(), changes, "regulation_changes")
    _STREAMING_JOBS[job](feed, data, output).start(every).awaitTermination()


def superseded(table: str) -> None:
    """List the directories of a stored table that new readers no longer use."""
    for folder in Table(open_session(), table).superseded_folders():
        print(folder)


def queries() -> None:
    """List the built-in queries."""
    for name, query_func in QUERIES.items():
        print(f"{name:28}{_get_doc_summary(query_func)}")


def query(
    name: str,
    data: str,
    plan: str | None = None,
    day: date | None = None,
    output: str | None = None,
    save: str | None = None,
) -> None:
    """Run a built-in query on a directory of tables."""
    raw_options = {"plan": plan, "day": day, "output": output}
    options = {key: value for key, value in raw_options.items() if value is not None}
    if (
        unsupported := options.keys()
        - inspect.signature(QUERIES[name]).parameters.keys()
    ):
        raise SystemExit(f"{name} takes no --{min(unsupported)}")
    _write_or_show(QUERIES[name](open_session(), data, **options), save)


_COMMANDS = (
    build,
    build_csv,
    load,
    release,
    refresh,
    report,
    sql,
    watch,
    follow,
    superseded,
    queries,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        "tidebook", description="Fishery regulation histories."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=_get_doc_summary(command)
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            is_option = parameter.default is not parameter.empty
            arg_name = "--" + name.replace("_", "-") if is_option else name
            subparser.add_argument(arg_name, **_PARAMETERS[name])
    options = vars(parser.parse_args(argv))
    options.pop("command")(**options)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _write_or_show(df: DataFrame, save: str | None = None) -> None:
    if save:
        df.write.parquet(save)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
