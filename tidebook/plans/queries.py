"""Main job entry points. Each reads a data directory; writes go to ``output`` or scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.plans import history, ingest, report
from tidebook.sources.history_store import describe_layout, load_history
from tidebook.sources.inputs import read_export, read_lookups, table_path
from tidebook.sources.scratch import create_scratch_dir

FEATURED_PLAN = "LEDGE FISH OF THE KORVATH GULF"
HISTORY_VIEW = "regulation_history"


def history_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the regulation history, and read it back."""
    return history.run_build(
        spark, data_dir, output or create_scratch_dir(spark, "history")
    )


def history_unstored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regulation history directly from the export, without writing it."""
    return history.build_history_from_dir(spark, data_dir)


def history_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history and list each plan's partition and file count."""
    output = create_scratch_dir(spark, "history")
    history.run_build(spark, data_dir, output)
    return describe_layout(spark, output)


def history_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history and read it back through its SQL view."""
    history.run_build(
        spark, data_dir, create_scratch_dir(spark, "history"), HISTORY_VIEW
    )
    return spark.table(HISTORY_VIEW)


def history_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history, overwrite it with a second build, and summarize its view per plan."""
    output = create_scratch_dir(spark, "history")
    history.run_build(spark, data_dir, output)
    history.run_build(spark, data_dir, output, HISTORY_VIEW)
    return history.summarize_plans(spark.table(HISTORY_VIEW))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plan's regulation shares by sector and category, with pie chart geometry."""
    return report.category_report(read_export(spark, data_dir))


def plan_report(
    spark: SparkSession, data_dir: str, plan: str | None = FEATURED_PLAN
) -> DataFrame:
    """Write the history, then report on one plan, reading only its partition."""
    output = create_scratch_dir(spark, "history")
    history.run_build(spark, data_dir, output)
    return report.plan_report(load_history(spark, output, plan=plan), plan)


def plan_chart_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per plan with its title and its pie slices in drawing order."""
    return report.chart_bundles(read_export(spark, data_dir))


def export_file_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation result for each archived download and quarantine rejected files."""
    output = output or create_scratch_dir(spark, "downloads")
    return ingest.run_validation(spark, _archive_path(data_dir), output)


def export_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all valid downloads as typed raw records."""
    output = output or create_scratch_dir(spark, "downloads")
    return ingest.run_ingest(spark, _archive_path(data_dir), output)


def history_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the history from all valid downloads, and read it back."""
    output = output or create_scratch_dir(spark, "downloads")
    return ingest.run_file_build(
        _archive_path(data_dir), *read_lookups(spark, data_dir), output
    )


def files_to_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the downloads and return the category shares."""
    output = output or create_scratch_dir(spark, "downloads")
    return ingest.run_file_report(
        _archive_path(data_dir), *read_lookups(spark, data_dir), output
    )


def _archive_path(data_dir: str) -> str:
    return table_path(data_dir, "export_files")
