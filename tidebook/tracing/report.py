"""Debugging queries that return the output of each category report step."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import charts, shares
from tidebook.plans.queries import FEATURED_PLAN
from tidebook.sources.inputs import read_export


def count_regulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct regulations per plan, sector and category."""
    return shares.count_regulations(
        shares.expand_countable_records(read_export(spark, data_dir))
    )


def filter_plan(
    spark: SparkSession, data_dir: str, plan: str | None = FEATURED_PLAN
) -> DataFrame:
    """Return the regulation counts for the given plan."""
    records = shares.filter_plan(read_export(spark, data_dir), plan)
    return shares.count_regulations(shares.expand_countable_records(records))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count with its panel total and its share of that total."""
    return shares.add_share_of_total(count_regulations(spark, data_dir))


def percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a formatted percentage label to each share."""
    return shares.add_percent_label(share_of_total(spark, data_dir))


def sort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the labelled shares in display order."""
    return shares.sort_shares(percent_label(spark, data_dir))


def assign_facet_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled share the panel number of its pie chart."""
    return charts.facet_panels(percent_label(spark, data_dir))


def stack_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative start and end of each slice, between 0 and 1."""
    return charts.stack_slices(assign_facet_panels(spark, data_dir))


def compute_slice_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the angles of each pie slice."""
    return charts.slice_angles(stack_slices(spark, data_dir))


def nest_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the slices into one row per plan."""
    return charts.nest_by_plan(stack_slices(spark, data_dir)).select("fmp", "slices")
