"""Queries that fit models on a data directory, saving artifacts to ``output`` or scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.learning import categories, detail_flags, regimes
from tidebook.sources.inputs import read_export, read_export_in_parallel, read_table
from tidebook.sources.scratch import create_scratch_dir


def category_suggestions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each record's category from its notes, and save the model and its accuracy."""
    output = output or create_scratch_dir(spark, "categories")
    return categories.run_training(read_export_in_parallel(spark, data_dir), output)


def detail_flag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the detail flag of each management type, including types missing from the lookup."""
    types = read_table(spark, data_dir, "management_types")
    return detail_flags.suggest_detail_flags(read_export(spark, data_dir), types)


def zone_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster zones by category distribution, and save each cluster's size and centroid."""
    zones = read_table(spark, data_dir, "zone_names")
    output = output or create_scratch_dir(spark, "regimes")
    return regimes.run_clustering(read_export(spark, data_dir), zones, output)
