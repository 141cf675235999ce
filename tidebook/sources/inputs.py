"""Readers for the input tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.sizing import repartition_if_small
from tidebook.schema import TABLE_SCHEMAS, require_columns


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw regulations and check for required columns, keeping any extra columns."""
    return require_columns(spark.read.parquet(table_path(data_dir, "regulations")))


def read_export_in_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export and repartition it if small, so that CPU-heavy jobs use all cores."""
    return repartition_if_small(read_export(spark, data_dir))


def read_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the management type and zone rename lookup tables."""
    return (
        read_table(spark, data_dir, "management_types"),
        read_table(spark, data_dir, "zone_names"),
    )
