"""Entry points that run the supplementary reports on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidebook.plans.history import build_history_from_dir
from tidebook.reports import breakdowns, lifetimes, sketches, species
from tidebook.schema import EXPORT_DATE
from tidebook.sources.inputs import read_export, read_table
from tidebook.sources.scratch import create_scratch_dir
from tidebook.sources.table import Table


def type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regulation shares by management type for each plan and sector."""
    types = read_table(spark, data_dir, "management_types")
    return breakdowns.type_report(read_export(spark, data_dir), types)


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's yearly counts and shares of new regulations by category."""
    return breakdowns.category_trend(read_export(spark, data_dir))


def regulation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct regulations by plan, sector and category, with deduplicated subtotals."""
    return breakdowns.regulation_totals(read_export(spark, data_dir))


def zone_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's regulation shares by zone class."""
    classes = read_table(spark, data_dir, "zone_classes")
    return breakdowns.zone_class_report(
        build_history_from_dir(spark, data_dir), classes
    )


def notice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes in each published notice."""
    return breakdowns.notice_summary(read_export(spark, data_dir))


def sector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regulations per species by sector: commercial, recreational, both or neither."""
    return species.sector_comparison(read_export(spark, data_dir))


def top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most regulated species in each plan."""
    return species.top_species(read_export(spark, data_dir))


def species_inherited_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regulations that apply to each species directly or through a group or aggregate."""
    return species.inherited_rules(read_export(spark, data_dir))


def rule_survival(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Compute a survival curve per category, censoring regulations still valid on ``day``."""
    return lifetimes.survival_curves(read_export(spark, data_dir), day)


def approx_validity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 days of validity for regulations with an expiry date."""
    return lifetimes.validity_quantiles(read_export(spark, data_dir))


def approx_regulation_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-category HyperLogLog sketches and estimate distinct regulation counts from them."""
    sketch_table = Table(spark, output or create_scratch_dir(spark, "sketches"))
    sketch_table.replace(sketches.sketch_regulations(read_export(spark, data_dir)))
    return sketches.estimate_counts(sketch_table.read())
