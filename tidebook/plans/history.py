"""Pipeline that builds the regulation history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from tidebook.operators.classify import CLASSIFICATION_LAYERS
from tidebook.operators.cleaning import blanks_to_null, clean_records
from tidebook.operators.lookups import join_type_detail, join_zone_names
from tidebook.operators.reshape import expand_sectors, expand_species
from tidebook.operators.steps import ColumnStep, apply_layers, layers_through
from tidebook.operators.validity import VALIDITY_LAYERS
from tidebook.schema import DERIVED_COLUMNS, SPECIES_COLUMNS, require_columns
from tidebook.sources.history_store import load_history, write_history
from tidebook.sources.inputs import read_export, read_export_in_parallel, read_lookups


def derive_columns(records: DataFrame, last_step: ColumnStep) -> DataFrame:
    """Clean raw records and apply the classification and validity layers through ``last_step``.

    The result still has one row per record.
    """
    layers = layers_through((*CLASSIFICATION_LAYERS, *VALIDITY_LAYERS), last_step)
    return apply_layers(clean_records(records), layers)


def build_history(records: DataFrame, types: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the history: one row per raw record, sector, non-null species column and zone entry.

    Extra export columns pass through. As long as the lookups are small enough to broadcast, the
    build is a single stage with no shuffle. They are joined first so that larger lookups shuffle
    the raw records rather than the wider and more numerous history rows.

    The two expansions deliberately separate the groups of steps. Spark generates one method per
    group, and a single method containing every step would be too large for the JVM to JIT-compile.
    """
    records = require_columns(records)
    enriched = join_type_detail(join_zone_names(clean_records(records), zones), types)
    classified = apply_layers(expand_species(enriched), CLASSIFICATION_LAYERS)
    with_dates = apply_layers(expand_sectors(classified), VALIDITY_LAYERS)
    passthrough_columns = [
        name
        for name in records.columns
        if name not in (*SPECIES_COLUMNS, *DERIVED_COLUMNS)
    ]
    quoted_columns = [
        "`" + name.replace("`", "``") + "`" for name in passthrough_columns
    ]
    return with_dates.selectExpr(*quoted_columns, *DERIVED_COLUMNS)


def build_history_from_dir(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Lazily build the history from a data directory. Unused columns are never computed.

    ``predicate`` filters the raw records. Unlike a filter on the cleaned columns, it is pushed
    down to the scan.
    """
    records = read_export_in_parallel(spark, data_dir)
    filtered = records if predicate is None else records.filter(predicate)
    return build_history(filtered, *read_lookups(spark, data_dir))


def select_plans(records: DataFrame) -> DataFrame:
    """Select each raw record's plan, converting blanks to null to match the history."""
    return blanks_to_null(records.select("fmp"))


def run_build(
    spark: SparkSession, data_dir: str, output: str, view: str | None = None
) -> DataFrame:
    """Build the history from a data directory, publish it to ``output`` and read it back."""
    write_history(
        build_history_from_dir(spark, data_dir),
        output,
        plans=select_plans(read_export(spark, data_dir)),
    )
    return load_history(spark, output, view)


def summarize_plans(history: DataFrame) -> DataFrame:
    """Summarize counts and the start date range per plan, for verifying a published history."""
    return history.groupBy("fmp").agg(
        count("*").alias("n_rows"),
        count_distinct("regulation_id").alias("n_regulations"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
        count_if(isnull("end_date")).alias("n_open_ended"),
    )
