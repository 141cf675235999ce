"""Debugging queries for the reshape, filter and lookup steps of the history build."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators import lookups, reshape
from tidebook.operators.cleaning import clean_records
from tidebook.sources.inputs import read_export, read_table


def expand_all_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's expanded sector list before it is exploded."""
    records = reshape.expand_all_sector(_load_cleaned_records(spark, data_dir))
    return records.select("regulation_id", "sector", "sector_use")


def explode_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sector list into one row per sector."""
    return reshape.split_to_rows(expand_all_sector(spark, data_dir))


def copy_species_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prefixed copies of the three species columns."""
    records = reshape.copy_columns_with_prefix(_load_cleaned_records(spark, data_dir))
    return records.select(
        "regulation_id", "o_common_name", "o_species_aggregate", "o_species_group"
    )


def unpivot_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the species columns into three rows per record, keeping nulls."""
    records = reshape.unpivot_species(_load_cleaned_records(spark, data_dir))
    return records.select("regulation_id", "spp_type", "spp_name")


def drop_missing_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unpivoted rows that have no species name."""
    return reshape.drop_missing_species(unpivot_species(spark, data_dir))


def resolve_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the canonical name for each entry in the zone name lookup table."""
    return lookups.resolve_zone_names(read_table(spark, data_dir, "zone_names"))


def join_type_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the management type lookup table to add ``detailed`` to each record."""
    type_lookup = read_table(spark, data_dir, "management_types")
    records = lookups.join_type_detail(
        _load_cleaned_records(spark, data_dir), type_lookup
    )
    return records.select("regulation_id", "management_type", "detailed")


def join_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the zone name lookup table to add ``zone_use`` to each record."""
    zone_lookup = read_table(spark, data_dir, "zone_names")
    records = lookups.join_zone_names(
        _load_cleaned_records(spark, data_dir), zone_lookup
    )
    return records.select("regulation_id", "zone", "zone_use")


def _load_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_export(spark, data_dir))
