"""Name resolution queries that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.names import species, spelling, zones
from tidebook.sources.inputs import read_export, read_table


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case, dash and spacing variants of species and zone names, with the preferred form."""
    return spelling.spelling_variants(read_export(spark, data_dir))


def zone_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve zone rename chains to their final names and flag cycles."""
    return zones.rename_chains(read_table(spark, data_dir, "zone_names"))


def zone_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known zone for each zone missing from the lookup table."""
    return zones.suggest_zones(
        read_export(spark, data_dir), read_table(spark, data_dir, "zone_names")
    )


def species_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group species names by shared taxon codes so that a renamed species is counted once."""
    return species.species_identities(read_export(spark, data_dir))
