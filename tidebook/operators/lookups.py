"""Enrichment of records from manually maintained lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, rtrim, struct, when

from tidebook.functions.encoding import fix_mojibake
from tidebook.functions.logic import all_not_null
from tidebook.operators.joins import join_lookup, join_null_safe, join_wide_facts
from tidebook.operators.sizing import needs_shuffle_hash_join

# Maps each lookup name to its join key column.
LOOKUP_KEYS = {"type": "management_type", "zone": "zone"}
LOOKUP_ENTRY_COLUMNS = ("lookup", "lookup_key")


def resolve_zone_names(zones: DataFrame) -> DataFrame:
    """Map each zone to its standard name, ``zone_use``. An empty new name keeps the original."""
    new_name = col("new_zone_name")
    standard_name = when(new_name == "", col("zone")).otherwise(new_name)
    return zones.select("zone", standard_name.alias("zone_use"))


def join_type_detail(records: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``detailed`` by joining on the raw management type. Unmatched types get null."""
    return join_lookup(
        records, types.select("management_type", "detailed"), "management_type"
    )


def join_zone_names(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_use``, with one row per matching lookup entry. Unmatched zones get null."""
    zone_names = resolve_zone_names(zones)
    join_fn = join_wide_facts if needs_shuffle_hash_join(zone_names) else join_lookup
    return join_fn(records, zone_names, "zone")


def repair_zone_classes(classes: DataFrame) -> DataFrame:
    """Return each zone's distinct classes, fixing mojibake and trailing spaces in zone names."""
    cleaned_name = rtrim(fix_mojibake(col("zone_use")))
    return (
        classes.filter(all_not_null("zone_use"))
        .select(cleaned_name.alias("zone_use"), "zone_class")
        .distinct()
    )


def unpivot_lookup_keys(records: DataFrame) -> DataFrame:
    """Unpivot each record into two rows, one per ``lookup``, with the record's ``lookup_key``."""
    key_structs = [
        struct(lit(lookup).alias("lookup"), col(column).alias("lookup_key"))
        for lookup, column in LOOKUP_KEYS.items()
    ]
    return records.select("*", inline(array(*key_structs)))


def filter_unmatched_keys(
    keys: DataFrame, types: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the rows whose ``lookup_key`` is missing from the table named by ``lookup``."""
    type_keys = types.select(lit("type"), "management_type")
    known_keys = type_keys.union(zones.select(lit("zone"), "zone")).toDF(
        *LOOKUP_ENTRY_COLUMNS
    )
    return join_null_safe(
        keys, known_keys.distinct(), LOOKUP_ENTRY_COLUMNS, "left_anti"
    )
