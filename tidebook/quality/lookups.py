"""Consistency checks between the export and its lookup tables.

Records are aggregated by key before they are joined to a lookup, so no join here has a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    size,
    struct,
    upper,
)

from tidebook.functions.logic import to_flag
from tidebook.operators.cleaning import blanks_to_null, correct_zones
from tidebook.operators.compose import alias_columns
from tidebook.operators.joins import join_null_safe
from tidebook.operators.lookups import (
    LOOKUP_ENTRY_COLUMNS,
    filter_unmatched_keys,
    unpivot_lookup_keys,
    resolve_zone_names,
)
from tidebook.operators.reshape import (
    ALL_SECTORS,
    applies_per_sector,
    expand_all_sector,
    split_tokens,
)
from tidebook.schema import SPECIES_COLUMNS


def find_unmatched_keys(
    records: DataFrame, types: DataFrame, zones: DataFrame
) -> DataFrame:
    """Find types and zones missing from the lookups, with the number of records each affects."""
    record_counts = (
        unpivot_lookup_keys(blanks_to_null(records))
        .groupBy(*LOOKUP_ENTRY_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("regulation_id").alias("n_regulations"),
            F.min("regulation_id").alias("first_id"),
        )
    )
    return filter_unmatched_keys(record_counts, types, zones)


def find_zone_conflicts(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Find duplicate keys in the zone lookup and count the extra rows they add to a join."""
    duplicate_zones = (
        resolve_zone_names(zones)
        .groupBy("zone")
        .agg(
            count("*").alias("n_entries"),
            count_distinct(struct("zone_use")).alias("n_standard_names"),
        )
        .filter(col("n_entries") > 1)
    )
    counts = blanks_to_null(records).groupBy("zone").agg(count("*").alias("n_records"))
    conflicts = join_null_safe(duplicate_zones, counts, ["zone"], "left").fillna(
        {"n_records": 0}
    )
    return conflicts.withColumn("extra_rows", col("n_records") * (col("n_entries") - 1))


def category_mismatches(records: DataFrame, types: DataFrame) -> DataFrame:
    """Find categories that differ from the type lookup.

    ``n_sector_effect`` counts the records whose sector expansion is affected by the mismatch.
    """
    record_counts = (
        blanks_to_null(records)
        .groupBy("management_type", "management_category")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("sector") == ALL_SECTORS).alias("n_all"),
        )
    )
    expected_categories = types.select(
        "management_type", upper("management_category").alias("expected_category")
    )
    actual = col("management_category")
    expected = col("expected_category")
    sectors_differ = applies_per_sector(actual) != applies_per_sector(expected)
    return (
        record_counts.join(expected_categories, "management_type")
        .filter(~actual.eqNullSafe(expected))
        .select(
            "management_type",
            actual,
            expected,
            "n_rows",
            (col("n_all") * to_flag(sectors_differ)).alias("n_sector_effect"),
        )
    )


def reconcile_build(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each plan's expected row count after each build stage, without running the build."""
    sector_count = col("sectors")
    species_count = col("namings")
    fanout_factors = expand_all_sector(
        blanks_to_null(correct_zones(records))
    ).withColumns(
        {
            "sectors": size(split_tokens(col("sector_use"))).cast("bigint"),
            "namings": sum(to_flag(isnotnull(name)) for name in SPECIES_COLUMNS),
        }
    )
    metrics = {
        "n_records": count("*"),
        "n_without_species": count_if(species_count == 0),
        "n_sector_rows": F.sum(sector_count),
        "n_species_rows": F.sum(sector_count * species_count),
    }
    per_zone = fanout_factors.groupBy("fmp", "zone").agg(*alias_columns(metrics))
    lookup_counts = zones.groupBy("zone").agg(count("*").alias("entries"))
    history_row_count = col("n_species_rows") * coalesce("entries", lit(1))
    return (
        join_null_safe(per_zone, lookup_counts, ["zone"], "left")
        .groupBy("fmp")
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            F.sum(history_row_count).alias("n_history_rows"),
        )
    )
