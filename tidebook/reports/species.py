"""Species-level reports.

Each report first aggregates to one row per regulation. The shuffle key includes the regulation
id, so heavily regulated species do not cause data skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    row_number,
    when,
)

from tidebook.functions.logic import is_true, all_not_null
from tidebook.operators.classify import CLOSURE
from tidebook.operators.cleaning import blanks_to_null
from tidebook.operators.joins import join_null_safe
from tidebook.operators.reshape import (
    COMMERCIAL,
    SPECIES_NAME_KEYS,
    RECREATIONAL,
    expand_sectors,
    expand_species,
    species_members,
)
from tidebook.operators.shares import bundle_ids, count_regulations
from tidebook.schema import SPECIES_COLUMNS

_SPECIES_KEYS = ("fmp", "common_name")


def sector_comparison(records: DataFrame) -> DataFrame:
    """Count the regulations per species that apply to both sectors, only one, or neither."""
    sector = col("sector_use")
    regulations = (
        expand_sectors(_filter_species_records(records))
        .groupBy(*_SPECIES_KEYS, "regulation_id")
        .agg(
            bool_or(is_true(sector == COMMERCIAL)).alias("commercial"),
            bool_or(is_true(sector == RECREATIONAL)).alias("recreational"),
        )
    )
    is_commercial = col("commercial")
    is_recreational = col("recreational")
    return regulations.groupBy(*_SPECIES_KEYS).agg(
        count_if(is_commercial & is_recreational).alias("n_both"),
        count_if(is_commercial & ~is_recreational).alias("n_commercial_only"),
        count_if(~is_commercial & is_recreational).alias("n_recreational_only"),
        count_if(~is_commercial & ~is_recreational).alias("n_neither"),
    )


def top_species(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most regulated species in each plan, breaking ties by name."""
    species_records = _filter_species_records(records)
    closure_id = when(col("management_type") == CLOSURE, col("regulation_id"))
    counts = species_records.groupBy(*_SPECIES_KEYS).agg(
        count_distinct("regulation_id").alias("n_regulations"),
        count_distinct(closure_id).alias("n_closures"),
        count_distinct("zone").alias("n_zones"),
    )
    rank_window = Window.partitionBy("fmp").orderBy(
        desc("n_regulations"), "common_name"
    )
    top = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return join_null_safe(
        top, count_regulations(species_records, ["fmp"]), ["fmp"]
    ).select(
        "fmp",
        "place",
        "common_name",
        "n_regulations",
        "n_closures",
        "n_zones",
        (col("n_regulations") / col("nrecs")).alias("plan_share"),
    )


def inherited_rules(records: DataFrame) -> DataFrame:
    """Count direct and inherited regulations per species and category.

    A species inherits from a group or aggregate if any record of the plan names both.
    """
    members = species_members(expand_species(_filter_species_records(records)))
    keys = (*_SPECIES_KEYS, "management_category")
    species_bundles = (
        join_null_safe(
            expand_species(_bundle_by_target(records)), members, SPECIES_NAME_KEYS
        )
        .groupBy(*keys, "bundle", "size")
        .agg(bool_or(isnotnull("o_common_name")).alias("is_direct"))
    )
    direct_count = F.sum(when(col("is_direct"), col("size")).otherwise(0))
    return species_bundles.groupBy(*keys).agg(
        direct_count.alias("n_direct"),
        (F.sum("size") - direct_count).alias("n_inherited"),
        F.sum("size").alias("n_total"),
    )


def _bundle_by_target(records: DataFrame) -> DataFrame:
    """Bundle regulations by target. A record that names a species applies only to that species."""
    is_indirect = isnull("common_name")
    parent_cols = {name: when(is_indirect, col(name)) for name in SPECIES_COLUMNS[1:]}
    targets = (
        blanks_to_null(records)
        .filter(all_not_null("regulation_id"))
        .withColumns(parent_cols)
    )
    return bundle_ids(targets, ("fmp", "management_category", *SPECIES_COLUMNS))


def _filter_species_records(records: DataFrame) -> DataFrame:
    return blanks_to_null(records).filter(all_not_null("regulation_id", "common_name"))
