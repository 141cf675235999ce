"""Approximate distinct regulation counts from storable, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from tidebook.functions.logic import all_not_null
from tidebook.operators.shares import expand_countable_records
from tidebook.schema import SLICE_KEYS

# 2**15 HyperLogLog registers: at most 32 KiB per sketch and a standard error of about 0.6%.
_PRECISION = 15


def sketch_regulations(records: DataFrame) -> DataFrame:
    """Build one ``sketch`` of regulation ids per plan, sector and category."""
    expanded = expand_countable_records(records).filter(all_not_null("regulation_id"))
    return expanded.groupBy(*SLICE_KEYS).agg(
        hll_sketch_agg("regulation_id", _PRECISION).alias("sketch")
    )


def estimate_counts(sketches: DataFrame) -> DataFrame:
    """Merge the sketches of one or more exports and estimate counts per category and per plan."""
    scope = when(grouping("sector_use") == 1, "plan").otherwise("category")
    estimates = sketches.groupingSets([SLICE_KEYS, ["fmp"]], *SLICE_KEYS).agg(
        scope.alias("scope"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_nrecs"),
    )
    return estimates.select("scope", *SLICE_KEYS, "approx_nrecs")
