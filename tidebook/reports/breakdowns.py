"""Distinct regulation counts by dimensions that the category report does not cover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from tidebook.operators.classify import normalize_type, split_citation
from tidebook.operators.cleaning import clean_records, parse_dates
from tidebook.operators.compose import block_filter_pushdown
from tidebook.operators.joins import join_lookup
from tidebook.operators.lookups import join_type_detail, repair_zone_classes
from tidebook.operators.reshape import expand_sectors
from tidebook.operators.shares import (
    bundle_ids,
    count_regulations,
    filter_countable_records,
    add_share_of_total,
)
from tidebook.schema import PANEL_KEYS, SLICE_KEYS

UNCLASSED = "UNCLASSED"

_NOTICE_PATTERN = r"\A[0-9]{1,9} FR [0-9]{1,9}\z"


def type_report(records: DataFrame, types: DataFrame) -> DataFrame:
    """Compute each management type's share and detailed regulation count per plan and sector."""
    keys = (*PANEL_KEYS, "management_type_use")
    expanded = expand_sectors(
        normalize_type(join_type_detail(filter_countable_records(records), types))
    )
    regulations = expanded.groupBy(*keys, "regulation_id").agg(
        bool_or(col("detailed") == "YES").alias("is_detailed")
    )
    counts = regulations.groupBy(*keys).agg(
        count("*").alias("nrecs"), count_if("is_detailed").alias("n_detailed")
    )
    return add_share_of_total(counts)


def category_trend(records: DataFrame) -> DataFrame:
    """Count new regulations by plan, category and year, filling missing years with zero."""
    keys = ("fmp", "management_category", "calendar_year")
    year = col("calendar_year")
    parsed = parse_dates(filter_countable_records(records))
    with_year = parsed.withColumn("calendar_year", F.year("effective_date"))
    valid_records = block_filter_pushdown(
        with_year.select(*keys, "regulation_id")
    ).filter(year.isNotNull())

    # Fill year gaps forward from each row; a category's first row also covers the earlier years.
    plan_window = Window.partitionBy("fmp")
    category_window = Window.partitionBy("fmp", "management_category").orderBy(year)
    is_first = row_number().over(category_window) == 1
    year_range = sequence(
        when(is_first, F.min(year).over(plan_window)).otherwise(year),
        coalesce(lead(year).over(category_window) - 1, F.max(year).over(plan_window)),
    )
    filled_counts = (
        count_regulations(valid_records, keys)
        .repartition("fmp")
        .withColumns({"years": year_range, "counted_year": year})
        .withColumn("calendar_year", explode("years"))
        .select(
            *keys,
            when(year == col("counted_year"), col("nrecs")).otherwise(0).alias("nrecs")
        )
    )
    shares = add_share_of_total(filled_counts, ("fmp", "calendar_year")).drop("tot")
    return shares.withColumn("running_nrecs", F.sum("nrecs").over(category_window))


def regulation_totals(records: DataFrame) -> DataFrame:
    """Count distinct regulations for every grouping set of plan, sector and category.

    ``totalled`` is a bitmask of the rolled-up dimensions: 4 for plan, 2 for sector and 1 for
    category. Regulations with the same keys are bundled before being exploded into the eight
    grouping sets, whereas a cube would replicate every row.
    """
    grouping_id = col("totalled")
    grouping_cols = [
        when(getbit(grouping_id, lit(len(SLICE_KEYS) - 1 - i)) == 0, col(name)).alias(
            name
        )
        for i, name in enumerate(SLICE_KEYS)
    ]
    bundles = bundle_ids(
        filter_countable_records(records), ("fmp", "sector", "management_category")
    )
    return (
        expand_sectors(bundles)
        .withColumn(
            "totalled", explode(sequence(lit(0), lit(2 ** len(SLICE_KEYS) - 1)))
        )
        .select(grouping_id, *grouping_cols, "bundle", "size")
        .distinct()
        .groupBy(grouping_id, *SLICE_KEYS)
        .agg(F.sum("size").alias("nrecs"))
    )


def zone_class_report(history: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute each plan's regulation shares by zone class. A zone may have several classes."""
    regulation_zones = history.select("fmp", "regulation_id", "fr_citation", "zone_use")
    classified = join_lookup(regulation_zones, repair_zone_classes(classes), "zone_use")
    zone_class = coalesce("zone_class", lit(UNCLASSED)).alias("zone_class")
    counts = classified.groupBy("fmp", zone_class).agg(
        count_distinct(struct("regulation_id")).alias("nrecs"),
        count_distinct("zone_use").alias("n_zones"),
    )
    return add_share_of_total(counts, ["fmp"]).drop("tot")


def notice_summary(records: DataFrame) -> DataFrame:
    """Summarize the changes in each notice with a valid citation, merging its lettered parts."""
    cited = split_citation(clean_records(records)).filter(
        col("fr_citation").rlike(_NOTICE_PATTERN)
    )
    return cited.groupBy("vol", "page").agg(
        count_distinct("regulation_id").alias("n_regulations"),
        count_distinct("fmp").alias("n_plans"),
        count_distinct("management_category").alias("n_categories"),
        count_distinct("common_name").alias("n_species"),
        F.min("effective_date").alias("first_effective"),
        F.max("effective_date").alias("last_effective"),
    )
