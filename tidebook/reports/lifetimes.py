"""Reports on how long regulations stay legally valid."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    least,
    percentile_approx,
    product,
)

from tidebook.functions.dates import date_literal
from tidebook.functions.logic import is_true
from tidebook.operators.cleaning import blanks_to_null, parse_dates
from tidebook.operators.compose import block_filter_pushdown
from tidebook.schema import EXPORT_DATE

_PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def survival_curves(records: DataFrame, as_of: date = EXPORT_DATE) -> DataFrame:
    """Compute a Kaplan-Meier curve per category, censoring rules still valid on ``as_of``.

    Regulations are aggregated first, so the windows process only one row per age in days.
    """
    start = col("effective_date")
    end = col("ineffective_date")
    cutoff = date_literal(as_of)
    parsed = parse_dates(blanks_to_null(records)).select(
        "regulation_id", "management_category", start, end
    )
    subjects = (
        block_filter_pushdown(parsed)
        .filter((start <= cutoff) & ~is_true(end <= start))
        .distinct()
    )
    counts_by_age = subjects.groupBy(
        "management_category", datediff(least(end, cutoff), start).alias("age_days")
    ).agg(count("*").alias("n_leaving"), count_if(end <= cutoff).alias("n_lapsed"))

    category_window = Window.partitionBy("management_category")
    at_risk = (
        F.sum("n_leaving")
        .over(category_window.orderBy(desc("age_days")))
        .alias("n_at_risk")
    )
    events = counts_by_age.select(
        "management_category", "age_days", at_risk, "n_lapsed"
    ).filter("n_lapsed > 0")
    conditional_survival = 1 - col("n_lapsed") / col("n_at_risk")
    return events.withColumn(
        "survival",
        product(conditional_survival).over(category_window.orderBy("age_days")),
    )


def validity_quantiles(records: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 days of validity for expiring records, using mergeable sketches."""
    keys = ("fmp", "management_category")
    days = datediff("ineffective_date", "effective_date").alias("days")
    durations = block_filter_pushdown(
        parse_dates(blanks_to_null(records)).select(*keys, days)
    ).filter("days > 0")
    quantiles = percentile_approx(
        "days", [p / 100 for p in _PERCENTILES], _RANK_ACCURACY
    )
    return durations.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        *[
            quantiles[i].alias(f"p{percentile}_days")
            for i, percentile in enumerate(_PERCENTILES)
        ],
    )
