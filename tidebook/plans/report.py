"""Report that breaks down each plan's regulations by management category."""

from pyspark.sql import DataFrame

from tidebook.operators.charts import (
    facet_panels,
    nest_by_plan,
    slice_angles,
    stack_slices,
)
from tidebook.operators.shares import (
    count_regulations,
    expand_countable_records,
    filter_plan,
    add_percent_label,
    add_share_of_total,
    sort_shares,
)


def category_shares(df: DataFrame) -> DataFrame:
    """Compute the count, total, share and label per plan, sector and category.

    ``df`` is a history (stored or lazy) or a raw export. The counts are repartitioned by plan
    once, and all subsequent windows reuse that partitioning.
    """
    by_sector = df if "sector_use" in df.columns else expand_countable_records(df)
    return add_percent_label(
        add_share_of_total(count_regulations(by_sector).repartition("fmp"))
    )


def category_report(df: DataFrame) -> DataFrame:
    """Return all plans' shares with pie chart geometry, sorted by plan, sector and category."""
    return sort_shares(slice_angles(_build_slices(df)).drop("n_below"))


def plan_report(df: DataFrame, plan: str | None = None) -> DataFrame:
    """Return the report for one plan (empty if unknown), or for all if ``plan`` is ``None``."""
    return category_report(filter_plan(df, plan))


def chart_bundles(df: DataFrame) -> DataFrame:
    """Return one record per plan with all the data needed to render its chart."""
    return nest_by_plan(_build_slices(df))


def _build_slices(df: DataFrame) -> DataFrame:
    return stack_slices(facet_panels(category_shares(df)))
