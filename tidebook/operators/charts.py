"""Renderer-independent geometry for one pie chart per plan and sector.

These steps run after aggregation, so their windows process one row per slice, not per regulation.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    dense_rank,
    desc_nulls_first,
    row_number,
    sort_array,
    struct,
)

from tidebook.schema import PANEL_KEYS

_SLICE_FIELDS = (
    "panel",
    "sector_use",
    "management_category",
    "nrecs",
    "tot",
    "labels",
    "n_below",
)


def facet_panels(shares: DataFrame) -> DataFrame:
    """Add ``panel``, the 1-based rank of each row's sector within its plan."""
    plan_window = Window.partitionBy("fmp").orderBy(asc_nulls_last("sector_use"))
    return shares.withColumn("panel", dense_rank().over(plan_window))


def stack_slices(shares: DataFrame) -> DataFrame:
    """Stack each panel's categories from 0 to 1, with the alphabetically first on top.

    Adds ``n_below``, the regulation count below a slice, plus ``ymin``, ``ymax`` and ``ymid``.
    Sums integer counts rather than fractions so that adjacent slice boundaries match exactly.
    """
    window = Window.partitionBy(*PANEL_KEYS).orderBy(
        desc_nulls_first("management_category")
    )
    count = col("nrecs")
    n_below = col("n_below")
    total = col("tot")
    return shares.withColumn("n_below", F.sum(count).over(window) - count).withColumns(
        {
            "ymin": n_below / total,
            "ymax": (n_below + count) / total,
            "ymid": (n_below + count / 2) / total,
        }
    )


def slice_angles(slices: DataFrame) -> DataFrame:
    """Add each slice's start, end and label angles in radians, clockwise from the top."""
    y_columns = {"theta_start": "ymin", "theta_end": "ymax", "theta_label": "ymid"}
    return slices.withColumns(
        {angle: col(y) * math.tau for angle, y in y_columns.items()}
    )


def nest_by_plan(slices: DataFrame) -> DataFrame:
    """Return one row per plan with its title, position and an array of slices in drawing order."""
    sortable_slice = struct("panel", "n_below", struct(*_SLICE_FIELDS).alias("slice"))
    plans = slices.groupBy("fmp").agg(
        F.max("panel").alias("n_panels"),
        sort_array(collect_list(sortable_slice))["slice"].alias("slices"),
    )
    position = row_number().over(Window.orderBy(asc_nulls_last("fmp")))
    return plans.select(
        "fmp",
        col("fmp").alias("title"),
        position.alias("plan_no"),
        "n_panels",
        "slices",
    )
