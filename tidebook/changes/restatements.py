"""Find historical periods where database changes restated the effective value of a series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from tidebook.changes.feed import is_delete, latest_changes
from tidebook.functions.dates import inclusive_day_count
from tidebook.functions.logic import all_not_null
from tidebook.operators.compose import union_by_name
from tidebook.operators.intervals import merge_runs
from tidebook.operators.joins import join_lookup
from tidebook.operators.keys import KEY_COLUMNS
from tidebook.operators.screening import split_by_bloom_filter
from tidebook.plans.history import build_history
from tidebook.schema import EXPORT_DATE, RECORD_COLUMNS, SERIES_KEYS
from tidebook.sources.scratch import materialize
from tidebook.timelines.selection import cap_end_date_at
from tidebook.timelines.values import (
    EFFECTIVE_RULE_COLUMNS,
    build_effective_rule_timeline,
)

_SIDES = ("old", "new")


def restated_periods(
    records: DataFrame,
    changes: DataFrame,
    types: DataFrame,
    zones: DataFrame,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Return the maximal date ranges where a value was ``added``, ``removed`` or ``changed``.

    Old values come from the export; new values come from the export with all changes applied.
    Only series that gain or lose a record through a change are resolved.
    """
    affected_rows = _get_affected_series_rows(records, changes, types, zones)
    running_window = Window.partitionBy(*KEY_COLUMNS).orderBy("day")
    filled_steps = union_by_name(
        _build_value_steps(affected_rows, side, as_of) for side in _SIDES
    ).withColumns(
        {
            side: last(side, ignorenulls=True).over(running_window)["limit"]
            for side in _SIDES
        }
    )
    restated = when(~col("old").eqNullSafe(col("new")), struct(*_SIDES))
    periods = merge_runs(filled_steps, restated).withColumn(
        "last_day", cap_end_date_at(as_of, "last_day")
    )
    kind = when(isnull("outcome.old"), "added").when(isnull("outcome.new"), "removed")
    return periods.select(
        "key.*",
        "first_day",
        "last_day",
        inclusive_day_count("first_day", "last_day").alias("n_days"),
        kind.otherwise("changed").alias("kind"),
        *(
            col(f"outcome.{side}.{field}").alias(f"{side}_{field}")
            for side in _SIDES
            for field in ("value", "units")
        ),
    )


def _get_affected_series_rows(
    records: DataFrame, changes: DataFrame, types: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return history rows of affected series, tagged by ``side`` (null if on both sides).

    Bloom filter false positives may include a few unaffected series. These are included in
    full, so they compare equal on both sides.
    """
    changed_ids = changes.select("regulation_id", lit("old").alias("side")).distinct()
    candidates, unchanged = split_by_bloom_filter(
        records.select(*RECORD_COLUMNS), changes, ["regulation_id"]
    )
    exported = union_by_name(
        [join_lookup(candidates, changed_ids, "regulation_id"), unchanged]
    )
    upserts = (
        latest_changes(changes).filter(~is_delete()).withColumn("side", lit("new"))
    )
    history = build_history(
        exported.union(upserts.select(exported.columns)), types, zones
    )
    series_hash = xxhash64(*SERIES_KEYS).alias("series")
    rows = materialize(
        history.select(*EFFECTIVE_RULE_COLUMNS, "side", series_hash), "both-histories"
    )
    affected_rows, _ = split_by_bloom_filter(
        rows, rows.filter(all_not_null("side")), ["series"]
    )
    return affected_rows


def _build_value_steps(history: DataFrame, side: str, as_of: date) -> DataFrame:
    """Build one side's value timeline. A step's ``limit`` is null if no value is in effect."""
    steps = build_effective_rule_timeline(
        history.filter(coalesce("side", lit(side)) == side), as_of
    )
    limit = struct("rule.value", col("rule.value_units").alias("units"))
    step = struct(when(all_not_null("rule.value"), limit).alias("limit"))
    return steps.select(*KEY_COLUMNS, "day", step.alias(side))
