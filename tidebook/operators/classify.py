"""Classification of cleaned records by citation, type and status."""

from collections.abc import Sequence

from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    dayofyear,
    isnull,
    lit,
    substring_index,
    when,
)

from tidebook.functions.logic import to_flag, is_true
from tidebook.functions.text import remove_first
from tidebook.operators.steps import Columns, ColumnStep

# Type, category and status values in the export that need special handling.
CLOSURE = "CLOSURE"
REOPENING = "REOPENING"
ADJUSTMENT = "ADJUSTMENT"
TEMPORAL_CONTROLS = "TEMPORAL CONTROLS"
ONCE = "ONCE"
SEASONAL = "SEASONAL"
WEEKLY = "WEEKLY RECURRING"
MONTHLY = "MONTHLY RECURRING"
DAILY = "DAILY"

# Status types and closure/reopening values used in the history table.
SIMPLE = "SIMPLE"
RECURRING = "RECURRING"
COMPLEX = "COMPLEX"
CLOSE = "CLOSE"
OPEN = "OPEN"


@ColumnStep
def split_citation() -> Columns:
    """Parse ``<volume> FR <page>`` into ``vol`` and ``page``. Non-integer parts become null."""
    return {
        "vol": substring_index("fr_citation", " FR", 1).try_cast("int"),
        "page": substring_index("fr_citation", "FR ", -1).try_cast("int"),
    }


@ColumnStep
def flag_adjustment() -> Columns:
    """Add ``adjustment``: 1 for a rule that temporarily overrides an existing rule.

    This covers explicit adjustment types and reopenings with an ineffective date, except for
    reopenings that are temporal controls expiring on the last day of the year.
    """
    rule_type = col("management_type")
    expiry_date = col("ineffective_date")
    at_year_end = dayofyear(date_add(expiry_date, 1)) == 1
    is_year_end_control = is_true(
        at_year_end & (col("management_category") == TEMPORAL_CONTROLS)
    )
    is_temp_reopening = (
        (rule_type == REOPENING) & expiry_date.isNotNull() & ~is_year_end_control
    )
    return {"adjustment": to_flag(rule_type.contains(ADJUSTMENT) | is_temp_reopening)}


@ColumnStep
def normalize_type() -> Columns:
    """Add ``management_type_use``, mapping adjustments and reopenings to the type they modify."""
    rule_type = col("management_type")
    base_type = when(rule_type == REOPENING, CLOSURE).otherwise(
        remove_first(rule_type, f" {ADJUSTMENT}")
    )
    return {"management_type_use": base_type}


@ColumnStep
def closure_value() -> Columns:
    """Set ``value`` to distinguish closures from reopenings, which share a normalized type."""
    rule_type = col("management_type")
    state = when(rule_type == CLOSURE, CLOSE).when(rule_type == REOPENING, OPEN)
    return {"value": coalesce(state, "value")}


@ColumnStep
def default_status() -> Columns:
    """Add ``management_status_use``, defaulting a null status to ``ONCE``."""
    return {"management_status_use": coalesce("management_status", lit(ONCE))}


@ColumnStep
def classify_status(
    recurring: Sequence[str] = (SEASONAL, WEEKLY, MONTHLY, DAILY)
) -> Columns:
    """Add ``status_type``: ``SIMPLE`` (one-off), ``RECURRING`` or, otherwise, ``COMPLEX``."""
    status = col("management_status_use")
    is_recurring = status.isin(*recurring)
    status_type = (
        when(status == ONCE, SIMPLE).when(is_recurring, RECURRING).otherwise(COMPLEX)
    )
    return {"status_type": status_type}


@ColumnStep
def flag_removed() -> Columns:
    """Add ``reg_removed``: 1 if effective and ineffective dates match, which ends another rule."""
    is_same_day = col("effective_date") == col("ineffective_date")
    return {"reg_removed": to_flag(is_same_day)}


@ColumnStep
def flag_general_complex() -> Columns:
    """Add the ``general`` (one-off rule with a null value) and ``complex`` flags."""
    status_type = col("status_type")
    return {
        "general": to_flag((status_type == SIMPLE) & isnull("value")),
        "complex": to_flag(status_type == COMPLEX),
    }


CLASSIFICATION_LAYERS = (
    (
        split_citation,
        flag_adjustment,
        normalize_type,
        closure_value,
        default_status,
        flag_removed,
    ),
    (classify_status,),
    (flag_general_complex,),
)
