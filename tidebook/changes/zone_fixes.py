"""Apply and track analyst tickets that correct the zone of individual records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tidebook.functions.logic import is_true, all_not_null
from tidebook.operators.joins import join_lookup, join_null_safe


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return each record's latest ticket with a non-empty zone as a ``fix`` struct."""
    valid_fixes = fixes.filter(col("zone") != "").filter(all_not_null("regulation_id"))
    return valid_fixes.groupBy("regulation_id").agg(
        F.max(struct("filed_at", "fix_id", "zone")).alias("fix")
    )


def apply_zone_fixes(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Apply the latest zone fixes, adding ``exported_zone`` (the original) and ``fix_id``."""
    joined = join_lookup(records, get_latest_fixes(fixes), "regulation_id")
    corrections = {
        "zone": coalesce("fix.zone", "zone"),
        "exported_zone": col("zone"),
        "fix_id": col("fix.fix_id"),
    }
    return joined.withColumns(corrections).drop("fix")


def zone_fix_status(records: DataFrame, fixes: DataFrame) -> DataFrame:
    """Report whether each ticket is reflected in the export, or why it does not apply."""
    ticketed_ids = fixes.select("regulation_id").distinct()
    ticketed_records = join_lookup(
        records, ticketed_ids, "regulation_id", how="left_semi"
    )
    zone = coalesce("zone", lit(""))
    export_summary = ticketed_records.groupBy("regulation_id").agg(
        count("*").alias("n_rows"),
        when(F.min(zone) == F.max(zone), F.min(zone)).alias("only_zone"),
    )
    record_state = export_summary.join(get_latest_fixes(fixes), "regulation_id", "left")
    status = (
        when(~is_true(col("zone") != ""), "empty")
        .when(isnull("n_rows"), "unknown_record")
        .when(col("fix_id") != col("fix.fix_id"), "superseded")
        .when(col("zone") == col("only_zone"), "reflected")
        .otherwise("pending")
    )
    return join_null_safe(fixes, record_state, ["regulation_id"], "left").select(
        "fix_id",
        "regulation_id",
        zeroifnull("n_rows").alias("n_rows"),
        status.alias("status"),
    )
