"""Detection of names that differ only in case, dashes or spacing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, min_by, struct

from tidebook.functions.text import normalize_spelling
from tidebook.operators.compose import block_filter_pushdown
from tidebook.schema import SPECIES_COLUMNS


def spelling_variants(records: DataFrame) -> DataFrame:
    """List the variants of each inconsistently spelled zone or species name.

    The most frequent variant is ``preferred``. Spellings are aggregated first, so each is
    normalized once regardless of how many records use it.
    """
    spellings = (
        records.unpivot([], ["zone", *SPECIES_COLUMNS], "column_name", "spelling")
        .filter(col("spelling") != "")
        .groupBy("column_name", "spelling")
        .agg(normalize_spelling("spelling").alias("folded"), count("*").alias("n_rows"))
    )
    name_window = Window.partitionBy("column_name", "folded")
    most_common = min_by("spelling", struct(-col("n_rows"), "spelling"))
    return (
        block_filter_pushdown(spellings)
        .filter(col("folded") != "")
        .withColumns(
            {
                "preferred": most_common.over(name_window),
                "variants": count("*").over(name_window),
            }
        )
        .filter(col("variants") > 1)
        .drop("variants")
    )
