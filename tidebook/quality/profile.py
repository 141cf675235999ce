"""Column-level profiling of an export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    get,
    length,
    lit,
    posexplode,
    when,
)

from tidebook.functions.encoding import is_non_ascii


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute each column's null, blank, padded, non-ASCII and distinct counts, and max length.

    The table is scanned once and aggregated to a count per column and value, so a frequent value
    is shuffled once per task and checked only once overall.
    """
    column_names = lit([name.lower() for name in records.columns])
    string_values = array(
        *[records[i].cast("string") for i in range(len(records.columns))]
    )
    value_counts = (
        records.select(posexplode(string_values).alias("position", "text"))
        .groupBy("position", "text")
        .count()
    )
    zero_counts = records.sparkSession.range(
        len(records.columns), numPartitions=1
    ).select(col("id").cast("int").alias("position"), lit(0).alias("count"))
    text = col("text")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(get(column_names, "position").alias("column_name"))
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(text.isNull()).alias("n_null"),
            count_rows_where(text == "").alias("n_blank"),
            count_rows_where(btrim(text, lit(" \t")) != text).alias("n_padded"),
            count_rows_where(is_non_ascii(text)).alias("n_non_ascii"),
            count(text).alias("n_distinct"),
            F.max(length(text)).alias("max_length"),
        )
    )
