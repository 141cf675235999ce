"""Parallel reader for CSV files with line breaks in quoted cells.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside quotes. However, a multiline record has an odd number of quotes on its first
and last lines only. Counting those lines per file split and taking a running total across splits
determines whether each line is a complete record and, if not, which record it belongs to.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    raise_error,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tidebook.functions.csv_text import is_single_record
from tidebook.functions.encoding import LATIN_1


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``text`` as ISO-8859-1, flagging the first in each file as ``is_header``.

    A stray quote in an unquoted cell would misalign all later records, so it fails the job.
    """
    lines = _read_lines_with_quote_parity(spark, path)
    is_single_line = expr("odd = 0 AND odd_before % 2 = 0")
    sorted_lines = sort_array(collect_list(struct("start", "line", "text")))
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy("file", expr("odd_before DIV 2"))
        .agg(
            regexp_replace(array_join(sorted_lines["text"], "\n"), r"\r\z", "").alias(
                "text"
            ),
            bool_or("is_header").alias("is_header"),
        )
    )
    text = col("text")
    quote_error = raise_error(
        concat(lit("a quote is out of place in: "), text.substr(1, 200))
    )
    validated = multiline_records.select(
        when(is_single_record(text), text).otherwise(quote_error), "is_header"
    )
    single_line_records = lines.filter(is_single_line & ~col("is_blank"))
    return single_line_records.select(
        rtrim(text, lit("\r")).alias("text"), "is_header"
    ).union(validated)


def _read_lines_with_quote_parity(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their quote parity (``odd``) and the count of preceding odd-parity lines."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length AS length",
        "monotonically_increasing_id() AS line",
        f"decode(binary(value), '{LATIN_1}') AS text",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
        r"value IN ('', '\r') AS is_blank",
    )
    split_keys = ["file", "start", "length"]
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_splits = (
        Window.partitionBy("file").orderBy("start").rowsBetween(*preceding_frame)
    )
    preceding_lines = (
        Window.partitionBy(*split_keys).orderBy("line").rowsBetween(*preceding_frame)
    )
    split_carries = (
        lines.groupBy(split_keys)
        .agg(F.sum("odd").alias("odd"))
        .select(
            *split_keys, zeroifnull(F.sum("odd").over(preceding_splits)).alias("carry")
        )
    )
    carry = coalesce(
        "carry", raise_error(lit("a file changed while it was being read"))
    )
    return lines.join(
        split_carries.hint("shuffle_hash"), split_keys, "left"
    ).withColumns(
        {
            "odd_before": carry + zeroifnull(F.sum("odd").over(preceding_lines)),
            "is_header": (col("start") == 0)
            & (count_if(~col("is_blank")).over(preceding_lines) == 0),
        }
    )
