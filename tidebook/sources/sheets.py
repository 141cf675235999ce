"""Readers for Windows-1252 CSV files that share one header: an export or a lookup sheet.

Use ``sources.downloads`` for downloads that have varying schemas or may be malformed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    transform,
    when,
)

from tidebook.functions.csv_text import parse_cell, cells_of
from tidebook.functions.encoding import LATIN_1, from_latin_1
from tidebook.functions.text import parse_integer
from tidebook.schema import NUMERIC_COLUMN_TYPES, require_columns
from tidebook.sources.split_records import read_records

_CSV_OPTIONS = {"escape": '"', "encoding": LATIN_1}


def read_sheet(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read all columns as untrimmed strings and lowercase the column names.

    ``multiline`` allows line breaks in quoted cells, but limits parallelism to one task per file.
    """
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, multiLine=multiline, **_CSV_OPTIONS
    )
    return raw_df.select(
        [
            parse_cell(from_latin_1(raw_df[index])).alias(name.lower())
            for index, name in enumerate(raw_df.columns)
        ]
    )


def read_large_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV like ``read_sheet``, using one task per file split and one shuffle."""
    header_df = spark.read.csv(path, **_CSV_OPTIONS).limit(1)
    (header,) = header_df.select(transform(array("*"), from_latin_1)).first()
    column_names = [name or "" for name in header]
    header_check = assert_true(
        col("cells") == lit(column_names), "a file's header does not conform"
    )
    records = read_records(spark, path).withColumn("cells", cells_of(col("text")))
    return records.filter(
        when(col("is_header"), header_check.isNotNull()).otherwise(True)
    ).select(
        [
            parse_cell(get("cells", index)).alias(name.lower() or f"_c{index}")
            for index, name in enumerate(column_names)
        ]
    )


def read_regulations(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read an export of any size and cast its numeric columns. Non-integer values fail the job.

    Disabling ``multiline`` avoids a shuffle, but is only safe if no cell contains a line break.
    """
    sheet = (
        read_large_sheet(spark, path)
        if multiline
        else read_sheet(spark, path, multiline=False)
    )
    numeric_columns = {
        name: _parse_number_or_raise(name) for name in NUMERIC_COLUMN_TYPES
    }
    return require_columns(sheet).withColumns(numeric_columns)


def read_type_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read which management types are recorded in detail. Records keep their own category."""
    columns = ("management_type", "detailed")
    return require_columns(read_sheet(spark, path), columns, "the type lookup").select(
        *columns
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone rename lookup. A blank new name means unchanged; null means unknown."""
    columns = ("zone", "new_zone_name")
    return require_columns(read_sheet(spark, path), columns, "the zone lookup").select(
        *columns
    )


def _parse_number_or_raise(name: str) -> Column:
    text = col(name)
    error_message = concat(lit(f"{name} is not a whole number: "), text)
    parsed = coalesce(
        parse_integer(text, NUMERIC_COLUMN_TYPES[name]), raise_error(error_message)
    )
    return when(text != "", parsed)
