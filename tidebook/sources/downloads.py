"""Read and validate raw CSV downloads, loaded as one row of binary content per file.

Each file has its own column order and is accepted or rejected as a whole. Spark's CSV reader
supports neither, so the content is split into records and cells by regular expressions in the JVM.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    decode,
    explode,
    get,
    length,
    lit,
    parse_url,
    replace,
    size,
    split,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
)

from tidebook.functions.csv_text import parse_cell, cells_of, split_records
from tidebook.functions.encoding import LATIN_1
from tidebook.functions.text import empty_to_null, parse_integer
from tidebook.operators.sizing import (
    broadcast_if_small,
    repartition_if_small,
    task_count,
)
from tidebook.schema import (
    DOWNLOAD_COLUMNS,
    NUMERIC_COLUMN_TYPES,
    REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
)
from tidebook.sources.filesystem import input_files
from tidebook.sources.scratch import materialize

ACCEPTED = "accepted"
CSV_FOLDER_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": "true"}
LARGE_FILE_BYTES = 4 * 1024 * 1024

_FILE_COLUMNS = ("file_id", "file_name", "exported_at")
_VALIDATION_COLUMNS = ("status", "missing_columns", "n_records", "n_bad_records")


class ValidationResult(NamedTuple):
    """Per-file validation results, rejected files, and typed records from the accepted files.

    A file's ``status`` is ``accepted``, ``missing_columns`` or ``bad_numbers``.
    """

    verdicts: DataFrame
    rejected: DataFrame
    records: DataFrame


def read_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read downloads from a directory of CSV files or an archive table named ``*.parquet``."""
    if _is_archive(location):
        return repartition_if_small(
            spark.read.schema(TABLE_SCHEMAS["export_files"]).parquet(location)
        )
    return as_downloads(_read_binary_files(spark, location)).union(
        list_empty_downloads(spark, location)
    )


def as_downloads(binary_files: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to the downloads schema, using a hash of the path as the id."""
    return binary_files.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        "content",
    )


def list_empty_downloads(spark: SparkSession, directory: str) -> DataFrame:
    """Return the directory's zero-byte files, which Spark lists but skips when scanning."""
    files = _read_binary_files(spark, directory)
    scanned = files.select(col("_metadata.file_path").alias("scanned_uri"))
    is_scanned = parse_url("uri", lit("PATH")) == parse_url("scanned_uri", lit("PATH"))
    empty_files = input_files(files).join(scanned, is_scanned, "left_anti")
    path = url_decode(replace("uri", lit("+"), lit("%2B")))
    return as_downloads(
        empty_files.withColumns(
            {"path": path, "modificationTime": lit(None), "content": lit(b"")}
        )
    )


def list_downloads(spark: SparkSession, location: str) -> DataFrame:
    """List file metadata to detect added, removed or rewritten files without reading them."""
    files = _read_binary_files(spark, location)
    return files.drop("content").unionByName(
        input_files(files), allowMissingColumns=True
    )


def validate_downloads(
    downloads: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> ValidationResult:
    """Read and parse each download once into a staging table, and derive all results from it.

    Small files are parsed and validated in the task that reads them, without a shuffle or join.
    Large files are split into chunks and repartitioned to avoid straggler tasks.
    """
    is_large = col("is_large")
    content = col("content")
    flagged = downloads.withColumn("is_large", length(content) > large_file_bytes)
    validated = _add_status(
        _parse_records(_split_into_records(flagged, when(~is_large, content)))
    ).select(
        *_FILE_COLUMNS,
        *_VALIDATION_COLUMNS,
        is_large,
        when(is_large | ~_is_accepted(), content).alias("content"),
        when(_is_accepted(), col("records")).alias("records"),
    )
    staged = materialize(validated, "downloads")
    files = staged.filter(~is_large)
    large_files = staged.filter(is_large).select(*_FILE_COLUMNS, content)
    records = files.select("file_id", "records")
    if not large_files.isEmpty():
        file_results, chunks = _validate_in_chunks(large_files, large_file_bytes)
        files = files.unionByName(
            large_files.join(file_results, "file_id"), allowMissingColumns=True
        )
        records = records.union(chunks)
    return ValidationResult(
        files.select("file_id", "file_name", *_VALIDATION_COLUMNS),
        files.filter(~_is_accepted()).select(
            *_FILE_COLUMNS, content, *_VALIDATION_COLUMNS
        ),
        _to_typed_records(records),
    )


def _is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _read_binary_files(spark: SparkSession, location: str) -> DataFrame:
    options = {} if _is_archive(location) else CSV_FOLDER_OPTIONS
    return spark.read.load(location, format="binaryFile", **options)


def _validate_in_chunks(
    files: DataFrame, chunk_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-file validation results and the ``records`` of each chunk of accepted files."""
    chunks = (
        _split_into_records(files, col("content"))
        .selectExpr(
            "*", f"int(size(texts) / length(content) * {chunk_bytes}) + 1 AS step"
        )
        .selectExpr(
            "file_id",
            "missing_columns",
            "positions",
            "explode(transform(sequence(1, size(texts) + 1, step), at -> slice(texts, at, step)))"
            " AS texts",
        )
        .repartition(task_count(files, chunk_bytes))
    )
    parsed = materialize(
        _parse_records(chunks).drop("positions", "texts"), "download-portions"
    )
    counts = (F.sum(name).alias(name) for name in ("n_records", "n_bad_records"))
    file_results = _add_status(
        parsed.groupBy("file_id", "missing_columns").agg(*counts)
    )
    file_results = materialize(file_results, "download-verdicts")
    accepted = parsed.join(
        broadcast_if_small(file_results.filter(_is_accepted())), "file_id", "left_semi"
    )
    return broadcast_if_small(file_results), accepted.select("file_id", "records")


def _split_into_records(downloads: DataFrame, content: Column) -> DataFrame:
    """Split content into record ``texts``; get column positions and missing columns from the header."""
    header = coalesce(cells_of(get("texts", 0)), F.array())
    missing = array_except(
        _header_names(sorted(REQUIRED_COLUMNS, key=str.upper)), "header"
    )
    positions = transform(
        _header_names(DOWNLOAD_COLUMNS),
        lambda name: array_position("header", name).cast("int"),
    )
    return (
        downloads.withColumn("texts", split_records(decode(content, LATIN_1)))
        .withColumn("header", _evaluate_once_per_row(header))
        .withColumn("positions", _evaluate_once_per_row(positions))
        .withColumn("missing_columns", array_join(missing, ","))
        .withColumn("texts", F.slice("texts", 2, size("texts")))
    )


def _parse_records(df: DataFrame) -> DataFrame:
    """Add ``records`` as arrays in ``DOWNLOAD_COLUMNS`` order, with null for missing columns."""

    def extract_values(cells: Column) -> Column:
        return transform(
            "positions", lambda pos: when(pos > 0, parse_cell(get(cells, pos - 1)))
        )

    def has_invalid_number(record: Column) -> Column:
        raw_values = {
            name: record[DOWNLOAD_COLUMNS.index(name)] for name in NUMERIC_COLUMN_TYPES
        }
        numbers = {
            name: parse_integer(raw_values[name], dtype)
            for name, dtype in NUMERIC_COLUMN_TYPES.items()
        }
        return reduce(
            or_,
            (
                (raw_values[name] != "") & numbers[name].isNull()
                for name in NUMERIC_COLUMN_TYPES
            ),
        )

    parsed = df.withColumn(
        "records", transform(transform("texts", cells_of), extract_values)
    )
    arrays_to_count = {
        "n_records": col("records"),
        "n_bad_records": F.filter("records", has_invalid_number),
    }
    return parsed.withColumns(
        {name: size(array).cast("long") for name, array in arrays_to_count.items()}
    )


def _add_status(counts: DataFrame) -> DataFrame:
    status = (
        when(col("missing_columns") != "", "missing_columns")
        .when(col("n_bad_records") > 0, "bad_numbers")
        .otherwise(ACCEPTED)
    )
    return counts.withColumn("status", status)


def _is_accepted() -> Column:
    return col("status") == ACCEPTED


def _to_typed_records(parsed: DataFrame) -> DataFrame:
    column_exprs = (f"record[{i}] AS {name}" for i, name in enumerate(DOWNLOAD_COLUMNS))
    numeric_cols = {
        name: empty_to_null(name).try_cast(dtype)
        for name, dtype in NUMERIC_COLUMN_TYPES.items()
    }
    records = parsed.selectExpr("file_id", "explode(records) AS record")
    return records.selectExpr("file_id", *column_exprs).withColumns(numeric_cols)


def _evaluate_once_per_row(array: Column) -> Column:
    """Prevent Spark from inlining an expression into a lambda and re-evaluating it per element."""
    return explode(F.array(array))


def _header_names(columns: Sequence[str]) -> Column:
    return split(lit(",".join(columns).upper()), ",")
