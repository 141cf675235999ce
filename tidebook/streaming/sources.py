"""Streaming file sources for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tidebook.schema import TABLE_SCHEMAS
from tidebook.sources.downloads import CSV_FOLDER_OPTIONS, as_downloads

FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the named table's schema."""
    return _create_stream_reader(
        spark, TABLE_SCHEMAS[table_name], files_per_batch
    ).parquet(input_dir)


def stream_csv_folder(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the CSV files arriving in a directory as downloads. Empty files produce no rows."""
    reader = _create_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    return as_downloads(
        reader.load(input_dir, format="binaryFile", **CSV_FOLDER_OPTIONS)
    )


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that accepts files over a week older than the newest, unlike the default."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
