"""Backfill a streaming job's tables by replaying archived input."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidebook.operators.sizing import task_count
from tidebook.sources.filesystem import input_file_count
from tidebook.sources.inputs import read_table, table_path
from tidebook.sources.scratch import create_scratch_dir
from tidebook.streaming.runner import StreamJob
from tidebook.streaming.sources import FILES_PER_BATCH, stream_table

DEFAULT_BATCHES = 3

_BYTES_PER_STATE_PARTITION = 16 * 1024 * 1024


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_factory: Callable[[DataFrame], StreamJob],
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Stream a table from ``data_dir`` through a job in at least ``batches`` micro-batches.

    An archive with enough files is streamed in place; otherwise it is first split into more files.
    """
    archive = read_table(spark, data_dir, table_name)
    input_dir = table_path(data_dir, table_name)
    if input_file_count(archive) < max(batches, 2):
        input_dir = create_scratch_dir(spark, "replay")
        records_per_file = math.ceil(archive.count() / batches)
        archive.write.option("maxRecordsPerFile", records_per_file).parquet(
            input_dir, "append"
        )
        archive = spark.read.schema(archive.schema).parquet(input_dir)
    files_per_batch = min(input_file_count(archive) // batches or 1, FILES_PER_BATCH)
    stream = stream_table(spark, input_dir, table_name, files_per_batch)
    job_factory(stream).catch_up(task_count(archive, _BYTES_PER_STATE_PARTITION))
