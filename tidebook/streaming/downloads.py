"""Streaming ingestion of downloaded files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2

from tidebook.operators.compose import block_filter_pushdown
from tidebook.operators.sizing import broadcast_if_small, repartition_if_small
from tidebook.sources.downloads import list_empty_downloads, validate_downloads
from tidebook.sources.table import AppendLog, Table
from tidebook.streaming.runner import StreamJob
from tidebook.streaming.sources import stream_csv_folder


def ingest_job(downloads: DataFrame, output: str) -> StreamJob:
    """Append to ``digests``, ``verdicts``, ``rejected`` and ``records`` under ``output``.

    Files whose content was already ingested are skipped. Deduplication uses only digests, so it
    shuffles no file content, and a file delivered many times does not become a hot key.
    """
    spark = downloads.sparkSession
    digests = AppendLog(spark, f"{output}/digests")

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        new_ids = digests.append(
            _find_new_digests(batch_df, digests), batch_number
        ).select("file_id")
        new_files = repartition_if_small(batch_df).join(
            broadcast_if_small(new_ids), "file_id", "left_semi"
        )
        for table_name, df in validate_downloads(new_files)._asdict().items():
            AppendLog(spark, f"{output}/{table_name}").append(df, batch_number)

    return StreamJob(downloads, write_batch, digests)


def folder_ingest_job(spark: SparkSession, input_dir: str, output: str) -> StreamJob:
    """Build an ``ingest_job`` for the CSV files arriving in a directory, including empty files."""
    job = ingest_job(stream_csv_folder(spark, input_dir), output)

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        job.write(
            batch_df.union(list_empty_downloads(batch_df.sparkSession, input_dir)),
            batch_number,
        )

    return replace(job, write=write_batch)


def _find_new_digests(batch_df: DataFrame, digests: Table) -> DataFrame:
    """Return each content ``digest`` not seen in an earlier batch, with its lowest ``file_id``.

    Stored digests are first semi-joined to the batch, so the full table only needs to be scanned.
    """
    digest = sha2("content", 256).alias("digest")
    batch_digests = block_filter_pushdown(
        batch_df.groupBy(digest).agg(F.min("file_id").alias("file_id"))
    )
    if not digests.commits():
        return batch_digests
    seen_digests = digests.read().join(batch_digests, "digest", "left_semi")
    return batch_digests.join(seen_digests, "digest", "left_anti")
