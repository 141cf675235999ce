"""Scratch storage that survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidebook.session import overridden
from tidebook.sources.filesystem import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidebook-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    path = f"{get_checkpoint_dir(spark)}/tidebook-{label}-{uuid4().hex}"
    Location(spark, path).create_temporary_folder()
    return path


def materialize(
    df: DataFrame, label: str, read_schema: StructType | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, by default with the same schema.

    This truncates lineage in iterative jobs and gives the planner accurate size statistics.
    The write's shuffle files are never reused, so Spark is set to clean them up immediately.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, label)
    with overridden(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.mode("append").parquet(path)
    return spark.read.schema(read_schema or df.schema).parquet(path)
