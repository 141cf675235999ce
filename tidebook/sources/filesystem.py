"""File utilities for any file system available through the session's Hadoop configuration."""

from contextlib import closing

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """List child paths with a single listing call; empty if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return _to_scala_seq(self._jvm, paths).mkString("\n").splitlines()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, keeping the list in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = _to_scala_seq(jvm, df._jdf.inputFiles())
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def input_file_count(df: DataFrame) -> int:
    """Return the number of input files of ``df``."""
    return len(df._jdf.inputFiles())


def _to_scala_seq(jvm: JVMView, array: JavaObject) -> JavaObject:
    return jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array)
