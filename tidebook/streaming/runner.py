"""Run streaming queries that write their micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidebook.session import overridden
from tidebook.sources.table import Table

# State never expires, so use RocksDB to keep it on executor disks rather than in memory.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each of its micro-batches.

    ``write`` receives the batch and its 1-based number, and may receive the last batch again after
    a restart. ``first_table`` is the table it writes first; the checkpoint is stored in that
    table's directory. A stateful batch should be evaluated only for that first write.
    """

    stream: DataFrame
    write: Callable[[DataFrame, int], object]
    first_table: Table
    mode: str = "append"

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Run at a trigger interval such as ``"5 minutes"``, or until available data is processed.

        The number of state ``partitions`` is fixed on first start and defaults to the session's.
        """
        spark = self.stream.sparkSession
        conf = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if partitions:
            conf["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.foreachBatch(self._write_batch).trigger(
            **trigger
        )
        checkpoint = f"{self.first_table.path}/_checkpoint"
        # The query copies the session config on start, so the original can be restored right after.
        with overridden(spark, conf):
            return writer.start(outputMode=self.mode, checkpointLocation=checkpoint)

    def catch_up(self, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(partitions=partitions).awaitTermination()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        if batch_number < self.first_table.next_number():
            # The batch is already written, but Spark only commits its state if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        self.write(batch_df, batch_number)
