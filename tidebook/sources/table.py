"""Parquet tables with atomic commits.

Each write goes to a new, numbered directory under the table path and becomes visible once Spark
writes its ``_SUCCESS`` marker. Nothing is renamed, overwritten or deleted, so an interrupted job
leaves the table unchanged, concurrent readers are unaffected, and object stores work as well as HDFS.
"""

import json
import logging
import math
import re
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidebook.session import overridden
from tidebook.sources.filesystem import Location

_log = logging.getLogger(__name__)

_COMMIT_DIR_PATTERN = re.compile(
    r".*/(?P<number>\d+)-((?P<full>full)|added|since(?P<since>\d+))-\w+"
)
_SCHEMA_FILE = "_schema.json"

# Sentinel for ``Commit.since`` (the first commit number covered) that marks a full snapshot.
_SINCE_BEGINNING = -1

# Each task keeps one file open per partition to avoid sorting and spilling all its rows, and falls
# back to sorting above this many partitions. Small row groups limit the open files' memory usage.
MAX_UNSORTED_PARTITIONS = 63
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_UNSORTED_PARTITIONS + 1)
}
_ROW_GROUP_BYTES = 16 * 1024 * 1024

# Every publish and compaction adds a full snapshot, so favor compression ratio over speed.
_CODEC = "zstd"


class Commit(NamedTuple):
    """A single write that covers commit numbers ``since`` through ``number``, inclusive."""

    number: int
    since: int
    folder: str

    @property
    def is_full(self) -> bool:
        """Whether this commit is a full snapshot of the table."""
        return self.since == _SINCE_BEGINNING

    @property
    def place(self) -> tuple[int, int]:
        """The commit's sort key. For equal numbers, the commit covering the wider range sorts last."""
        return self.number, -self.since


class Table:
    """The latest full snapshot at a path, plus subsequent appends. Supports one writer at a time.

    Writes are idempotent: an already committed ``number`` is skipped, so a batch or streaming
    job can safely retry its last step after an interruption.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by

    def replace(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage."""
        return self._write(df, self._or_next(number), _SINCE_BEGINNING)

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append ``df`` to the table and return the appended rows read back from storage."""
        number = self._or_next(number)
        return self._write(df, number, number)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table, or its state as of commit number ``through``."""
        live = self.live_commits(through)
        if not live:
            raise FileNotFoundError(f"no complete table at {self.path}")
        base, *deltas = live
        df = self.scan(base)
        return (
            df.unionByName(self.scan(*deltas), allowMissingColumns=True)
            if deltas
            else df
        )

    def scan(self, *commits: Commit) -> DataFrame:
        """Read the given commits using the last commit's schema, even if that commit is empty."""
        schema_json = Location(
            self.spark, f"{commits[-1].folder}/{_SCHEMA_FILE}"
        ).read_text()
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.parquet(*(commit.folder for commit in commits))

    def commits(self) -> list[Commit]:
        """Return all finished commits, oldest first, deduplicated by number and kind."""
        finished = filter(self._is_finished, self._begun())
        return list({commit.place: commit for commit in finished}.values())

    def live_commits(self, through: int | None = None) -> list[Commit]:
        """Return the finished commits that no later commit supersedes, oldest first."""
        live = []
        upper_bound = math.inf if through is None else through + 1
        for commit in reversed(self._begun()):
            if commit.number < upper_bound and self._is_finished(commit):
                live.append(commit)
                upper_bound = commit.since
        return live[::-1]

    def superseded_folders(self) -> list[str]:
        """Return directories of superseded commits and aborted writes for a retention job to delete."""
        live = self.live_commits()
        started = self._begun() if live else []
        return [
            commit.folder
            for commit in started
            if commit.place <= live[-1].place and commit not in live
        ]

    def next_number(self) -> int:
        """Return the last finished commit's number plus one, or 0 for a new table."""
        finished = filter(self._is_finished, reversed(self._begun()))
        return next((commit.number + 1 for commit in finished), 0)

    def _or_next(self, number: int | None) -> int:
        return self.next_number() if number is None else number

    def _begun(self) -> list[Commit]:
        """List all started commits from directory names alone, so superseded ones are never opened."""
        folders = Location(self.spark, self.path).children()
        commits = []
        for match in filter(None, map(_COMMIT_DIR_PATTERN.fullmatch, folders)):
            since = (
                _SINCE_BEGINNING
                if match["full"]
                else int(match["since"] or match["number"])
            )
            commits.append(Commit(int(match["number"]), since, match.string))
        return sorted(commits, key=lambda commit: (commit.place, commit.folder))

    def _is_finished(self, commit: Commit) -> bool:
        return Location(self.spark, f"{commit.folder}/_SUCCESS").exists()

    def _write(self, df: DataFrame, number: int, since: int) -> DataFrame:
        kind = {_SINCE_BEGINNING: "full", number: "added"}.get(since, f"since{since}")
        new_commit = Commit(
            number, since, f"{self.path}/{number:08d}-{kind}-{uuid4().hex[:12]}"
        )
        potential_conflicts = [
            commit for commit in self._begun() if commit.place >= new_commit.place
        ]
        finished = {
            commit.place: commit
            for commit in filter(self._is_finished, potential_conflicts)
        }
        if new_commit.place in finished:
            _log.info("%s is complete already", finished[new_commit.place].folder)
            return self.scan(finished[new_commit.place])
        if finished:
            raise ValueError(
                f"write {number} would be hidden by {finished[max(finished)].folder}"
            )
        Location(self.spark, f"{new_commit.folder}/{_SCHEMA_FILE}").write_text(
            df.schema.json()
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if new_commit.is_full and self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
            writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        with overridden(df.sparkSession, _CONCURRENT_WRITERS_CONF):
            writer.parquet(new_commit.folder, "append", compression=_CODEC)
        _log.info("wrote %s", new_commit.folder)
        return self.scan(new_commit)


class AppendLog(Table):
    """A table for unbounded appends that uses tiered compaction to stay fast to open.

    Every 16th append compacts the last 16 into one commit, every 256th the last 256, and so on. After
    a million appends, a reader opens at most 75 directories and each row has been rewritten at most
    four times.
    """

    fold_every = 16

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append ``df``, compact if due, and return the appended rows read back from storage."""
        number = self._or_next(number)
        appended_df, span = super().append(df, number), 1
        while number and number % (span * self.fold_every) == 0:
            span *= self.fold_every
        to_compact = [
            commit
            for commit in self.live_commits(number)
            if commit.since > number - span
        ]
        if len(to_compact) > 1:
            self._write(self.scan(*to_compact), number, to_compact[0].since)
        return appended_df
