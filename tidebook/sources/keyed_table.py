"""A merge-on-read table that supports upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from tidebook.functions.logic import is_true, all_not_null
from tidebook.operators.compose import union_by_name
from tidebook.operators.joins import join_null_safe
from tidebook.operators.screening import split_by_bloom_filter
from tidebook.sources.table import Commit, Table

# Optional batch columns: the value that orders a key's versions, and a tombstone flag for rows
# that record a version without any data.
VERSION_COLUMN = "_version"
TOMBSTONE_COLUMN = "_is_marker"

# The stored column that holds the bucket of a row's key.
BUCKET_COLUMN = "key_bucket"

_STAMP_COLUMN = "_stamp"


class KeyedTable:
    """A table that resolves each key to the rows of its latest version.

    A merge appends its batch, so its cost depends on the batch size, not the table size.
    Superseded rows are filtered out on read and removed by compaction after ``compact_every``
    merges. Tombstones are retained so that a late-arriving older version never restores a
    deleted key.

    ``bucket`` is a SQL expression over the keys. Only buckets affected by merges are searched
    for superseded rows, and within them a Bloom filter skips unaffected keys without a shuffle.
    Rows with a null bucket are never superseded.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        bucket: str = "0",
        compact_every: int = 64,
    ):
        self.table = table
        self.keys = keys
        self.bucket = bucket
        self.compact_every = compact_every

    def replace(self, df: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self.table.replace(
            df.withColumn(BUCKET_COLUMN, expr(self.bucket)), commit_number
        ).drop(BUCKET_COLUMN)

    def merge(self, batch: DataFrame, commit_number: int | None = None) -> None:
        """Upsert a batch, replacing all rows of each key unless the stored version is newer.

        If versions are equal or absent, the later batch takes precedence, so replaying a batch
        is idempotent.
        """
        next_number = self.table.next_number()
        commit_number = next_number if commit_number is None else commit_number
        if (
            commit_number >= next_number
            and len(self._pending(None)) >= self.compact_every
        ):
            self.compact()
        version_cols = [VERSION_COLUMN] if VERSION_COLUMN in batch.columns else []
        version_stamp = struct(
            *version_cols, lit(commit_number).cast("bigint").alias("batch")
        )
        versioned_batch = batch.withColumns(
            {_STAMP_COLUMN: version_stamp, BUCKET_COLUMN: expr(self.bucket)}
        )
        self.table.append(versioned_batch.drop(VERSION_COLUMN), commit_number)

    def compact(self) -> None:
        """Rewrite the table without its superseded rows. Read results are unchanged."""
        commit_number = self.table.next_number() - 1
        self.table.replace(self._newest(commit_number), commit_number)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current rows, or the snapshot as of commit number ``through``."""
        latest = self._newest(through)
        return latest.filter(~_is_tombstone(latest)).drop(
            _STAMP_COLUMN, TOMBSTONE_COLUMN, BUCKET_COLUMN
        )

    def effect_of(self, commit_number: int) -> DataFrame:
        """Return the last merge's changelog: ``sign`` is 1 for new rows and -1 for superseded rows."""
        last_commit = self._pending(commit_number)[-1]
        bucket_rows = self.table.read(commit_number).filter(
            self._is_touched_by(last_commit)
        )
        candidates, _ = split_by_bloom_filter(
            bucket_rows, self.table.scan(last_commit), self.keys
        )
        version_stamp = col(_STAMP_COLUMN)
        previous_stamp = when(version_stamp["batch"] < commit_number, version_stamp)
        changed_keys = (
            candidates.filter(version_stamp.isNotNull())
            .groupBy(*self.keys)
            .agg(
                F.max(version_stamp).alias("_newest"),
                F.max(previous_stamp).alias("_before"),
            )
            .filter(col("_newest.batch") == commit_number)
        )
        sign = when(version_stamp == col("_newest"), 1).when(
            version_stamp.eqNullSafe(col("_before")), -1
        )
        affected = join_null_safe(
            candidates.filter(~_is_tombstone(candidates)), changed_keys, self.keys
        )
        changelog = affected.withColumn("sign", sign).filter(all_not_null("sign"))
        return changelog.drop(
            _STAMP_COLUMN, TOMBSTONE_COLUMN, BUCKET_COLUMN, "_newest", "_before"
        )

    def _pending(self, through: int | None) -> list[Commit]:
        return [
            commit for commit in self.table.live_commits(through) if not commit.is_full
        ]

    def _is_touched_by(self, *commits: Commit) -> Column:
        buckets = (
            self.table.scan(*commits)
            .select(BUCKET_COLUMN)
            .dropna()
            .distinct()
            .collect()
        )
        return col(BUCKET_COLUMN).isin([bucket for (bucket,) in buckets])

    def _newest(self, through: int | None) -> DataFrame:
        through = self.table.next_number() - 1 if through is None else through
        df = self.table.read(through)
        pending = self._pending(through)
        if not pending:
            return df
        version_stamp = col(_STAMP_COLUMN)
        is_affected = self._is_touched_by(*pending)
        candidates, unaffected = split_by_bloom_filter(
            df.filter(is_affected), self.table.scan(*pending), self.keys
        )
        versions_by_key = candidates.filter(version_stamp.isNotNull()).groupBy(
            *self.keys
        )
        latest_versions = versions_by_key.agg(F.max(version_stamp).alias("_newest"))
        joined = join_null_safe(candidates, latest_versions, self.keys, "left")
        latest = joined.filter(version_stamp.eqNullSafe(col("_newest"))).drop("_newest")
        return union_by_name(
            [df.filter(isnull(BUCKET_COLUMN) | ~is_affected), unaffected, latest]
        )


def record_table(table: Table) -> KeyedTable:
    """Key a table by regulation id. Ids are roughly sequential, so a bucket spans about 1M ids."""
    return KeyedTable(table, ["regulation_id"], "shiftright(regulation_id, 20)")


def _is_tombstone(df: DataFrame) -> Column:
    return (
        is_true(col(TOMBSTONE_COLUMN)) if TOMBSTONE_COLUMN in df.columns else lit(False)
    )
