"""A log-structured Parquet table that compacts small appends into a few folders."""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from offerchef.sources import files
from offerchef.sources.literals import create_literal_df
from offerchef.sources.scratch import register_owned_folder, remove_if_owned

_COMMIT_MARKER = "_committed"
_FOLDER_NAME_PATTERN = re.compile(r"(\d{10})-(\d{10})-[0-9a-f]{32}")
_NUM_BUCKETS = 2**14
_ROW_GROUP_BYTES = 8 * 2**20


def hash_bucket(key: Sequence[str]) -> Column:
    return pmod(F.hash(*key), lit(_NUM_BUCKETS))


class RevisionRange(NamedTuple):
    """A folder containing revisions ``first`` through ``last``, inclusive."""

    first: int
    last: int
    folder: str

    @property
    def length(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class RevisionStore:
    """A single-writer store of numbered revisions under ``path``.

    A folder becomes visible once it has a commit marker, and then supersedes the folders whose
    revisions it covers. Writes are therefore atomic, and a failed write leaves the table unchanged.
    """

    spark: SparkSession
    path: str

    def live(self) -> list[RevisionRange]:
        """Return the committed revision ranges that have not been superseded, oldest first."""
        live_ranges = []
        for rev_range in sorted(self._spans(), key=lambda r: (r.first, -r.last)):
            is_superseded = live_ranges and rev_range.last <= live_ranges[-1].last
            if not is_superseded and files.exists(
                self.spark, f"{rev_range.folder}/{_COMMIT_MARKER}"
            ):
                live_ranges.append(rev_range)
        return live_ranges

    def last(self) -> int:
        """Return the latest committed revision number, or -1 if there is none."""
        return max((r.last for r in self.live()), default=-1)

    def commit(self, first: int, last: int, write_func: Callable[[str], None]) -> None:
        """Call ``write_func`` to populate a new folder, then write its commit marker."""
        folder = register_owned_folder(
            self.spark, f"{self.path}/{first:010}-{last:010}-{uuid.uuid4().hex}"
        )
        write_func(folder)
        files.create_file(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def expire(self) -> list[str]:
        """Delete unused folders created by this run, and return those left by earlier runs."""
        unused_ranges = sorted(set(self._spans()) - set(self.live()))
        return [
            r.folder for r in unused_ranges if not remove_if_owned(self.spark, r.folder)
        ]

    def _spans(self) -> list[RevisionRange]:
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.path),
            ),
        )
        return [
            RevisionRange(int(m[1]), int(m[2]), f"{self.path}/{m[0]}") for m in matches
        ]


@dataclass(frozen=True)
class RevisionLog(RevisionStore):
    """A log of rows matching ``schema``, each tagged with the ``revision`` that wrote it.

    When ``max_folders`` is exceeded, the newest folders are compacted. To limit write
    amplification, an older folder is included only once the newer ones together span at least as
    many revisions. ``fold`` optionally reduces the rows during compaction, and a folder with at
    least ``settled_after`` revisions is never compacted again.

    Compacted rows are sorted by a hash bucket of ``key``, so point lookups skip most files and row
    groups. If ``day`` names a date column, each folder is also partitioned by it.
    """

    schema: str
    key: Sequence[str]
    day: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    max_folders: int = 8
    settled_after: float = float("inf")

    def read(
        self,
        buckets: Collection[int] | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the log, optionally pruned to the given buckets and days.

        Rows from other buckets may also be returned. Partitions for other days are never listed.
        """
        return self._read(self.live(), buckets, days)

    def append(self, df: DataFrame, revision: int, replacing: bool = False) -> None:
        """Append a revision unless it already exists, making streaming batch replays idempotent."""
        last_revision = self.last()
        if revision <= last_revision:
            return
        if replacing:
            self.expire()
        df = df.withColumn("revision", lit(revision).cast("long"))
        self._write(0 if replacing else last_revision + 1, revision, df)
        self._merge_newest()

    def _merge_newest(self) -> None:
        candidates = []
        for rev_range in self.live():
            candidates = (
                [*candidates, rev_range]
                if rev_range.length < self.settled_after
                else []
            )
        if len(candidates) <= self.max_folders:
            return
        *older, previous, latest = candidates
        to_compact = [previous, latest]
        while older and older[-1].length <= sum(r.length for r in to_compact):
            to_compact.insert(0, older.pop())

        # Cleanup of the previous compaction is deferred until now to give readers time to finish.
        self.expire()
        df = self._read(to_compact)
        self._write(
            to_compact[0].first,
            latest.last,
            self.fold(df) if self.fold else df,
            sort=True,
        )

    def _write(self, first: int, last: int, df: DataFrame, sort: bool = False) -> None:
        df = df.withColumn("bucket", hash_bucket(self.key))
        partition_cols = [self.day] * bool(self.day)
        if sort:
            range_cols = [*partition_cols, "bucket", xxhash64(*df.columns)]
            df = df.repartitionByRange(*range_cols).sortWithinPartitions(
                *partition_cols, "bucket"
            )
        writer = df.write.partitionBy(partition_cols).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        self.commit(first, last, writer.parquet)

    def _read(
        self, rev_ranges: list[RevisionRange], buckets=None, days=None
    ) -> DataFrame:
        schema = f"{self.schema}, revision bigint, bucket int"
        df = create_literal_df(self.spark, [], schema)
        for rev_range in rev_ranges:
            paths = [rev_range.folder]
            if days is not None:
                paths = [f"{rev_range.folder}/{self.day}={day}" for day in days]
                paths = [path for path in paths if files.exists(self.spark, path)]
            if paths:
                reader = self.spark.read.schema(schema).option(
                    "basePath", rev_range.folder
                )
                df = df.unionByName(reader.parquet(*paths))
        if buckets is not None and len(buckets) < _NUM_BUCKETS // 4:
            df = df.where(f"bucket IN ({', '.join(map(str, buckets or [-1]))})")
        return df.drop("bucket")
