"""Upserts into plain Parquet."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by

from offerchef.sources.revisions import RevisionLog


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per null-safe ``key``, backed by a ``RevisionLog``.

    An upsert writes only the incoming rows, and readers select the latest row per key from at most
    ``compact_every`` folders. Writes are atomic, so a failed write leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    schema: str
    key: list[str]
    compact_every: int = 8

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the latest row per key, with the ``revision`` that wrote it.

        ``buckets`` is a pruning hint; rows from other buckets may also be returned.
        """
        df = self._log.read(buckets)
        n_folders = len({path.rpartition("/")[0] for path in df.inputFiles()})
        return self._newest(df) if n_folders > 1 else df

    def keys_ever(self, condition: Column) -> DataFrame:
        """Return a superset of the keys whose current row matches, without deduplicating."""
        return self._log.read().where(condition).select(self.key)

    def last_revision(self) -> int:
        """Return the latest committed revision number, or -1 if there is none."""
        return self._log.last()

    def upsert(self, df: DataFrame, revision: int | None = None) -> int:
        """Upsert rows, which must have unique keys, and return the revision number.

        An already committed revision is skipped, so a stream can pass its batch ID to make replays
        idempotent.
        """
        revision = self.last_revision() + 1 if revision is None else revision
        self._log.append(df, revision)
        return revision

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the entire table with ``df``."""
        self._log.append(df, self.last_revision() + 1, replacing=True)

    @property
    def _log(self) -> RevisionLog:
        log_args = self.spark, self.path, self.schema, self.key
        return RevisionLog(*log_args, fold=self._newest, max_folders=self.compact_every)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in self.key]
        latest_values = [max_by(name, "revision").alias(name) for name in value_cols]
        return df.groupBy(self.key).agg(*latest_values).select(df.columns)
