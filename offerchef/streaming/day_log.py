"""Streaming output and state stored in a plain Parquet table, partitioned by day.

Offers arrive up to a week late and must still be processed, so a watermark cannot bound Spark's
state store without dropping rows. With a table, a day's state is read only when a batch needs it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, count, desc, rank

from offerchef.operators.joins import filter_to_batch_keys
from offerchef.sources.revisions import RevisionLog, hash_bucket


@dataclass(frozen=True)
class DayLog(RevisionLog):
    """A log with one revision per micro-batch. Compaction is final at about a day of revisions."""

    day: str = "offer_date"
    settled_after: float = 1024

    def related(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Return rows written before batch ``before`` whose ``key`` may occur in ``batch_df``."""
        n_rows, buckets, days = batch_df.agg(
            count("*"), collect_set(hash_bucket(self.key)), collect_set(self.day)
        ).first()
        history_df = self.read(buckets, days).where(col("revision") < before)
        return filter_to_batch_keys(history_df, batch_df, self.key, n_rows)


def last_written(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows of each key's latest revision. Assumes a batch rewrites all rows of a key."""
    revision_rank = rank().over(Window.partitionBy(key).orderBy(desc("revision")))
    return rows.withColumn("age", revision_rank).where(col("age") == 1).drop("age")
