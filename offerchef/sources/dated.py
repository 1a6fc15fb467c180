"""Helpers for date-partitioned Parquet tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter


def partitioned_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that emits one file per small partition and splits large ones over tasks."""
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
    writer = partitioned_writer(rows, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def collect_distinct_days(rows: DataFrame, column: str = "offer_date") -> list[date]:
    """Collect sorted distinct dates for partition pruning. Low cardinality makes this safe."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())
