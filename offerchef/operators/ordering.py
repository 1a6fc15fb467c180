"""Rankings and cumulative sums for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from offerchef.operators.joins import lookup_join
from offerchef.sources.scratch import stage


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank as ``place``.

    Spark applies the limit within each input partition before the shuffle, so a large group
    shuffles only ``count`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= count)


def range_partition_rows(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows about evenly, adding the ordered partition ID as ``slice``.

    ``serial`` is consecutive within a partition. Range bounds are sampled, so the result is
    staged: every reader and every retried task must see the same partitions.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    return stage(sorted_df.withColumns(id_cols), "slices")


def with_preceding_sum(
    rows: DataFrame, group: Sequence[str], order: str, weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows (0 if none) as ``output_col``.

    A window over the group would run in one task. Instead, each partition sums its own rows and
    adds the total of earlier partitions. ``group`` must be non-null and ``order`` unique within it.
    """
    total = col("offset") + _preceding_sum(weight, ["slice", *group], "serial")
    return _with_partition_offsets(rows, group, order, weight).select(
        *rows.columns, total.alias(output_col)
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group as ``output_col``."""
    row_number = col("offset") + col("serial") - col("first_serial") + 1
    return _with_partition_offsets(rows, group, order, lit(1)).select(
        *rows.columns, row_number.alias(output_col)
    )


def _with_partition_offsets(
    rows: DataFrame, group: Sequence[str], order: str, weight: Column
) -> DataFrame:
    """Range-partition the rows; ``offset`` is the group's total ``weight`` in prior partitions."""
    partitioned_df = range_partition_rows(rows, [*group, order])
    slice_key = ["slice", *group]
    offsets_df = (
        partitioned_df.groupBy(slice_key)
        .agg(F.sum(weight).alias("total"), F.min("serial").alias("first_serial"))
        .select(
            *slice_key,
            "first_serial",
            _preceding_sum(col("total"), group, "slice").alias("offset")
        )
    )
    return lookup_join(partitioned_df, offsets_df, on=slice_key)


def _preceding_sum(value: Column, group: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))
