"""Build an SCD Type 2 history of each customer's recipes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit

from offerchef.dataset import Dataset
from offerchef.keys import CUSTOMER_KEY
from offerchef.operators.joins import union_all
from offerchef.operators.ordering import range_partition_rows
from offerchef.operators.skew import hot_keys
from offerchef.sources.scratch import new_folder, stage, store

_COLUMNS = [
    "opco",
    "customer_hash",
    "valid_from",
    "valid_to",
    "recipe",
    "n_publications",
]


def build_recipe_history(past_recipes: DataFrame) -> DataFrame:
    """Collapse a customer's consecutive publications of the same recipe into one validity interval.

    If any customer key is skewed, intervals are first built within range partitions. Only a
    partition's first and last intervals can cross its boundaries, so only those go through the
    per-customer window.
    """
    intervals = past_recipes.select(
        *CUSTOMER_KEY,
        "recipe",
        col("published_at").alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        lit(1).alias("n_publications"),
    )
    if not any(hot_keys(intervals, CUSTOMER_KEY)):
        return _merge_adjacent_intervals(intervals, CUSTOMER_KEY).select(_COLUMNS)
    partitioned = range_partition_rows(intervals, [*CUSTOMER_KEY, "valid_from"])
    partial_intervals = stage(
        _merge_adjacent_intervals(partitioned, [*CUSTOMER_KEY, "slice"]), "stretches"
    )
    is_boundary = (col("stretch") == 1) | col("valid_to").isNull()
    merged_boundaries = _merge_adjacent_intervals(
        partial_intervals.where(is_boundary), CUSTOMER_KEY
    )
    return union_all([partial_intervals.where(~is_boundary), merged_boundaries]).select(
        _COLUMNS
    )


def _merge_adjacent_intervals(intervals: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge each open interval with the next if recipes match, or close it where the next starts."""
    window = Window.partitionBy(group_cols).orderBy("valid_from")
    is_previous_open = lag(col("valid_to").isNull(), default=False).over(window)
    is_continuation = is_previous_open & col("recipe").eqNullSafe(
        lag("recipe").over(window)
    )
    return (
        intervals.withColumn("starts", ~is_continuation)
        .withColumn("stretch", count_if("starts").over(window))
        .groupBy(*group_cols, "stretch", "recipe")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("n_publications").alias("n_publications"),
        )
        .withColumn("valid_to", coalesce("valid_to", lead("valid_from").over(window)))
    )


def recipe_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write past publications as a history table with validity intervals, and read it back."""
    history = build_recipe_history(Dataset(spark, data_dir).table("past_recipes"))
    return store(history, folder or new_folder(spark, "recipe-history"))
