"""Cluster customers by the departments of their offers, using k-means per company.

Initialization is deterministic: all customers start in one segment. While fewer than ``k`` segments
are in use, each iteration finds the departments with the largest within-segment squared error and
seeds a new centroid among the members with a high share of each. Segments that become empty are
reseeded in the same way.

Vectors and centroids are both stored as sparse tables, so any number of departments is supported.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from offerchef.dataset import Dataset
from offerchef.keys import CUSTOMER_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import lookup_join
from offerchef.operators.ordering import top_per_group
from offerchef.sources.literals import create_literal_df
from offerchef.sources.scratch import stage

_SEGMENT_KEY = ["opco", "segment"]
_SEED_SCHEMA = "opco string, segment int, centre int, raised string, by double"
_ERROR_TOLERANCE = 1e-9
# Fixed-point scale for dot products, so equal vectors get equal sums regardless of summation order.
_SCALE = 2**40


def taste_vectors(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each customer's ``n_matches`` and ``shares``, an array of (department, share)."""
    departments = catalog.departments().where(col("department").isNotNull())
    entry = struct("department", col("n").alias("share"))

    def normalize_share(entry: Column) -> Column:
        return entry.withField("share", entry["share"] / col("n_matches"))

    return (
        catalog.join(offers.where(col("customer_hash").isNotNull()), departments)
        .groupBy(*CUSTOMER_KEY, "department")
        .agg(F.sum("copies").alias("n"))
        .groupBy(CUSTOMER_KEY)
        .agg(F.sum("n").alias("n_matches"), collect_list(entry).alias("shares"))
        .withColumn("shares", transform("shares", normalize_share))
    )


def assign_segments(vectors: DataFrame, k: int, extra_iterations: int = 1) -> DataFrame:
    """Add each customer's ``segment``, from 0 to ``k`` - 1.

    Each iteration seeds half of the unused segments. After enough iterations to seed all ``k``,
    another ``extra_iterations`` refine the assignments.
    """
    assigned = stage(vectors.withColumn("segment", lit(0)), "taste-vectors")
    for _ in range((k - 1).bit_length() + extra_iterations):
        moments = _compute_moments(assigned)
        assigned = stage(
            _reassign_segments(assigned, moments, _seed_centroids(moments, k), k),
            "segments",
        )
    return assigned


def with_distances(assigned: DataFrame) -> DataFrame:
    """Replace ``shares`` with ``sq_distance``, the squared distance to the segment centroid."""
    means = _compute_moments(assigned).select(*_SEGMENT_KEY, "department", "mean")
    share, mean = col("share"), col("mean")
    # At most k rows per company, so this is safe to broadcast.
    squared_norms = means.groupBy(_SEGMENT_KEY).agg(F.sum(mean**2).alias("sq_length"))
    sq_distance = F.max("sq_length") + F.sum(share * (share - 2 * mean))
    return (
        lookup_join(_entries(assigned), means, on=[*_SEGMENT_KEY, "department"])
        .join(broadcast(squared_norms), _SEGMENT_KEY)
        .groupBy("opco", "customer_hash", "n_matches", "segment")
        .agg(greatest(sq_distance, lit(0.0)).alias("sq_distance"))
    )


def _entries(assigned: DataFrame) -> DataFrame:
    return assigned.select(*CUSTOMER_KEY, "n_matches", "segment", inline("shares"))


def _compute_moments(assigned: DataFrame) -> DataFrame:
    """Compute share statistics per segment and department.

    ``mean`` is the mean share, ``error`` the sum of squared deviations from it, and ``high`` the
    share-weighted mean share.
    """
    total, squares = col("total"), col("squares")
    sums = (
        _entries(assigned)
        .groupBy(*_SEGMENT_KEY, "department")
        .agg(F.sum("share").alias("total"), F.sum(col("share") ** 2).alias("squares"))
    )
    # At most k rows per company, so this is safe to broadcast.
    segment_sizes = assigned.groupBy(_SEGMENT_KEY).count()
    moments = sums.join(broadcast(segment_sizes), _SEGMENT_KEY).select(
        *_SEGMENT_KEY,
        "department",
        (total / col("count")).alias("mean"),
        (squares - total**2 / col("count")).alias("error"),
        (squares / total).alias("high"),
    )
    return stage(moments, "moments")


def _seed_centroids(moments: DataFrame, k: int) -> DataFrame:
    """Choose the next centroids: segment means, optionally offset in the ``raised`` department."""
    order = [F.round("error", 6).desc(), "department"]
    top_errors = (
        top_per_group(moments, _SEGMENT_KEY, order, k)
        .orderBy(*order, "segment")
        .collect()
    )
    seeds = []
    for opco in {row.opco for row in top_errors}:
        opco_rows = [row for row in top_errors if row.opco == opco]
        centroids = [
            (segment, None, 0.0)
            for segment in sorted({row.segment for row in opco_rows})
        ]
        splits = [row for row in opco_rows if row.error > _ERROR_TOLERANCE][
            : (k - len(centroids) + 1) // 2
        ]
        centroids += [
            (row.segment, row.department, row.high - row.mean) for row in splits
        ]
        seeds += [
            (opco, segment, i, *offset)
            for i, (segment, *offset) in enumerate(centroids)
        ]
    return create_literal_df(moments.sparkSession, seeds, _SEED_SCHEMA)


def _reassign_segments(
    assigned: DataFrame, moments: DataFrame, seeds: DataFrame, k: int
) -> DataFrame:
    """Assign each customer to the nearest centroid within their company."""
    value = col("mean") + when(col("department") == col("raised"), col("by")).otherwise(
        0
    )
    components = moments.join(broadcast(seeds), _SEGMENT_KEY)

    def sum_by_centroid(expr: Column) -> Column:
        return array([F.sum(when(col("centre") == i, expr)) for i in range(k)])

    centroids = components.groupBy("opco", "department").agg(
        sum_by_centroid(value).alias("centres")
    )
    # One row per company, so this is safe to broadcast.
    squared_norms = components.groupBy("opco").agg(
        sum_by_centroid(value**2).alias("sq_lengths")
    )
    products = [
        (col("share") * col("centres")[i] * _SCALE).cast("long") for i in range(k)
    ]
    distances = zip_with(
        "sq_lengths", "dots", lambda sq_norm, dot: sq_norm - 2 * dot / _SCALE
    )
    nearest = array_position(distances, array_min(distances)).cast("int") - 1
    return (
        lookup_join(_entries(assigned), centroids, on=["department", "opco"])
        .repartition(*CUSTOMER_KEY)
        .groupBy(*CUSTOMER_KEY, "n_matches")
        .agg(
            collect_list(struct("department", "share")).alias("shares"),
            array([zeroifnull(F.sum(product)) for product in products]).alias("dots"),
        )
        .join(broadcast(squared_norms), "opco")
        .select(*CUSTOMER_KEY, "n_matches", "shares", nearest.alias("segment"))
    )


def customer_taste_segments(
    spark: SparkSession, data_dir: str, k: int = 8
) -> DataFrame:
    """Segment customers by offered departments, so a recipe style can be set per segment."""
    dataset = Dataset(spark, data_dir)
    return with_distances(
        assign_segments(taste_vectors(dataset.offers, dataset.catalog), k)
    )
