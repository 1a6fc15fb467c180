"""Connected components by iterative graph contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each pass merges every node into its lowest-ranked neighbour. With a random ranking, this removes a
constant fraction of the nodes in expectation, so even a long chain converges in a logarithmic
number of passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from offerchef.operators.joins import fits_broadcast, lookup_join
from offerchef.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``: longs) with one node of its ``component``."""
    edges = stage(edges.select("a", "b").distinct(), "edges")
    passes, use_broadcast = [], False
    while not passes or not edges.isEmpty():
        # Two passes with the same seed collapse any star, the usual shape of a duplicate cluster.
        merges = stage(_find_min_neighbours(edges, seed=len(passes) // 2), "merges")
        use_broadcast = use_broadcast or fits_broadcast(merges)
        passes.append((merges, use_broadcast))
        edges = stage(_contract_edges(edges, merges, use_broadcast), "edges")

    (labels, _), *later_passes = passes
    for merges, use_broadcast in later_passes:
        labels = _relabel(
            labels if use_broadcast else stage(labels, "labels"),
            merges,
            use_broadcast,
            "component",
        )
    return stage(labels, "components") if later_passes else labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_key(endpoint: str) -> Column:
        return struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("end"))

    min_endpoint = least(rank_key("a"), rank_key("b")).alias("lower_end")
    return (
        edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("lower_end")["end"].alias("component"))
    )


def _contract_edges(
    edges: DataFrame, merges: DataFrame, use_broadcast: bool
) -> DataFrame:
    merged = _relabel(edges, merges, use_broadcast, "a", "b").where(
        col("a") != col("b")
    )
    return merged.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel(
    df: DataFrame, labels: DataFrame, use_broadcast: bool, *columns: str
) -> DataFrame:
    """Replace node IDs in ``columns`` with component labels, leaving unlabelled nodes unchanged."""
    for column in columns:
        lookup = labels.select(
            col("node").alias(column), col("component").alias("label")
        )
        labelled = lookup_join(df, lookup, on=[column], how="left", small=use_broadcast)
        df = labelled.withColumn(column, coalesce("label", column)).drop("label")
    return df
