"""Find near-duplicate baskets, as pairs and as families (connected components).

Two baskets are similar if their Jaccard similarity is at least 3/4, that is, if together they have
at most one material outside the intersection for every three in it. Both searches are exact, and
neither compares baskets just because they share a popular article.

* A short basket enumerates its *cores*: the subsets left after dropping a few materials. Baskets
  that share a core and dropped few enough in total are similar, so the join has no false positives.
* A long basket has too many cores. Its materials are hashed into a few buckets (*parts*), and each
  combination of four of its rarer materials within a part forms a signature. Similar baskets share
  enough rare materials that four must hash to the same part. These are the k-wise signatures of
  Wang et al., "Local similarity search for unstructured text" (2016).
"""

from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)

from offerchef.baskets.food import explode_baskets, format_basket, build_food_baskets
from offerchef.dataset import Dataset
from offerchef.keys import ARTICLE
from offerchef.operators.components import connected_components
from offerchef.operators.joins import (
    lookup_join,
    many_to_many_join,
    salted_join,
    union_all,
)
from offerchef.operators.skew import hot_keys
from offerchef.session import run_concurrently
from offerchef.sources.literals import create_literal_df
from offerchef.sources.scratch import stage

SIMILARITY_THRESHOLD = Fraction(3, 4)

# A basket of 15 materials has 576 cores; one of 16 would have 2,517.
_MAX_SHORT_BASKET_SIZE = 15
_CORE_KEY = ["core_hash", "core_check"]

_SIGNATURE_SIZE = 4
# Approximate number of materials per part, which yields a few signatures per material.
_MATERIALS_PER_PART = 8

# When more than this many long baskets share a signature, they are probably near-duplicates.
_HOT_SIGNATURE_THRESHOLD = 64


def similar_pairs(baskets: DataFrame) -> DataFrame:
    """Return each similar pair once, with ``materials_a``, ``materials_b`` and ``similarity``."""
    candidates = run_concurrently(
        baskets.sparkSession,
        lambda: _find_short_pairs(baskets),
        lambda: _find_long_candidates(_compute_signatures(baskets)),
    )
    return _verified(union_all(candidates), baskets)


def families(baskets: DataFrame, crowd: int = _HOT_SIGNATURE_THRESHOLD) -> DataFrame:
    """Label each basket with its connected ``component`` in the similarity graph.

    ``is_alone`` is true for baskets that are not similar to any other.
    """
    long_pair_baskets = _filter_long_pair_baskets(baskets)
    edges = run_concurrently(
        baskets.sparkSession,
        lambda: _build_short_edges(baskets),
        lambda: _build_long_edges(long_pair_baskets, crowd),
    )
    labels = connected_components(union_all(edges).where(col("a") != col("b")))
    labelled = baskets.join(
        labels.withColumnRenamed("node", "basket_id"), "basket_id", "left"
    )
    labelled = labelled.withColumn("is_alone", col("component").isNull())
    return labelled.withColumn("component", coalesce("component", "basket_id"))


def _filter_long_pair_baskets(baskets: DataFrame) -> DataFrame:
    """Keep long baskets and those large enough to be similar to one."""
    return baskets.where(
        F.size("materials")
        >= _ceil_fraction(SIMILARITY_THRESHOLD, lit(_MAX_SHORT_BASKET_SIZE + 1))
    )


def _find_short_pairs(baskets: DataFrame) -> DataFrame:
    """Return similar pairs of short baskets, once per shared core that proves their similarity."""
    cores = _generate_cores(baskets)
    dropped, slack = col("dropped"), col("spare")
    left_cores = cores.select(
        *_CORE_KEY,
        col("basket_id").alias("a"),
        dropped.alias("dropped_a"),
        explode(sequence(lit(0), least(dropped, slack))).alias("dropped"),
    )
    right_cores = cores.where(dropped <= slack).withColumnRenamed("basket_id", "b")
    return (
        many_to_many_join(left_cores, right_cores, on=[*_CORE_KEY, "dropped"])
        .where((dropped < col("dropped_a")) | (col("a") < col("b")))
        .select("a", "b")
    )


def _build_short_edges(baskets: DataFrame) -> DataFrame:
    """Return a subset of the similar short-basket pairs that preserves connectivity.

    A basket that matches any other on a core also matches that core's hub, the basket that dropped
    the fewest materials. Each basket therefore needs only one edge per core, to the hub.
    """
    cores = _generate_cores(baskets)
    hubs = (
        cores.where(col("dropped") <= col("spare"))
        .groupBy(_CORE_KEY)
        .agg(
            F.min("dropped").alias("hub_dropped"),
            min_by("basket_id", "dropped").alias("b"),
        )
    )
    return (
        salted_join(cores.withColumnRenamed("basket_id", "a"), hubs, on=_CORE_KEY)
        .where((col("hub_dropped") <= col("spare")) & (col("a") != col("b")))
        .select("a", "b")
    )


def _build_long_edges(baskets: DataFrame, crowd: int) -> DataFrame:
    """Return a subset of the similar pairs involving a long basket that preserves connectivity.

    When more than ``crowd`` long baskets share a signature, its baskets are first compared with one
    hub among them. Those that match are connected through the hub and skip pairwise comparison.
    """
    signatures = _compute_signatures(baskets)
    hubs = stage(
        signatures.groupBy("signature")
        .agg(count_if("leads").alias("n_long"), F.min("basket_id").alias("b"))
        .where(col("n_long") > crowd),
        "hubs",
    )
    if hubs.isEmpty():
        return _verified(_find_long_candidates(signatures), baskets).select("a", "b")

    with_hubs = lookup_join(
        signatures.drop("is_linked"), hubs, on=["signature"], how="left"
    )
    hub_candidates = with_hubs.where(col("b").isNotNull()).select(
        col("basket_id").alias("a"), "b"
    )
    hub_edges = stage(_verified(hub_candidates, baskets).select("a", "b"), "spokes")
    linked = hub_edges.toDF("basket_id", "b").withColumn("is_linked", lit(True))
    signatures = lookup_join(
        with_hubs, linked, on=["basket_id", "b"], how="left"
    ).fillna({"is_linked": False})
    return union_all(
        [hub_edges, _verified(_find_long_candidates(signatures), baskets)]
    ).select("a", "b")


def _ceil_fraction(share: Fraction, size: Column) -> Column:
    return ceil(size * share.numerator / share.denominator)


def _generate_cores(baskets: DataFrame) -> DataFrame:
    """Generate each short basket's cores, with the ``dropped`` count and remaining slack (``spare``).

    A core is identified by two 64-bit hashes to keep shuffle rows small. Each is the XOR of its
    materials' hashes, so it is derived from the basket's hash by XORing out the dropped materials.
    """
    schema = "size int, dropped int, spare int, positions array<int>"
    drop_combinations = create_literal_df(
        baskets.sparkSession, _list_drop_combinations(), schema
    )
    positions = [
        get("positions", index) for index in range(_max_dropped(_MAX_SHORT_BASKET_SIZE))
    ]
    basket_cols = {"size": F.size("materials")}
    core_cols = []
    for name in _CORE_KEY:
        item_hashes_col, basket_hash_col = f"{name}_of_each", f"{name}_of_all"
        basket_cols[item_hashes_col] = _hash_materials(salt=name)
        basket_cols[basket_hash_col] = aggregate(
            basket_cols[item_hashes_col], xxhash64("opco"), _xor
        )
        dropped_hashes = [
            zeroifnull(get(item_hashes_col, position)) for position in positions
        ]
        core_cols.append(reduce(_xor, dropped_hashes, col(basket_hash_col)).alias(name))
    return (
        baskets.withColumns(basket_cols)
        .join(broadcast(drop_combinations), "size")
        .select(*core_cols, "basket_id", "dropped", "spare")
    )


def _list_drop_combinations() -> list[tuple[int, int, int, tuple[int, ...]]]:
    """List the combinations of positions to drop for each short basket size (about 2,000 rows total)."""
    return [
        (
            size,
            n_dropped,
            int((size - n_dropped) / SIMILARITY_THRESHOLD) - size,
            positions,
        )
        for size in range(1, _MAX_SHORT_BASKET_SIZE + 1)
        for n_dropped in range(_max_dropped(size) + 1)
        for positions in combinations(range(size), n_dropped)
    ]


def _max_dropped(size: int) -> int:
    return int(size * (1 - SIMILARITY_THRESHOLD))


def _hash_materials(salt: str) -> Column:
    return transform("materials", lambda material: xxhash64(lit(salt), material))


def _xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)


def _compute_signatures(baskets: DataFrame) -> DataFrame:
    """Compute signatures for long and nearly long baskets; similar baskets share at least one.

    The longer basket of a pair, flagged by ``leads``, determines the number of parts. Each basket
    therefore also emits signatures for the part count of its longest possible match.
    """
    size, n_parts = col("size"), col("n_parts")
    with_size = baskets.select(
        "opco", "basket_id", "materials", F.size("materials").alias("size")
    )
    items = explode_baskets(_filter_long_pair_baskets(with_size))
    max_match_size = floor(
        size * SIMILARITY_THRESHOLD.denominator / SIMILARITY_THRESHOLD.numerator
    )
    part_counts = array(_n_parts(size), _n_parts(max_match_size))
    rarest_first = Window.partitionBy("basket_id").orderBy("count", "material_number")
    # Prefix filter: even if a match lacks the most materials allowed, one part has a shared signature.
    prefix_length = (
        size
        - _ceil_fraction(SIMILARITY_THRESHOLD, size)
        + (_SIGNATURE_SIZE - 1) * n_parts
        + 1
    )
    material_hash = xxhash64(*ARTICLE)
    subsets = (
        salted_join(items, items.groupBy(ARTICLE).count(), on=ARTICLE)
        .withColumn("place", row_number().over(rarest_first))
        .withColumn("n_parts", explode(array_distinct(part_counts)))
        .where(col("place") <= prefix_length)
        .groupBy(
            "basket_id", "size", "n_parts", pmod(material_hash, n_parts).alias("part")
        )
        .agg(sort_array(collect_list(material_hash)).alias("later"))
        .withColumn("signature", xxhash64("n_parts"))
    )
    for _ in range(_SIGNATURE_SIZE):
        subsets = subsets.select(
            "*", posexplode("later").alias("index", "next")
        ).select(
            *("basket_id", "size", "n_parts"),
            xxhash64("signature", "next").alias("signature"),
            F.slice("later", col("index") + 2, F.size("later")).alias("later"),
        )
    sets_part_count = (size > _MAX_SHORT_BASKET_SIZE) & (n_parts == _n_parts(size))
    signatures = subsets.select(
        "signature", "basket_id", "size", sets_part_count.alias("leads")
    )
    return stage(signatures, "signatures").withColumn("is_linked", lit(False))


def _n_parts(size: Column) -> Column:
    """Return the part count, rounded down to a power of two so that similar sizes usually share it."""
    bit_length = length(
        F.bin(
            floor(greatest(size, lit(_MAX_SHORT_BASKET_SIZE + 1)) / _MATERIALS_PER_PART)
        )
    )
    return F.pow(2, bit_length - 1).cast("long")


def _find_long_candidates(holders: DataFrame) -> DataFrame:
    """Pair each long basket ``a`` with baskets ``b`` of equal or smaller size that share a signature.

    Pairs in which both rows have ``is_linked`` set are skipped.
    """
    join_key = ["signature", "is_linked"]
    size_a = col("size_a")
    size_b = col("size_b")
    allowed_link_flags = explode(array_distinct(array(lit(False), ~col("is_linked"))))
    longer = holders.where("leads").select(
        "signature", allowed_link_flags, "basket_id", "size"
    )
    shorter = holders.select(*join_key, "basket_id", "size").toDF(
        *join_key, "b", "size_b"
    )
    return (
        many_to_many_join(longer.toDF(*join_key, "a", "size_a"), shorter, on=join_key)
        .where(size_b >= _ceil_fraction(SIMILARITY_THRESHOLD, size_a))
        .where((size_b < size_a) | ((size_b == size_a) & (col("b") < col("a"))))
        .select("a", "b")
    )


def _verified(candidates: DataFrame, baskets: DataFrame) -> DataFrame:
    """Keep candidates that meet the Jaccard threshold. Both joins are salted to handle hot baskets."""
    candidates = stage(candidates.distinct(), "candidates")
    baskets_a = baskets.select("opco", "basket_id", "materials").toDF(
        "opco", "a", "materials_a"
    )
    baskets_b = baskets.select("basket_id", "materials").toDF("b", "materials_b")
    hot_a, hot_b = hot_keys(candidates, ["a"], ["b"])
    with_basket_a = salted_join(candidates, baskets_a, on=["a"], hot=hot_a)
    intersection_size = F.size(array_intersect("materials_a", "materials_b"))
    union_size = F.size("materials_a") + F.size("materials_b") - intersection_size
    return (
        salted_join(with_basket_a, baskets_b, on=["b"], hot=hot_b)
        .withColumn("similarity", intersection_size / union_size)
        .where(col("similarity") >= float(SIMILARITY_THRESHOLD))
    )


def similar_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate baskets that could share a recipe."""
    data = Dataset(spark, data_dir)
    formatted_baskets = format_basket("materials_a"), format_basket("materials_b")
    return similar_pairs(build_food_baskets(data.offers, data.catalog)).select(
        "opco",
        least(*formatted_baskets).alias("basket_a"),
        greatest(*formatted_baskets).alias("basket_b"),
        "similarity",
    )


def basket_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate baskets into families so that recipes can be prepared per family.

    Each family is identified by its lexicographically smallest basket.
    """
    data = Dataset(spark, data_dir)
    members = families(build_food_baskets(data.offers, data.catalog)).select(
        "component", "is_alone", "opco", format_basket("materials").alias("basket")
    )
    members = stage(members, "families")
    singletons = members.where("is_alone")
    clustered = members.where(~col("is_alone"))
    summaries = clustered.groupBy("component").agg(
        F.min("basket").alias("family"), count("*").alias("n_baskets")
    )
    clustered = salted_join(clustered, summaries, on=["component"])
    singletons = singletons.withColumns(
        {"family": col("basket"), "n_baskets": lit(1).cast("long")}
    )
    return union_all([clustered, singletons]).drop("component", "is_alone")
