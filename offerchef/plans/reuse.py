"""Match customers to previously published recipes without calling the model.

Most offer lists share an ingredient with most recipes, so joining on ingredient would approach a
cross join. Instead, the distinct lists and recipes are hashed into buckets, and each pair of a list
bucket and a recipe bucket forms a *tile*. Each tile is searched in memory and yields at most one row
per list, so candidate pairs and their ingredient intersections are never shuffled or materialized.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    instr,
    left,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.functions.recipe_text import ingredients
from offerchef.keys import ARTICLE, CUSTOMER_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import (
    block_join,
    fits_broadcast,
    with_block_key,
    lookup_join,
)
from offerchef.operators.lists import select_listable_offers
from offerchef.operators.ordering import with_row_number
from offerchef.operators.prompts import Prompter
from offerchef.operators.recipe_search import find_best_recipes_in_tile
from offerchef.sources.scratch import distribute_package, stage

_LISTS_PER_TILE = 100_000
_RECIPES_PER_TILE = 500_000
# Minimum number of list buckets, so that small inputs still run in parallel.
_MIN_LIST_SLICES = 4
_KEY_LENGTHS = (1, 2, 4, 8, 16)


def suppliers(wanted: DataFrame, catalog: Catalog) -> DataFrame:
    """Match each listed article to the ``ingredient`` values in ``wanted`` that its name contains.

    Candidates are found by joining each ingredient's prefix to the character n-grams of the names.
    """
    key_lengths = lit(list(_KEY_LENGTHS))
    name = col("name")
    prefix_length = array_max(
        F.filter(key_lengths, lambda n: n <= length("ingredient"))
    )
    ingredient_prefixes = wanted.withColumn("key", left("ingredient", prefix_length))
    article_names = catalog.listed_names().select(*ARTICLE, upper("name").alias("name"))
    ngrams = (
        stage(article_names, "names")
        .withColumn("n", explode(key_lengths))
        .where(col("n") <= length(name))
        .withColumn("at", explode(sequence(lit(1), length(name) - col("n") + 1)))
        .select(*ARTICLE, "name", name.substr(col("at"), col("n")).alias("key"), "at")
        .where(instr(name, col("key")) == col("at"))
    )
    return (
        lookup_join(ngrams, ingredient_prefixes, on=["key", "opco"])
        .where(name.contains(col("ingredient")))
        .select(*ARTICLE, "ingredient")
    )


def best_recipes(
    lists: DataFrame,
    recipes: DataFrame,
    max_extra: int,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the best recipe's ``n_offered``, ``n_extra`` and ``place`` for each matched ``list_id``.

    Ingredients are integer IDs, which lists hold in ``items``. Each recipe has a tie-breaking rank
    (``place``), required ingredients (``needed``) and ``staples``, which never count as extras.
    Lists and recipes are only compared within the same ``partition_cols``, which should have low
    cardinality (e.g. company).
    """
    lists = lists.select(*partition_cols, lit(0).alias("whole"), "list_id", "items")
    recipes = recipes.select(
        *partition_cols, lit(0).alias("whole"), "place", "needed", "staples"
    )
    group_cols = [*partition_cols, "whole"]
    n_tiles = col("n_across") * col("n_down")
    n_list_buckets = greatest(ceil(count("*") / _LISTS_PER_TILE), lit(_MIN_LIST_SLICES))
    list_bucket_counts = lists.groupBy(group_cols).agg(n_list_buckets.alias("n_across"))
    recipe_bucket_counts = recipes.groupBy(group_cols).agg(
        ceil(count("*") / _RECIPES_PER_TILE).alias("n_down")
    )
    tile_offset = (
        F.sum(n_tiles).over(Window.partitionBy("whole").orderBy(group_cols)) - n_tiles
    )
    grids = stage(
        list_bucket_counts.join(recipe_bucket_counts, group_cols).withColumn(
            "first_tile", tile_offset
        ),
        "grids",
    )
    total_tiles = grids.agg(F.sum(n_tiles)).first()[0] or 1

    def partition_by_tile(
        df: DataFrame, hash_col: str, bucket_axis: str, replication_axis: str
    ) -> DataFrame:
        tile_id = (
            col("first_tile") + col("at_n_across") * col("n_down") + col("at_n_down")
        )
        return (
            df.join(broadcast(grids), group_cols)
            .withColumn(f"at_{bucket_axis}", pmod(xxhash64(hash_col), bucket_axis))
            .withColumn(
                f"at_{replication_axis}",
                explode(sequence(lit(0), col(replication_axis) - 1)),
            )
            .select(tile_id.cast("int").alias("tile"), *df.drop(*group_cols).columns)
            # Tiles are small but compute-heavy, so AQE must not coalesce these partitions.
            .repartition(2 * total_tiles + 1, "tile")
        )

    distribute_package(lists.sparkSession)
    tile_matches = (
        partition_by_tile(lists, "list_id", "n_across", "n_down")
        .groupBy("tile")
        .cogroup(
            partition_by_tile(recipes, "place", "n_down", "n_across").groupBy("tile")
        )
        .applyInArrow(
            lambda tile_lists, tile_recipes: find_best_recipes_in_tile(
                tile_lists, tile_recipes, max_extra
            ),
            "list_id long, n_offered long, n_extra long, place long",
        )
    )
    sort_key = struct((-col("n_offered")).alias("less_offered"), "n_extra", "place")
    best_matches = tile_matches.groupBy("list_id").agg(F.min(sort_key).alias("best"))
    n_offered = -col("best.less_offered")
    return best_matches.select(
        "list_id", n_offered.alias("n_offered"), "best.n_extra", "best.place"
    )


def find_reusable_recipes(
    offers: DataFrame, past_recipes: DataFrame, catalog: Catalog, prompter: Prompter
) -> DataFrame:
    """Find the published recipe with the most offered ingredients per customer in one day's offers."""
    recipe_texts = past_recipes.select("opco", "recipe").dropna().distinct()
    recipe_texts = stage(
        with_row_number(recipe_texts, ["opco"], "recipe", "place"), "texts"
    )
    parsed_recipes = stage(
        recipe_texts.select("opco", "place", ingredients("recipe").alias("all")),
        "ingredients",
    )
    distinct_ingredients = parsed_recipes.select(
        "opco", explode("all").alias("ingredient")
    ).distinct()
    # Dictionary-encode the ingredients: integer IDs are much smaller than names or hashes.
    ingredient_ids = with_row_number(
        distinct_ingredients, ["opco"], "ingredient", "item"
    )
    ingredient_ids = stage(
        ingredient_ids.withColumn("item", col("item").cast("int")), "ingredient-numbers"
    )
    can_broadcast = fits_broadcast(ingredient_ids)

    def with_ingredient_id(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, ingredient_ids, on=["ingredient", "opco"], small=can_broadcast
        )

    def collect_ids(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("item"))))

    article_ingredients = with_ingredient_id(
        suppliers(ingredient_ids.drop("item"), catalog)
    ).groupBy(ARTICLE)
    article_ingredients = stage(
        article_ingredients.agg(collect_ids(lit(True)).alias("items")), "suppliers"
    )
    offers = select_listable_offers(offers).drop("offer_date")
    if fits_broadcast(article_ingredients):
        offer_ingredients = lookup_join(
            offers, article_ingredients, on=ARTICLE, how="left", small=True
        )
    else:
        offer_ingredients = block_join(
            offers, article_ingredients, on=ARTICLE, owner=CUSTOMER_KEY, how="left"
        )
    customers = stage(
        offer_ingredients.groupBy(with_block_key(offer_ingredients, CUSTOMER_KEY))
        .agg(sort_array(array_distinct(flatten(collect_set("items")))).alias("items"))
        .select(*CUSTOMER_KEY, "items", xxhash64("opco", "items").alias("list_id")),
        "customer-ingredients",
    )

    pantry = transform(prompter.pantry(), lambda staple: upper(staple))
    is_staple = array_contains(pantry, col("ingredient")).eqNullSafe(True)
    recipes = (
        with_ingredient_id(
            parsed_recipes.select("opco", "place", explode("all").alias("ingredient"))
        )
        .withColumn("is_staple", is_staple)
        .groupBy("place", "opco")
        .agg(
            collect_ids(~col("is_staple")).alias("needed"),
            collect_ids(col("is_staple")).alias("staples"),
        )
        .groupBy("opco", "needed", "staples")
        .agg(F.min("place").alias("place"))
    )
    lists = stage(customers.select("list_id", "opco", "items").distinct(), "lists")
    best_matches = best_recipes(
        lists, stage(recipes, "recipes"), prompter.extra_ingredients, ["opco"]
    )
    best_matches = stage(best_matches, "best-recipes")
    customer_recipes = lookup_join(customers, best_matches, on=["list_id"], how="left")
    customer_recipes = lookup_join(
        customer_recipes, recipe_texts, on=["place", "opco"], how="left"
    )
    return customer_recipes.select(
        "opco", "customer_hash", "recipe", "n_offered", "n_extra"
    )


def match_published_recipes(
    spark: SparkSession, data_dir: str, day: date | str = DEFAULT_DAY
) -> DataFrame:
    """Return each customer's best published recipe with at most two extra ingredients, or null."""
    dataset = Dataset(spark, data_dir)
    return find_reusable_recipes(
        dataset.offers_of(day), dataset.publications, dataset.catalog, dataset.prompter
    )
