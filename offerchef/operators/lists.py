"""Aggregate offers into one list of article names per customer and day."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat_ws,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from offerchef.functions.list_text import LIST_SEPARATOR, printed_name
from offerchef.keys import ARTICLE, CUSTOMER_DAY_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import (
    BLOCK_COLUMN,
    block_lookup,
    with_block_key,
    join_null_safe,
    lookup_join,
    bloom_prefilter,
    union_all,
)
from offerchef.operators.skew import hot_keys
from offerchef.session import run_concurrently


def select_listable_offers(offers_df: DataFrame) -> DataFrame:
    """Select the columns needed for lists, nulling the article of offers without a customer."""
    material_number = when(col("customer_hash").isNotNull(), col("material_number"))
    return offers_df.select(*CUSTOMER_DAY_KEY, material_number.alias("material_number"))


def build_article_lists(
    offers_df: DataFrame,
    catalog: Catalog,
    format_name: Callable[[Column], Column] = printed_name,
    separator: str = LIST_SEPARATOR,
    per_customer: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``n_items``, ``n_unnamed`` and ``items`` for each customer and day with offers.

    ``items`` holds the sorted names, each formatted by ``format_name``. Duplicates and null names
    are kept. The null customer and customers without a match get an empty list.

    Offers are shuffled before names are joined, which keeps their single shuffle narrow. Offers of
    hot customers take a separate path: they are pre-aggregated by name across the cluster, so
    no task collects more than one entry per distinct name.

    ``per_customer`` is an extra transform that needs only one customer's lists at a time. It is
    applied to each path while the lists are still co-located, to avoid shuffling their text.
    """
    offers_df = select_listable_offers(offers_df)
    names_df = catalog.shared_names.withColumn("shown", format_name(col("name")))
    (hot_customers, hot_articles), can_broadcast = run_concurrently(
        offers_df.sparkSession,
        lambda: hot_keys(offers_df, ["customer_hash"], ARTICLE),
        lambda: catalog.can_broadcast(names_df),
    )

    def join_names(df: DataFrame) -> DataFrame:
        # Streaming queries run this for every micro-batch, so the bitmap is not staged.
        lookup_df = (
            names_df
            if can_broadcast
            else bloom_prefilter(
                names_df, df, ARTICLE, store=lambda bitmap_df, _: bitmap_df
            )
        )
        return lookup_join(
            df, lookup_df, on=ARTICLE, how="left", small=can_broadcast, hot=hot_articles
        )

    offers_df, is_hot = (
        hot_customers.with_estimate(offers_df, "n_rows"),
        col("n_rows").isNotNull(),
    )
    non_hot_df = offers_df.where(~is_hot)
    if can_broadcast:
        non_hot_df = join_names(non_hot_df.repartition("customer_hash"))
    else:
        partition_key = ["customer_hash"]
        known_hot_keys = (None, hot_articles)
        non_hot_df = block_lookup(
            non_hot_df,
            names_df,
            on=ARTICLE,
            owner=partition_key,
            how="left",
            hot=known_hot_keys,
        )
    branch_dfs = [non_hot_df]
    if hot_customers:
        branch_dfs.append(
            join_names(offers_df.where(is_hot))
            .groupBy("name", "shown", *CUSTOMER_DAY_KEY)
            .agg(F.sum("copies").alias("copies"))
        )
    return union_all(
        per_customer(_aggregate_article_names(df, separator)).drop(BLOCK_COLUMN)
        for df in branch_dfs
    )


def _aggregate_article_names(df: DataFrame, separator: str) -> DataFrame:
    copies = col("copies")
    text = concat_ws(separator, array_repeat("shown", copies.cast("int"))).alias("text")
    entries = sort_array(collect_list(when(copies > 0, struct("name", text))))
    return df.groupBy(with_block_key(df, CUSTOMER_DAY_KEY)).agg(
        zeroifnull(F.sum(copies)).alias("n_items"),
        zeroifnull(F.sum(when(col("name").isNull(), copies))).alias("n_unnamed"),
        concat_ws(separator, entries["text"]).alias("items"),
    )


def select_sample_customers(offers_df: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` lowest customer hashes in one company's offers, nulls first.

    Hashes are effectively random, so the sample is unbiased and deterministic.
    """
    return (
        offers_df.select("customer_hash")
        .distinct()
        .orderBy("customer_hash")
        .limit(count)
    )


def filter_offers_to_sample(offers_df: DataFrame, count: int | None) -> DataFrame:
    """Filter one company's offers to its first ``count`` customers; None keeps all offers."""
    if count is None:
        return offers_df
    return join_null_safe(
        offers_df,
        select_sample_customers(offers_df, count),
        ["customer_hash"],
        "left_semi",
    )
