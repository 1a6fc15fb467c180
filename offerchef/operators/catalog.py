"""The article and hierarchy master tables, and the joins that match offers to them."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from offerchef.companies import COMPANIES, CompanyRegistry
from offerchef.functions.articles import article_key
from offerchef.functions.recipe_text import has_text
from offerchef.keys import ARTICLE
from offerchef.operators.joins import (
    BLOCK_COLUMN,
    block_join,
    block_lookup,
    fits_broadcast,
    broadcast_join_hot_keys,
    lookup_join,
    union_all,
)
from offerchef.operators.packing import is_packable, pack_table
from offerchef.sources.scratch import stage, staged


class Catalog:
    """Article names and departments, keyed for joining to offers.

    An offer matches every pair of hierarchy and article rows in its company whose article numbers,
    stripped of leading zeros, equal its ``material_number``. The offer's key is not normalised, so
    ``0101`` and ``0`` match nothing. Both master tables may have duplicate keys, so joins fan out.

    ``hierarchy`` gains two flags: ``is_food``, and ``is_listed`` for rows included in prompts.
    """

    def __init__(
        self,
        articles: DataFrame,
        hierarchy: DataFrame,
        companies: CompanyRegistry = COMPANIES,
    ) -> None:
        self.articles = _with_join_key(articles, "article_ft")
        self.hierarchy = (
            _with_join_key(hierarchy, "department")
            .withColumn("is_food", companies.is_food())
            .withColumn("is_listed", col("is_food") | ~companies.food_only())
        )

    def join(
        self,
        offers: DataFrame,
        *tables: DataFrame,
        how: str = "inner",
        keep_block: bool = False,
    ) -> DataFrame:
        """Join offers on the article key to the master tables, or to summaries no larger than them.

        A single summary of numbers and flags is packed when that is needed to broadcast it.
        Tables too large to broadcast are shuffled to the customers' blocks, because the customer
        hash makes up most of an offer row. With ``keep_block``, grouping the result by customer
        using ``with_block_key`` then needs no further shuffle.
        """
        can_pack = (
            not self._is_small and len(tables) == 1 and is_packable(tables[0], ARTICLE)
        )
        if can_pack:
            tables = (stage(tables[0], "article-summary"),)
        use_broadcast = self.can_broadcast(*tables)
        if (
            can_pack
            and not use_broadcast
            and (packed := pack_table(tables[0], ARTICLE))
        ):
            return packed.join(offers, how)
        if use_broadcast or "customer_hash" not in offers.columns:
            return lookup_join(
                offers, *tables, on=ARTICLE, how=how, small=use_broadcast
            )
        for lookups in [tables] if how == "inner" else [[table] for table in tables]:
            offers = block_lookup(
                offers, *lookups, on=ARTICLE, owner=["customer_hash"], how=how
            )
        return offers if keep_block else offers.drop(BLOCK_COLUMN)

    def can_broadcast(self, *tables: DataFrame) -> bool:
        """Return whether tables derived from the master tables are small enough to broadcast.

        Their sizes are checked only if the full master tables are too large.
        """
        return self._is_small or fits_broadcast(*tables)

    def with_departments(self, offers: DataFrame) -> DataFrame:
        """Return one row per offer and matching hierarchy row."""
        return self._widened(offers, self.hierarchy)

    def matches(self, offers: DataFrame) -> DataFrame:
        """Return one row per match, with ``department``, ``article_ft`` and the hierarchy flags."""
        return self._widened(offers, self.hierarchy, self.articles)

    def unmatched(self, offers: DataFrame) -> DataFrame:
        """Return the offers whose article is missing from either master table."""
        matched_keys = self.profile().where(col("n_matches") > 0).select(ARTICLE)
        return self.join(offers, matched_keys, how="left_anti")

    @contextmanager
    def sorted_out(self, offers: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """``matches`` and ``unmatched`` for a ``with`` block; large masters are joined once."""
        if self._is_small:
            yield self.matches(offers), self.unmatched(offers)
            return
        masters = (self.hierarchy, self.articles)
        is_match = col("is_food").isNotNull()
        with ExitStack() as cleanup:

            def stage_with_cleanup(df: DataFrame, purpose: str) -> DataFrame:
                return cleanup.enter_context(staged(df, purpose))

            hot_df, cold_df = broadcast_join_hot_keys(
                offers, *masters, on=ARTICLE, store=stage_with_cleanup
            )
            cold_df = block_join(
                cold_df, *masters, on=ARTICLE, owner=["customer_hash"], how="left"
            )
            cold_df = cold_df.drop(BLOCK_COLUMN).persist()
            cleanup.callback(cold_df.unpersist)
            cold_df.count()
            matches = union_all([hot_df, cold_df.where(is_match)])
            yield matches, cold_df.where(~is_match).select(offers.columns)

    def food_offers(self, offers: DataFrame, keep_block: bool = False) -> DataFrame:
        """Filter to offers with a match in a food department, without join fan-out."""
        food_keys = self.food_articles().select(ARTICLE)
        return self.join(offers, food_keys, how="left_semi", keep_block=keep_block)

    def listed_offers(self, offers: DataFrame) -> DataFrame:
        """Filter to offers that contribute to a customer's list, without join fan-out."""
        listed_keys = self.profile().where(col("n_listed_matches") > 0).select(ARTICLE)
        return self.join(offers, listed_keys, how="left_semi")

    def food_articles(self) -> DataFrame:
        """Return one row per article with a food match, with its lexicographically first name."""
        return (
            self.profile()
            .where(col("n_food_matches") > 0)
            .select(*ARTICLE, "article_ft")
        )

    def profile(self) -> DataFrame:
        """Return row counts and per-offer match counts for each key in either master table."""
        master_rows = union_all([self.articles, self.hierarchy])
        n_articles = count_if(col("is_food").isNull())
        return master_rows.groupBy(ARTICLE).agg(
            n_articles.alias("n_article_rows"),
            count("is_food").alias("n_hierarchy_rows"),
            (n_articles * count("is_food")).alias("n_matches"),
            (n_articles * count_if("is_food")).alias("n_food_matches"),
            (n_articles * count_if("is_listed")).alias("n_listed_matches"),
            bool_or(has_text("article_ft")).alias("is_named"),
            F.min("article_ft").alias("article_ft"),
        )

    def departments(self) -> DataFrame:
        """Count the hierarchy rows per article and ``department``, as ``copies``."""
        return self.hierarchy.groupBy(*ARTICLE, "department").agg(
            count("*").alias("copies")
        )

    def listed_names(self) -> DataFrame:
        """Count the ``copies`` one offer adds to a customer's list, per article and ``name``."""
        departments = self.hierarchy.where("is_listed").groupBy(ARTICLE).count()
        names = self.articles.groupBy(*ARTICLE, col("article_ft").alias("name")).count()
        copies = names["count"] * departments["count"]
        return names.join(departments, ARTICLE).select(
            *ARTICLE, "name", copies.alias("copies")
        )

    @cached_property
    def shared_names(self) -> DataFrame:
        """``listed_names`` for repeated use; those of large masters are worked out only once."""
        return (
            self.listed_names()
            if self._is_small
            else stage(self.listed_names(), "names")
        )

    def _widened(self, offers: DataFrame, *masters: DataFrame) -> DataFrame:
        """Join offers to master tables for row-level output, so hot keys need no shuffle."""
        if self.can_broadcast(*masters):
            return lookup_join(offers, *masters, on=ARTICLE, small=True)
        hot_df, cold_df = broadcast_join_hot_keys(offers, *masters, on=ARTICLE)
        cold_df = block_join(cold_df, *masters, on=ARTICLE, owner=["customer_hash"])
        return union_all([hot_df, cold_df.drop(BLOCK_COLUMN)])

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.articles, self.hierarchy)


def _with_join_key(master: DataFrame, value_col: str) -> DataFrame:
    keyed = master.select(
        article_key("article_number").alias("material_number"), "opco", value_col
    )
    return keyed.where(col("material_number") != "")
