"""Render model prompts from article lists."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, length, lit, replace

from offerchef.functions.list_text import LIST_SEPARATOR, printed_name
from offerchef.functions.per_company import by_opco
from offerchef.keys import ARTICLE, CUSTOMER_DAY_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import with_block_key, union_all
from offerchef.operators.lists import build_article_lists, select_listable_offers

# How many ingredients beyond the offered articles and the pantry a recipe may use.
MAX_EXTRA_INGREDIENTS = 2

_ARTICLES_PLACEHOLDER = "{articles}"
_EXTRA_PLACEHOLDER = "{extra}"


@dataclass(frozen=True)
class PromptSettings:
    """A company's prompt settings. Template placeholders are ``{articles}`` and ``{extra}``."""

    system_message: str
    template: str
    pantry: tuple[str, ...] = ()


@dataclass(frozen=True)
class Prompter:
    """Renders prompts for the companies that have settings; rows of other companies are dropped."""

    settings: Mapping[str, PromptSettings]
    extra_ingredients: int = MAX_EXTRA_INGREDIENTS

    @classmethod
    def from_table(
        cls, opco_settings_df: DataFrame, extra_ingredients: int = MAX_EXTRA_INGREDIENTS
    ) -> "Prompter":
        """Load settings from a configuration table with one row per company."""
        settings = {
            row.opco: PromptSettings(
                row.system_message, row.prompt_template, tuple(row.pantry)
            )
            for row in opco_settings_df.collect()
        }
        return cls(settings, extra_ingredients)

    @property
    def opcos(self) -> list[str]:
        return sorted(self.settings)

    def check(self, opco: str) -> None:
        """Raise ``ValueError`` if the company has no settings."""
        if opco not in self.settings:
            raise ValueError(
                f"Unknown opco {opco!r}; there are settings for {self.opcos}"
            )

    def served(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of companies that have settings."""
        return df.where(col("opco").isin(self.opcos))

    def prompts(self, offers_df: DataFrame, catalog: Catalog) -> DataFrame:
        """Build ``system_message`` and ``prompt`` for each customer and day with offers."""
        return self.render(self.lists(offers_df, catalog))

    def lists(
        self,
        offers_df: DataFrame,
        catalog: Catalog,
        per_customer: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Build formatted ``items`` per customer and day, for filtering before ``render``."""
        lists_df = build_article_lists(
            self.served(offers_df), catalog, per_customer=per_customer
        )
        return lists_df.drop("n_items", "n_unnamed")

    def render(self, lists_df: DataFrame) -> DataFrame:
        """Replace each row's ``items`` with its ``system_message`` and ``prompt``."""
        articles = concat(lit("["), "items", lit("]"))
        message_cols = {
            "system_message": self._by_opco(lambda settings: settings.system_message),
            "prompt": replace(
                self._by_opco(self._template), lit(_ARTICLES_PLACEHOLDER), articles
            ),
        }
        return self.served(lists_df).withColumns(message_cols).drop("items")

    def prompt_lengths(self, offers_df: DataFrame, catalog: Catalog) -> DataFrame:
        """Compute each prompt's length as ``prompt_chars`` without rendering the prompt."""
        separator_chars = len(LIST_SEPARATOR)
        item_chars = col("copies") * (
            length(printed_name(col("name"))) + separator_chars
        )
        name_lengths_df = (
            catalog.listed_names()
            .groupBy(ARTICLE)
            .agg(F.sum(item_chars).alias("chars"))
        )
        offers_df = select_listable_offers(self.served(offers_df))
        has_customer = col("customer_hash").isNotNull()
        # The null customer needs no names, and as a hot key it would break block co-location.
        joined_df = catalog.join(
            offers_df.where(has_customer), name_lengths_df, how="left", keep_block=True
        )
        totals_df = joined_df.groupBy(with_block_key(joined_df, CUSTOMER_DAY_KEY)).agg(
            F.sum("chars").alias("chars")
        )
        null_customer_df = (
            offers_df.where(~has_customer).select(CUSTOMER_DAY_KEY).distinct()
        )
        list_chars = len("[]") + coalesce(col("chars") - separator_chars, lit(0))
        n_placeholders = self._by_opco(
            lambda s: self._template(s).count(_ARTICLES_PLACEHOLDER), "int"
        )
        template_chars = self._by_opco(lambda s: len(self._template(s)), "int")
        prompt_chars = template_chars + n_placeholders * (
            list_chars - len(_ARTICLES_PLACEHOLDER)
        )
        return union_all([totals_df, null_customer_df]).select(
            *CUSTOMER_DAY_KEY, prompt_chars.alias("prompt_chars")
        )

    def pantry(self) -> Column:
        """Return the pantry staples of each row's company; empty if it has no settings."""
        return coalesce(
            self._by_opco(lambda s: list(s.pantry), "array<string>"), array()
        )

    def _template(self, settings: PromptSettings) -> str:
        return settings.template.replace(
            _EXTRA_PLACEHOLDER, str(self.extra_ingredients)
        )

    def _by_opco(
        self, get_value: Callable[[PromptSettings], object], data_type: str = "string"
    ) -> Column:
        return by_opco(
            {opco: get_value(settings) for opco, settings in self.settings.items()}
        ).cast(data_type)
