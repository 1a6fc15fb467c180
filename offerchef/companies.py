"""Business rules configured per operating company (opco)."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from offerchef.functions.per_company import by_opco

COMPANY_RULES_CONF = "spark.offerchef.companies"

# Food department codes in the article hierarchy.
FOOD_DEPARTMENTS = (
    "S01",
    "S02",
    "S03",
    "S04",
    "S05",
    "S06",
    "S08",
    "S09",
    "S10",
    "S11",
    "S12",
    "S13",
    "S14",
    "S15",
    "S16",
    "S17",
    "S41",
    "S44",
    "S45",
    "S46",
)


@dataclass(frozen=True)
class CompanyRules:
    """Business rules for one company.

    ``customer_column`` is the offer column that identifies the customer. ``food_only`` restricts
    prompts to articles in ``food_departments``. ``script`` is the writing system for recipes.
    """

    customer_column: str = "customer_public_hash"
    food_departments: Sequence[str] = FOOD_DEPARTMENTS
    food_only: bool = False
    script: str | None = None


@dataclass(frozen=True)
class CompanyRegistry:
    """Company rules keyed by opco. An opco without an entry uses ``fallback``."""

    rules: Mapping[str, CompanyRules]
    fallback: CompanyRules = CompanyRules()

    def of(self, opco: str) -> CompanyRules:
        return self.rules.get(opco, self.fallback)

    def customer(self) -> Column:
        """Return an offer's customer ID from the column configured for its company."""
        return self._by_opco(lambda rules: col(rules.customer_column))

    def is_food(self) -> Column:
        """Check whether ``department`` is a food department of the row's company; false if null."""
        in_food = self._by_opco(
            lambda rules: col("department").isin(*rules.food_departments)
        )
        return coalesce(in_food, lit(False))

    def food_only(self) -> Column:
        """Check whether the row's company restricts its prompts to food articles."""
        return self._by_opco(lambda rules: lit(rules.food_only))

    def script(self) -> Column:
        """Return the writing script configured for the row's company, or null if unset."""
        return self._by_opco(lambda rules: lit(rules.script).cast("string"))

    def _by_opco(self, build_expr: Callable[[CompanyRules], Column]) -> Column:
        exprs_by_opco = {opco: build_expr(rules) for opco, rules in self.rules.items()}
        return by_opco(exprs_by_opco, otherwise=build_expr(self.fallback))


COMPANIES = CompanyRegistry(
    {
        "RS": CompanyRules(
            customer_column="loyalty_card_hash", food_only=True, script="latin"
        ),
        "GR": CompanyRules(
            food_departments=tuple(f"G{code}" for code in FOOD_DEPARTMENTS),
            script="greek",
        ),
    }
)


def load_company_registry(spark: SparkSession) -> CompanyRegistry:
    """Return ``COMPANIES`` with overrides from the ``spark.offerchef.companies`` session config.

    The setting is JSON such as ``{"GR": {"food_only": true}, "RO": {"script": "latin"}}``.
    """
    try:
        overrides = json.loads(spark.conf.get(COMPANY_RULES_CONF, "{}"))
        updated_rules = {
            opco: replace(COMPANIES.of(opco), **overrides[opco]) for opco in overrides
        }
    except (ValueError, TypeError) as exc:
        raise ValueError(f"{COMPANY_RULES_CONF} is not valid: {exc}") from None
    return CompanyRegistry({**COMPANIES.rules, **updated_rules})
