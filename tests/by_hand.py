"""Pure-Python reference implementation of the business rules, used to verify Spark results."""

import hashlib
from collections import defaultdict
from datetime import date

from tests.helpers import read_rows

_FOOD_DEPARTMENT_NUMBERS = [*range(1, 7), *range(8, 18), 41, 44, 45, 46]


def is_food(opco: str, department: str | None) -> bool:
    prefix = "GS" if opco == "GR" else "S"
    return department in {f"{prefix}{number:02}" for number in _FOOD_DEPARTMENT_NUMBERS}


def offers(data_dir: str) -> list[tuple]:
    """Return (opco, day, customer, material) for every offer."""
    columns = [
        "opco",
        "offer_date",
        "loyalty_card_hash",
        "customer_public_hash",
        "material_number",
    ]
    return [
        (opco, day, card_hash if opco == "RS" else public_hash, material)
        for opco, day, card_hash, public_hash, material in read_rows(
            data_dir, "personal_offers", columns
        )
    ]


def master(data_dir: str, table: str) -> dict[tuple, list]:
    """Return a master table's values grouped by (opco, normalized article number)."""
    values_by_key = defaultdict(list)
    for article_number, value, opco in read_rows(data_dir, table):
        if article_number and article_number.lstrip("0"):
            values_by_key[opco, article_number.lstrip("0")].append(value)
    return values_by_key


def food_offers(data_dir: str) -> list[tuple]:
    """Return offers that have a non-null customer and match a food article."""
    names = master(data_dir, "articles")
    departments = master(data_dir, "article_hierarchy")
    food_keys = {
        key
        for key in names
        if any(is_food(key[0], department) for department in departments[key])
    }
    return [
        row
        for row in offers(data_dir)
        if row[2] is not None and (row[0], row[3]) in food_keys
    ]


def prompts(data_dir: str, through_csv: bool = False) -> dict[tuple, str]:
    """Return prompts keyed by (opco, day, customer).

    ``through_csv`` treats an empty customer hash as null, since CSV cannot distinguish the two.
    """
    names = master(data_dir, "articles")
    departments = master(data_dir, "article_hierarchy")
    templates = {
        opco: template for opco, _, template, _ in read_rows(data_dir, "opco_settings")
    }
    article_lists = defaultdict(list)
    for opco, day, customer, material in offers(data_dir):
        customer = (customer or None) if through_csv else customer
        article_lists[opco, day, customer] += [
            name
            for department in departments[opco, material]
            if customer is not None and (opco != "RS" or is_food(opco, department))
            for name in names[opco, material]
        ]
    return {
        key: templates[key[0]]
        .replace("{extra}", "2")
        .replace(
            "{articles}",
            str(sorted(articles, key=lambda name: (name is not None, name))),
        )
        for key, articles in article_lists.items()
        if key[0] in templates
    }


def stub_recipe(prompt: str) -> str:
    return "recipe:" + hashlib.md5(prompt.encode()).hexdigest()


def expected_daily_recipes(data_dir: str, day: date) -> list[tuple]:
    """Return the (opco, customer, recipe) rows the daily job should publish."""
    return [
        (opco, customer, stub_recipe(prompt))
        for (opco, offer_day, customer), prompt in prompts(
            data_dir, through_csv=True
        ).items()
        if offer_day == day
    ]
