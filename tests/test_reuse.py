"""Tests for matching published recipes to ingredient lists. All recipes are synthetic."""

import random

from offerchef.plans.reuse import best_recipes, match_published_recipes
from offerchef.sources.literals import create_literal_df
from tests.helpers import assert_same_rows, utc, write_tables
from tests.shop import make_offer

NOON = utc("2024-05-06 12:00")


def test_ranks_by_most_offered_ingredients_then_fewest_extras_then_text(
    spark, tmp_path
):
    article_names = {
        "1": "Fresh milk 1l",
        "2": "SALTED BUTTER",
        "3": "EXTRA VIRGIN OLIVE OIL",
        "4": "ČAJ",
    }
    recipes = [
        "Cake\n- milk\n- Butter\n- Egg\n- Jam\n- Nuts",
        "Porridge\n- Milk: 1 l\n* MILK\n- Oats\n- Salt",
        "Custard\n- Milk\n- Egg\n- Salt",
        "Batter\n- Milk\n- Egg\n- Flour",
        "Dip\n- extra virgin olive oil",
        "Brine\n- extra virgin olives",
        "Tea\n- Caj",
    ]
    baskets = {"milk": "1", "both": "122", "oil": "3", "tea": "4", None: "1"}
    data_dir = write_tables(
        tmp_path,
        personal_offers=[
            make_offer(customer, material)
            for customer in baskets
            for material in baskets[customer]
        ],
        articles=[(*row, "RS") for row in article_names.items()],
        article_hierarchy=[(material, "S01", "RS") for material in article_names],
        opco_settings=[("RS", "rs", "{articles}", ["salt"])],
        past_recipes=[(text, text, NOON, "RS") for text in recipes]
        + [("a", "- ČAJ", NOON, "GR")],
    )
    assert_same_rows(
        match_published_recipes(spark, data_dir).drop("opco"),
        [
            ("milk", recipes[2], 1, 1),
            ("both", recipes[2], 2, 1),
            ("oil", recipes[4], 1, 0),
        ]
        + [("tea", None, None, None), (None, None, None, None)],
    )


def test_best_recipes_matches_brute_force_for_long_lists_and_recipes(spark):
    rng, pantry = random.Random(1), {3, 11, 17}
    baskets = [set(rng.sample(range(20), rng.randint(0, 20))) for _ in range(150)]
    recipes = [set(rng.sample(range(24), rng.randint(0, 12))) for _ in range(150)]
    expected = []
    for list_id, items in enumerate(baskets):
        scores = [
            (-len(r & items), len(r - items - pantry), i) for i, r in enumerate(recipes)
        ]
        if candidates := [score for score in scores if score[0] and score[1] <= 2]:
            expected.append((list_id, -min(candidates)[0], *min(candidates)[1:]))
    assert {row[1] for row in expected} >= set(range(1, 10))

    list_rows = [(i, sorted(items)) for i, items in enumerate(baskets)]
    recipe_rows = [
        (i, sorted(r - pantry), sorted(r & pantry)) for i, r in enumerate(recipes)
    ]
    matches_df = best_recipes(
        create_literal_df(spark, list_rows, "list_id long, items array<long>"),
        create_literal_df(
            spark, recipe_rows, "place long, needed array<long>, staples array<long>"
        ),
        max_extra=2,
    )
    assert_same_rows(matches_df, expected)
