"""Tests for shuffle and storage volume when the master tables are too large to broadcast.

All customers, articles and recipes are synthetic.
"""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from offerchef.learning import suggestions
from offerchef.operators import joins, recipe_search
from offerchef.plans.reuse import best_recipes
from offerchef.registry import named_queries
from offerchef.session import BROADCAST_BYTES_CONF
from offerchef.sources import scratch
from offerchef.sources.literals import create_literal_df
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    session_settings,
    utc,
    write_tables,
)
from tests.shop import BREAD, MILK, MONDAY, SOAP, TUESDAY, make_offer, write_shop

SMALL_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "0",
    BROADCAST_BYTES_CONF: "100",
}


@pytest.fixture
def plans_of(spark, tmp_path, monkeypatch, capsys):
    """Provide a helper that runs a query on sample data and returns its result and write plans."""
    offer_pairs = [("a", MILK), ("a", SOAP), ("b", BREAD), ("b", "9")]
    data_dir = write_shop(
        tmp_path,
        [make_offer(*pair, day) for pair in offer_pairs for day in (MONDAY, TUESDAY)],
        recipe_requests=[(1, 1, "a", "RS", TUESDAY, utc("2024-05-14 01:00"), 9)],
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def capture_plans(query_name: str) -> str:
        with session_settings(spark, SMALL_BROADCAST_CONF):
            named_queries()[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


def get_shuffled_columns(key: str, plans: str) -> str:
    """Return the input columns of all shuffles whose first partitioning key is ``key``."""
    return "".join(
        re.findall(rf"Exchange\nInput (.*)\nArguments: hashpartitioning\({key}#", plans)
    )


@pytest.mark.parametrize(
    "name",
    [
        "match_published_recipes",
        "suggest_extra_ingredients",
        "recipe_refresh_changed",
        "food_filter_impact",
        "outdated_requests",
        "approx_prompt_size_quantiles",
        "customers_without_ingredients",
        "customer_article_lists",
        "run_cost_forecast",
        "recipe_prompts",
        "stream_offer_articles",
        "recipe_backfill",
        "department_offer_mix",
        "generate_distinct_prompts",
        "offers_with_department",
        "similar_baskets",
        "frequent_ingredient_sets",
        "basket_families",
        "companion_articles",
        "fallback_ingredient_cover",
    ],
)
def test_customer_hashes_are_not_shuffled_by_article(plans_of, name):
    columns = get_shuffled_columns("material_number", plans_of(name))
    assert "material_number" in columns and "customer_hash" not in columns


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_block_join_matches_standard_join(spark, as_if_huge, how):
    skewed_rows = [
        (owner, key) for owner in ("hot", None) for key in [1, None, 5] * 6 + [2]
    ]
    left_df = create_literal_df(
        spark, [*skewed_rows, ("a", 1), ("a", 2), ("b", 3)], "owner string, key int"
    )
    right_df = create_literal_df(
        spark, [(1, 1), (1, 1), (None, 3), (2, 4), (9, 5)], "key int, value int"
    )
    joined_df = joins.block_join(
        left_df, right_df, on=["key"], owner=["owner"], how=how
    )
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))


def test_shared_ingredient_sets_are_not_materialized(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    list_rows = [(i, sorted(rng.sample(range(60), 40))) for i in range(300)]
    recipe_rows = [(i, sorted(rng.sample(range(60), 7)), []) for i in range(300)]
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    matches_df = best_recipes(
        create_literal_df(spark, list_rows, "list_id long, items array<long>"),
        create_literal_df(
            spark, recipe_rows, "place long, needed array<long>, staples array<long>"
        ),
        max_extra=2,
    )
    assert matches_df.count() == len(list_rows)
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 100_000


@pytest.mark.parametrize("max_extra", [0, 2, 3])
def test_pruned_tile_search_matches_brute_force(monkeypatch, max_extra):
    for limit_name, value in {
        "_DIRECT_PAIRS": 20,
        "_DIRECT_SIDE": 1,
        "_HOLDING_BITS": 9_000,
    }.items():
        monkeypatch.setattr(recipe_search, limit_name, value)
    rng, pantry = random.Random(1), {3, 11, 17, 22}
    baskets = [set(rng.sample(range(20), rng.randint(0, 14))) for _ in range(200)]
    recipes = [set(rng.sample(range(24), rng.randint(0, 10))) for _ in range(400)]
    baskets, recipes, expected = (
        [*baskets, {*range(30, 99)}],
        [*recipes, {*range(30, 100)}],
        [],
    )
    for list_id, items in enumerate(baskets):
        scores = [
            (-len(r & items), len(r - items - pantry), i) for i, r in enumerate(recipes)
        ]
        if candidates := [
            score for score in scores if score[0] and score[1] <= max_extra
        ]:
            expected.append((list_id, -min(candidates)[0], *min(candidates)[1:]))
    needed = [sorted(r - pantry) for r in recipes]
    staples = [sorted(r & pantry) for r in recipes]
    matches = recipe_search.find_best_recipes_in_tile(
        pa.table(
            {
                "list_id": range(len(baskets)),
                "items": [sorted(items) for items in baskets],
            }
        ),
        pa.table({"place": range(len(recipes)), "needed": needed, "staples": staples}),
        max_extra,
    )
    assert_same_rows(matches, expected)


def test_suggests_lower_ranked_articles_when_top_ranked_are_already_offered(
    spark, tmp_path
):
    materials = [str(i) for i in range(100, 200)]
    baskets = {
        "most": [*materials[:90], "unknown"],
        "all": materials,
        "no food": ["unknown"],
    }
    data_dir = write_tables(
        tmp_path,
        personal_offers=[
            make_offer(customer, item, MONDAY)
            for customer in baskets
            for item in baskets[customer]
        ],
        articles=[(material, "MILK", "RS") for material in materials],
        article_hierarchy=[(material, "S01", "RS") for material in materials],
    )
    with session_settings(spark, SMALL_BROADCAST_CONF):
        assert_same_rows(
            suggestions.suggest_extra_ingredients(spark, data_dir),
            [("RS", "most", 1, "190", False), ("RS", "most", 2, "191", False)],
        )


def test_list_comparison_does_not_reshuffle_by_customer(plans_of):
    assert (
        get_shuffled_columns("customer_hash", plans_of("recipe_refresh_changed")) == ""
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    left_df = spark.range(100_000)
    right_df = spark.range(0, 100_000, 100)
    with session_settings(spark, {BROADCAST_BYTES_CONF: "24000"}):
        candidate_ids = {
            row.id for row in joins.bloom_prefilter(left_df, right_df, ["id"]).collect()
        }
    assert candidate_ids >= set(range(0, 100_000, 100)) and len(candidate_ids) < 3_000


def test_hot_keys_of_large_table_are_broadcast(spark):
    left_df = spark.range(20_000).selectExpr("if(id % 4 = 0, id, id % 10) AS key")
    right_df = spark.range(20_000).selectExpr("id % 10000 AS key", "id AS value")
    with session_settings(spark, {BROADCAST_BYTES_CONF: "20000"}):
        joined_df, remaining_df = joins.broadcast_join_hot_keys(
            left_df, right_df, on=["key"]
        )
    assert 4_000 < remaining_df.count() <= 5_000
    assert_same_rows(
        joined_df.union(remaining_df.join(right_df, "key")),
        collect_rows(left_df.join(right_df, "key")),
    )


def test_resolved_offers_are_dropped_before_any_shuffle(plans_of):
    filtered_scan_pattern = (
        r"BroadcastHashJoin LeftSemi.*\n(?:.*(?:Project|Filter|ToRow).*\n)*.*Scan"
    )
    assert re.search(filtered_scan_pattern, plans_of("unmatched_materials"))
