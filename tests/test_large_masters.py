"""Tests that offers avoid unnecessary shuffles when master tables exceed the broadcast limit.

All customers and articles are synthetic.
"""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from offerchef.baskets import cover
from offerchef.operators.joins import block_lookup
from offerchef.operators.packing import pack_table
from offerchef.registry import named_queries
from offerchef.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from offerchef.sources.literals import create_literal_df
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    session_settings,
    write_tables,
)
from tests.shop import make_offer

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]
# Broadcast limits in bytes. The packed summaries of shop_dir fit the first but not the second.
FITS_PACKED, FITS_A_FEW_KEYS = "9000", "1500"


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    """Write 400 articles, three offered to almost everyone. The null customer is a hot key."""
    rng = random.Random(1)
    article_numbers = [str(number) for number in range(1000, 1400)]
    baskets = {
        f"c{n}": article_numbers[:3] + rng.sample(article_numbers, n % 5)
        for n in range(40)
    }
    baskets |= {
        "trade": article_numbers[:300],
        "other trade": article_numbers[10:310],
        None: article_numbers * 2,
    }
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        personal_offers=[
            make_offer(customer, number)
            for customer in baskets
            for number in baskets[customer]
        ]
        + [make_offer("unlucky", "9")],
        articles=[(number, f"ARTICLE {number}", "RS") for number in article_numbers],
        article_hierarchy=[(number, "S01", "RS") for number in article_numbers],
        opco_settings=[("RS", "rs", "{articles}", [])],
    )


@pytest.fixture
def plans_of(spark, shop_dir, monkeypatch, capsys):
    """Capture query and write plans under a broadcast limit, asserting the result is unchanged."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def capture_plans(query_name: str, broadcast_limit: str) -> str:
        query = named_queries()[query_name]
        expected = collect_rows(query(spark, shop_dir))
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        settings = {BROADCAST_BYTES_CONF: broadcast_limit, HOT_KEY_ROWS_CONF: "500"}
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "0", **settings}
        ):
            result = query(spark, shop_dir)
            result.explain("formatted")
            assert expected
            assert_same_rows(result, expected)
        return capsys.readouterr().out

    return capture_plans


def get_columns_per_shuffle(key: str, plans: str) -> list[str]:
    """Return the input columns of each shuffle whose first partition key is ``key``."""
    return re.findall(
        rf"Exchange\nInput (.*)\nArguments: hashpartitioning\({key}#", plans
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_packed_join_matches_plain_join(spark, how):
    keys = ["1", "11", "01", "", " ", "2=3", "4;5", "%3B", "6,7", "Ž", None]
    lookup_rows = [(key, "RS", -(10**n), n % 2 == 0) for n, key in enumerate(keys)]
    lookup_rows += [
        ("1", "GR", None, True),
        ("2", "GR", 2**63 - 1, None),
        ("1", None, 1, True),
    ]
    probe_rows = [
        (k, opco)
        for k in [*keys, "2", "4", "5", ";", "1="]
        for opco in ("RS", "GR", None)
    ]
    lookup_df = create_literal_df(
        spark, lookup_rows, "key string, opco string, n long, flag boolean"
    )
    df = create_literal_df(spark, probe_rows * 2, "key string, opco string")
    join_keys = ["key", "opco"]
    assert_same_rows(
        pack_table(lookup_df, join_keys).join(df, how),
        collect_rows(df.join(lookup_df, join_keys, how)),
    )


def test_packing_skips_duplicate_keys_string_values_and_oversized_tables(spark):
    lookup_df = spark.range(1000).selectExpr("string(id) AS key", "id AS n")
    assert pack_table(lookup_df.union(lookup_df.limit(1)), ["key"]) is None
    assert pack_table(lookup_df.selectExpr("key", "key AS name"), ["key"]) is None
    with session_settings(spark, {BROADCAST_BYTES_CONF: "8000"}):
        assert pack_table(lookup_df, ["key"]) is None
        assert pack_table(lookup_df.drop("n"), ["key"]) is not None


def test_filters_on_packed_values_do_not_repeat_bucket_lookup(spark):
    lookup_df = spark.range(100).selectExpr(
        "string(id) AS key", "id AS a", "id % 7 AS b"
    )
    joined_df = (
        pack_table(lookup_df, ["key"])
        .join(lookup_df.select("key"))
        .where("a + b > 100")
    )
    assert (
        len(re.findall(r"substring_index\(_entries#", get_physical_plan(joined_df)))
        == 1
    )
    assert_same_rows(joined_df, [("96", 96, 5), ("97", 97, 6)])


def test_packed_name_lengths_avoid_block_lookup(plans_of):
    assert "_block" not in plans_of("approx_prompt_size_quantiles", FITS_PACKED)


def test_match_counts_avoid_second_shuffle_with_hot_null_customer(plans_of):
    plans = plans_of("customers_without_ingredients", FITS_A_FEW_KEYS)
    assert "_block" in plans
    assert not any(
        "sum#" in columns for columns in get_columns_per_shuffle("customer_hash", plans)
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize("hot_key_rows", ["4", "1000"])
def test_block_lookup_matches_plain_join(spark, how, hot_key_rows):
    skewed_rows = [
        (owner, key) for owner in ("hot", None) for key in [1, None, 5] * 6 + [2] * 3
    ]
    df = create_literal_df(
        spark, [*skewed_rows, ("a", 1), ("a", 3), ("b", 4)], "owner string, key int"
    )
    lookup_rows = [
        (1, 1),
        (1, 1),
        (1, None),
        (None, 3),
        (2, 4),
        (3, None),
        (3, 6),
        (9, 5),
    ]
    lookup_df = create_literal_df(spark, lookup_rows, "key int, value int")
    with session_settings(
        spark, {BROADCAST_BYTES_CONF: "600", HOT_KEY_ROWS_CONF: hot_key_rows}
    ):
        joined_df = block_lookup(
            df, lookup_df, on=["key"], owner=["owner"], how=how
        ).drop("_block")
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))


def test_article_lists_broadcast_common_article_names(plans_of):
    plans = plans_of("customer_article_lists", FITS_A_FEW_KEYS)
    assert re.search(r"BroadcastExchange\nInput .*shown#", plans)


def test_prompt_length_aggregation_reuses_join_partitioning(plans_of):
    plans = plans_of("run_cost_forecast", FITS_A_FEW_KEYS)
    assert "_block" in plans
    assert not any(
        "sum#" in columns for columns in get_columns_per_shuffle("customer_hash", plans)
    )


def test_prompts_join_master_tables_once(plans_of):
    plans = plans_of("recipe_prompts", FITS_A_FEW_KEYS)
    assert plans.count("ReadSchema: struct<article_number:string,article_ft") == 1


def test_names_are_prefiltered_before_shuffle_for_hot_customers(plans_of):
    assert re.search(
        r"BroadcastExchange\nInput .*_bits#", plans_of("recipe_backfill", FITS_PACKED)
    )


def test_packed_food_articles_avoid_block_lookup(plans_of):
    assert "_block" not in plans_of("frequent_ingredient_sets", FITS_PACKED)


def test_baskets_broadcast_common_food_articles(plans_of):
    plans = plans_of("frequent_ingredient_sets", FITS_A_FEW_KEYS)
    assert re.search(r"BroadcastExchange\nInput .*_common_", plans)


def test_family_aggregation_skips_isolated_baskets(plans_of):
    plans = plans_of("basket_families", FITS_PACKED)
    assert "_block" not in plans
    assert "NOT is_alone#" in plans.rpartition("== Physical Plan ==")[2]


def test_pairs_join_packed_limits_without_shuffle(plans_of):
    plans = plans_of("companion_articles", FITS_PACKED)
    assert not any(
        "n_long#" in columns for columns in get_columns_per_shuffle("companion", plans)
    )


@pytest.mark.parametrize("shortlist", [1, 3, 50])
def test_greedy_cover_is_independent_of_shortlist_size(spark, shortlist):
    rng, expected = random.Random(1), []
    rows = [
        (opco, sorted(rng.sample("abcdefghijkl", rng.randint(1, 3))), rng.randint(1, 2))
        for opco in ["RS"] * 25 + ["GR"] * 3
    ]
    for opco in ("RS", "GR"):
        uncovered = [row for row in rows if row[0] == opco]
        for step in range(1, 6):
            counts = [
                (-sum(n for _, materials, n in uncovered if m in materials), m)
                for m in "abcdefghijkl"
            ]
            negated_count, best_material = min(counts)
            expected += (
                [(opco, step, best_material, -negated_count)] if uncovered else []
            )
            uncovered = [row for row in uncovered if best_material not in row[1]]
    baskets_df = create_literal_df(
        spark, rows, "opco string, materials array<string>, weight long"
    )
    assert_same_rows(cover.greedy_cover(baskets_df, 5, shortlist), expected)


def test_greedy_cover_runs_one_full_count_when_top_materials_dominate(
    spark, monkeypatch
):
    rows = [("RS", [str(n)], 100 - n if n < 3 else 1) for n in range(30)]
    baskets_df = create_literal_df(
        spark, rows, "opco string, materials array<string>, weight long"
    )
    row_counts = []
    top_per_group = cover.top_per_group
    monkeypatch.setattr(
        cover,
        "top_per_group",
        lambda *args: row_counts.append(args[0].count()) or top_per_group(*args),
    )
    cover.greedy_cover(baskets_df, steps=3, shortlist=4)
    assert row_counts == [30, 3, 2]
