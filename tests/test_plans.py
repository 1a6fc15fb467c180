"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offerchef.dataset import Dataset
from offerchef.operators import joins, lists
from offerchef.operators.answer_cache import AnswerCache
from offerchef.operators.generation import DRY_RUN_GENERATOR
from offerchef.operators.joins import filter_to_batch_keys
from offerchef.operators.lists import build_article_lists
from offerchef.operators.replies import get_answered_requests
from offerchef.operators.skew import hot_keys
from offerchef.plans.calls import changed_lists
from offerchef.plans.matching import food_offer_articles, offer_articles
from offerchef.reports.estimates import build_daily_reach_sketches
from offerchef.reports.offer_feed import outdated_requests
from offerchef.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from offerchef.sources.keyed_table import KeyedTable
from tests.helpers import (
    get_physical_plan,
    collect_rows,
    session_settings,
    write_tables,
)
from tests.shop import BREAD, MILK, TUESDAY, make_offer, write_shop


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the first partition key of each shuffle, in top-down plan order."""
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan)


def test_offer_scan_pushes_down_date_filter_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(Dataset(spark, sample_dir).prompts(TUESDAY))
    [scan] = [line for line in plan.splitlines() if "personal_offers" in line]
    assert "EqualTo(offer_date,2024-05-14)" in scan
    assert "received_at" not in scan and "promotion_header_id" not in scan


def test_prompts_shuffle_offers_once(spark, sample_dir):
    assert (
        get_shuffle_keys(get_physical_plan(Dataset(spark, sample_dir).prompts())).count(
            "customer_hash"
        )
        == 1
    )


def test_literal_opco_and_date_do_not_add_shuffle(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    offers_df = dataset.offers.withColumns(
        {"opco": lit("RS"), "offer_date": lit(TUESDAY)}
    )
    plan = get_physical_plan(dataset.prompter.prompts(offers_df, dataset.catalog))
    assert get_shuffle_keys(plan).count("customer_hash") == 1


def test_changed_lists_reuses_customer_partitioning(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    plan = get_physical_plan(
        changed_lists(dataset.prompter.lists(dataset.offers, dataset.catalog))
    )
    assert get_shuffle_keys(plan).count("customer_hash") == 1


def test_small_master_tables_are_joined_without_shuffle(spark, sample_dir):
    assert (
        get_shuffle_keys(get_physical_plan(food_offer_articles(spark, sample_dir)))
        == []
    )


def test_large_master_tables_are_not_broadcast_and_share_one_offer_shuffle(
    spark, awkward_dir, as_if_huge
):
    plan = get_physical_plan(offer_articles(spark, awkward_dir))
    broadcast_joins = [
        line for line in plan.splitlines() if "BroadcastHashJoin" in line
    ]
    assert all("[_slot#" in join for join in broadcast_joins)
    assert get_shuffle_keys(plan) == ["material_number"] * 3


def test_hot_customer_offers_are_preaggregated_by_name(spark, tmp_path):
    dataset = Dataset(
        spark,
        write_shop(
            tmp_path, [make_offer("hot", MILK)] * 500 + [make_offer("a", BREAD)]
        ),
    )
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "100"}):
        lists_df = build_article_lists(dataset.offers, dataset.catalog)
    assert "name" in get_shuffle_keys(get_physical_plan(lists_df))
    assert dict(collect_rows(lists_df.select("customer_hash", "n_items"))) == {
        "hot": 500,
        "a": 1,
    }


def test_small_batch_filters_keyed_table_before_merging_revisions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long, day long, recipe string", ["id"])
    for day in (1, 2):
        table.upsert(
            spark.range(100).selectExpr("id", f"{day}L AS day", "'text' AS recipe")
        )
    filtered_df = filter_to_batch_keys(
        table.read(), spark.range(2), ["id"], batch_rows=2
    ).select("id", "day")
    plan = get_physical_plan(filtered_df)
    assert plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")
    assert "recipe" not in plan
    assert sorted(collect_rows(filtered_df)) == [(0, 2), (1, 2)]


def test_duplicate_master_rows_are_counted_without_join_fanout(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        personal_offers=[make_offer("a", MILK)] * 100_000,
        article_hierarchy=[(MILK, "S01", "RS")] * 100_000,
    )
    dataset = Dataset(spark, data_dir)
    assert (
        build_daily_reach_sketches(dataset.offers, dataset.catalog)
        .agg(F.sum("n_rows"))
        .first()[0]
        == 10**10
    )


def test_detects_hot_customers_and_articles_in_one_pass(
    spark, awkward_dir, as_if_huge, monkeypatch
):
    calls = []
    for module in (lists, joins):
        monkeypatch.setattr(
            module, "hot_keys", lambda *args: calls.append(args[1:]) or hot_keys(*args)
        )
    Dataset(spark, awkward_dir).prompts()
    assert calls == [(["customer_hash"], ["material_number", "opco"])]


def test_small_subset_of_large_master_tables_can_be_broadcast(spark, sample_dir):
    with session_settings(spark, {BROADCAST_BYTES_CONF: "200000"}):
        catalog = Dataset(spark, sample_dir).catalog
        assert not catalog.can_broadcast(catalog.articles, catalog.hierarchy)
        assert catalog.can_broadcast(catalog.food_articles().drop("article_ft"))


def test_logs_are_filtered_by_semi_join_before_shuffling_text(
    spark, sample_dir, tmp_path
):
    dataset = Dataset(spark, sample_dir)
    replies_df = get_answered_requests(
        dataset.requests.where(col("offer_date") == TUESDAY), dataset.replies
    )
    cached_answers_df = AnswerCache(spark, f"{tmp_path}/cache").answer(
        dataset.prompts(TUESDAY), DRY_RUN_GENERATOR
    )
    for result in (replies_df, cached_answers_df):
        aggregation_input_plan = get_physical_plan(result).partition("partial_max")[2]
        assert "LeftSemi" in aggregation_input_plan.partition("FileScan")[0]


def test_outdated_requests_scans_only_dates_with_requests(spark, sample_dir):
    plan = get_physical_plan(outdated_requests(spark, sample_dir))
    assert all(
        "In(offer_date" in line
        for line in plan.splitlines()
        if "personal_offers" in line
    )
