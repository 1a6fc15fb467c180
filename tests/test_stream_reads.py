"""Tests for how often a streaming micro-batch scans its lookup tables.

All customers and articles are synthetic.
"""

import pytest
from pyspark.sql.functions import udf

from offerchef.dataset import Dataset
from offerchef.operators.generation import DRY_RUN_GENERATOR
from offerchef.session import BROADCAST_BYTES_CONF
from offerchef.sources.keyed_table import KeyedTable
from offerchef.streaming.day_log import DayLog
from offerchef.streaming.recipes import RecipePublishing
from tests.by_hand import stub_recipe
from tests.helpers import assert_same_rows, session_settings
from tests.shop import BREAD, MILK, MONDAY, TUESDAY, make_offer, write_shop
from tests.test_streaming import OFFERS, LandingZone


def override_broadcast_limit(spark, n_bytes: int):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "0",
        BROADCAST_BYTES_CONF: str(n_bytes),
    }
    return session_settings(spark, settings)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that runs a job on batches, checks for cache leaks and returns its output."""
    landing = LandingZone(spark, tmp_path / "landing")
    get_cached_rdds = spark._jsc.getPersistentRDDs

    def run_batches(job, *batches):
        initial_rdd_ids = set(get_cached_rdds())
        for batch in batches:
            landing.deliver(OFFERS, batch)
        result_df = job.catch_up(landing.stream(OFFERS))
        assert set(get_cached_rdds()) <= initial_rdd_ids
        return result_df

    return run_batches


@pytest.fixture
def count_reads(spark, monkeypatch):
    """Provide a helper that patches a method to count its output rows on every Spark evaluation."""

    def instrument_method(cls: type, method_name: str):
        row_count = spark.sparkContext.accumulator(0)
        original_method = getattr(cls, method_name)
        count_udf = udf(
            lambda: row_count.add(1) or True, "boolean"
        ).asNondeterministic()
        monkeypatch.setattr(
            cls, method_name, lambda *args: original_method(*args).where(count_udf())
        )
        return row_count

    return instrument_method


@pytest.mark.parametrize("limit", [300, 3000], ids=["large masters", "small masters"])
def test_batch_reads_stored_offers_and_recipes_once(
    spark, tmp_path, feed, count_reads, limit
):
    dataset = Dataset(spark, write_shop(tmp_path, []))
    job = RecipePublishing(
        spark, f"{tmp_path}/job", dataset.catalog, dataset.prompter, DRY_RUN_GENERATOR
    )
    first_batch = [
        make_offer("a", MILK),
        make_offer("a", MILK),
        make_offer("b", MILK),
        make_offer(None, MILK),
    ]
    second_batch = [
        make_offer("a", BREAD),
        make_offer("b", BREAD, MONDAY),
        make_offer(None, BREAD),
    ]
    with override_broadcast_limit(spark, limit):
        feed(job, first_batch)
        offer_reads = count_reads(DayLog, "read")
        recipe_reads = count_reads(KeyedTable, "read")
        result_df = feed(job, second_batch + [make_offer("c", None)] * 100)

    # A late offer for an earlier day triggers no refresh for b, so b's stored offer is never read.
    assert (offer_reads.value, recipe_reads.value) == (3, 3)
    prompts = {"a": "['BREAD', 'MILK', 'MILK']", "b": "['MILK']", "c": "[]", None: "[]"}
    assert_same_rows(
        result_df,
        [
            ("RS", customer, TUESDAY, stub_recipe(prompts[customer]))
            for customer in prompts
        ],
    )
