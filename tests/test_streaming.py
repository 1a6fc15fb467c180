"""Streaming output is independent of row order, micro-batch boundaries and restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from offerchef.dataset import Dataset
from offerchef.equivalent_sql import load_equivalent_sql
from offerchef.operators.generation import Generator
from offerchef.streaming import offers, recipes, replies
from offerchef.streaming.source import read_table_stream, replay
from tests.by_hand import stub_recipe
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    read_rows,
    collect_rows,
    run_sql,
    utc,
    write_rows,
)
from tests.shop import BREAD, MILK, MONDAY, TUESDAY, make_offer, write_shop
from tests.spy import SpyModel

OFFERS = "personal_offers"
REQUESTS = "recipe_requests"
REPLIES = "model_replies"


class LandingZone:
    """Streaming source directories for tests. Each delivered file becomes one micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.n_files = 0

    def deliver(self, table, rows):
        self.n_files += 1
        write_rows(self.folder / table / f"{self.n_files}.parquet", table, rows)

    def stream(self, table):
        return read_table_stream(
            self.spark, str(self.folder / table), table, files_per_batch=1
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_replay_splits_table_into_batches(spark, awkward_dir, folder):
    dataset = Dataset(spark, awkward_dir)
    job = offers.OfferDeduplication(spark, folder)
    job.catch_up(replay(dataset, OFFERS, batches=3))
    assert_same_rows(
        job.allocations.read().select("revision").distinct(), [(0,), (1,), (2,)]
    )


def test_unmatched_offers_are_quarantined(spark, tmp_path, landing, folder):
    job = offers.OfferEnrichment(
        spark, folder, Dataset(spark, write_shop(tmp_path, [])).catalog
    )
    landing.deliver(
        OFFERS, [make_offer("a", material) for material in (MILK, "01", None, None)]
    )
    assert collect_rows(job.catch_up(landing.stream(OFFERS)).select("article_ft")) == [
        ("MILK",)
    ]
    assert_same_rows(
        job.quarantine.read().select("material_number"), [("01",), (None,), (None,)]
    )


def test_late_offer_merges_two_bursts(spark, landing, folder):
    job = offers.OfferBursts(spark, folder)
    for event_times, expected_sizes in [
        (["02:00", "03:00"], [(1,), (1,)]),
        (["02:30"], [(3,)]),
    ]:
        landing.deliver(
            OFFERS, [make_offer("a", MILK, at=time) for time in event_times]
        )
        assert (
            collect_rows(job.catch_up(landing.stream(OFFERS)).select("n_offers"))
            == expected_sizes
        )


def test_only_latest_day_is_sent_to_model(spark, tmp_path, landing, folder):
    dataset = Dataset(spark, write_shop(tmp_path, []))
    spy = SpyModel(tmp_path / "calls")
    job = recipes.RecipePublishing(
        spark, folder, dataset.catalog, dataset.prompter, Generator(spy)
    )
    for offer, prompt in [
        (make_offer("a", MILK), "['MILK']"),
        (make_offer("a", BREAD, MONDAY), "['MILK']"),
        (make_offer("a", MILK), "['MILK', 'MILK']"),
    ]:
        landing.deliver(OFFERS, [offer])
        result_df = job.catch_up(landing.stream(OFFERS)).select("offer_date", "recipe")
        assert collect_rows(result_df) == [(TUESDAY, stub_recipe(prompt))]
    assert len(spy.calls()) == 2


def test_late_reply_clears_overdue_request(spark, landing, folder):
    job = replies.ReplyPairing(spark, folder)
    landing.deliver(REQUESTS, [(1, 1, "a", "RS", TUESDAY, utc("2024-05-14 23:55"), 9)])
    landing.deliver(REPLIES, [])
    job.catch_up(landing.stream(REQUESTS), landing.stream(REPLIES))
    assert job.overdue(utc("2024-05-15 00:10")).isEmpty()
    assert job.overdue(utc("2024-05-15 00:11")).count() == 1

    landing.deliver(
        REPLIES, [(5, 1, 1, utc("2024-05-15 00:10"), "ok", "made-up recipe", 1, 1, 1)]
    )
    pairs_df = job.catch_up(landing.stream(REQUESTS), landing.stream(REPLIES))
    assert collect_rows(pairs_df.select("c_id", "reply_id")) == [(1, 5)]
    assert job.overdue(utc("2024-05-15 00:11")).isEmpty()


@pytest.mark.parametrize(
    "query, job_class, table",
    [
        (offers.stream_offer_bursts, offers.OfferBursts, OFFERS),
        (replies.stream_reply_health, replies.ReplyHealth, REPLIES),
    ],
)
def test_small_batches_are_read_once_with_bounded_folder_count_and_no_state_store(
    spark, awkward_dir, landing, folder, query, job_class, table
):
    rows = read_rows(awkward_dir, table)
    random.Random(6).shuffle(rows)
    for start in range(19):
        landing.deliver(table, rows[start::19])
    job = job_class(spark, folder)
    stream = job.start(landing.stream(table))
    stream.awaitTermination()

    assert_same_table(job.read(), run_sql(awkward_dir, load_equivalent_sql(query)))
    assert sum(progress.numInputRows for progress in stream.recentProgress) == len(rows)
    assert not any(progress.stateOperators for progress in stream.recentProgress)
    assert all(len(list(log_dir.iterdir())) <= 12 for log_dir in Path(folder).iterdir())


def test_failed_call_preserves_old_recipe_until_retried_in_later_batch(
    spark, tmp_path, landing, folder
):
    dataset = Dataset(spark, write_shop(tmp_path, []))
    spy = SpyModel(tmp_path / "calls")

    def publish(batch, model):
        job = recipes.RecipePublishing(
            spark, folder, dataset.catalog, dataset.prompter, Generator(model)
        )
        landing.deliver(OFFERS, batch)
        result_df = job.catch_up(landing.stream(OFFERS)).where("customer_hash = 'a'")
        return (
            collect_rows(result_df.select("offer_date", "recipe")),
            job.failures().count(),
        )

    monday_rows = [(MONDAY, stub_recipe("['MILK']"))]
    retry_spy = SpyModel(tmp_path / "last calls")
    assert publish([make_offer("a", MILK, MONDAY)], spy) == (monday_rows, 0)
    failing_model = replace(spy, refuses="BREAD")
    assert publish([make_offer("a", BREAD), make_offer("b", MILK)], failing_model) == (
        monday_rows,
        1,
    )
    tuesday_rows = [(TUESDAY, stub_recipe("['BREAD']"))]
    assert publish([make_offer("a", MILK, MONDAY)], retry_spy) == (tuesday_rows, 0)
    assert retry_spy.prompts() == ["['BREAD']"]
