"""Rerun or resumed jobs call the model only for missing results and lose no data."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error

from offerchef.dataset import Dataset
from offerchef.operators.answer_cache import AnswerCache
from offerchef.operators.generation import DRY_RUN_GENERATOR, Generator
from offerchef.plans import backfill, calls, standing
from offerchef.plans.ingest import OfferStore, merge_late_files
from offerchef.plans.inputs import create_scratch_lake
from offerchef.plans.resume import resume_day
from offerchef.sources.deliveries import Deliveries
from offerchef.sources.publish import PublishError
from tests.by_hand import stub_recipe
from tests.helpers import assert_same_rows, collect_rows, utc
from tests.shop import (
    BREAD,
    MILK,
    MONDAY,
    SOAP,
    TUESDAY,
    WEDNESDAY,
    make_offer,
    write_shop,
)
from tests.spy import SpyModel

TWO_DAYS = [
    make_offer("a", MILK, MONDAY),
    make_offer("a", BREAD),
    make_offer("b", SOAP),
]
TWO_DAYS_RECIPES = [
    ("RS", MONDAY, "a", 1, stub_recipe("['MILK']")),
    ("RS", TUESDAY, "a", 1, stub_recipe("['BREAD']")),
    ("RS", TUESDAY, "b", 0, stub_recipe("[]")),
]


@pytest.fixture
def spy(tmp_path):
    return SpyModel(tmp_path / "calls")


@pytest.fixture
def two_days(spark, tmp_path):
    dataset = Dataset(spark, write_shop(tmp_path, TWO_DAYS))
    return backfill.Backfill(dataset, str(tmp_path / "backfill"), DRY_RUN_GENERATOR)


def test_backfill_reprocesses_only_partially_written_days(two_days, spy, monkeypatch):
    original_write = backfill.replace_partitions

    def interrupt_tuesday_write(df, *args):
        original_write(df.limit(1), *args)
        if df.first().offer_date == TUESDAY:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(backfill, "replace_partitions", interrupt_tuesday_write)
        two_days.run(days_per_commit=1)
    for _ in range(2):
        assert_same_rows(
            replace(two_days, generator=Generator(spy)).run(), TWO_DAYS_RECIPES
        )
        assert spy.prompts() == ["['BREAD']", "[]"]


def test_backfill_retries_day_with_failed_calls(two_days, spy):
    replace(two_days, generator=Generator(replace(spy, refuses="MILK"))).run()
    assert collect_rows(two_days.finished_days()) == [("RS", TUESDAY)]
    assert_same_rows(two_days.run(), TWO_DAYS_RECIPES)


def test_redo_overwrites_only_target_day(spark, tmp_path, two_days):
    two_days.run()
    corrected_dir = write_shop(
        tmp_path / "later", [make_offer("c", MILK), make_offer("d", SOAP, MONDAY)]
    )
    result_df = replace(two_days, data=Dataset(spark, corrected_dir)).redo(
        "RS", TUESDAY
    )
    tuesday_row = ("RS", TUESDAY, "c", 1, stub_recipe("['MILK']"))
    assert_same_rows(result_df, [TWO_DAYS_RECIPES[0], tuesday_row])


def test_failed_redo_preserves_recipes_and_retries_only_failed_call(two_days, spy):
    two_days.run()
    failing_job = replace(two_days, generator=Generator(replace(spy, refuses="BREAD")))
    assert_same_rows(failing_job.redo("RS", TUESDAY), TWO_DAYS_RECIPES)
    assert collect_rows(two_days.finished_days()) == [("RS", MONDAY)]

    assert_same_rows(
        replace(two_days, generator=Generator(spy)).run(), TWO_DAYS_RECIPES
    )
    assert spy.prompts() == ["['BREAD']", "['BREAD']", "[]"]
    assert two_days.finished_days().count() == 2


def test_filtered_prompt_is_recorded_as_failure_and_day_still_completes(
    spark, two_days, spy
):
    two_days.run()
    refusing_generator = Generator(replace(spy, refuses="BREAD", refusal="filtered"))
    assert_same_rows(
        replace(two_days, generator=refusing_generator).redo("RS", TUESDAY),
        TWO_DAYS_RECIPES,
    )
    assert two_days.finished_days().count() == 2
    failures_df = spark.read.parquet(f"{two_days.folder}/failures")
    assert collect_rows(failures_df.select("customer_hash", "error")) == [
        ("a", "filtered")
    ]


def test_resume_reuses_answers_and_publishes_only_a_complete_day(spark, tmp_path, spy):
    logged_at = utc("2024-05-14 06:00")
    data_dir = write_shop(
        tmp_path,
        [make_offer("logged", SOAP), make_offer("a", MILK), make_offer("b", BREAD)],
        recipe_requests=[(1, 1, "logged", "RS", TUESDAY, logged_at, 9)],
        model_replies=[(5, 1, 1, logged_at, "ok", "made-up recipe", 1, 1, 1)],
    )
    dataset = Dataset(spark, data_dir)
    lake = create_scratch_lake(dataset)
    cache = AnswerCache(spark, str(tmp_path / "cache"))
    with pytest.raises(PublishError):
        resume_day(
            dataset, TUESDAY, lake, cache, Generator(replace(spy, refuses="BREAD"))
        )
    assert not spark.catalog.tableExists(lake.recipe_table("RS"))

    resume_day(dataset, TUESDAY, lake, cache, Generator(spy))
    assert spy.prompts() == ["['BREAD']", "['BREAD']", "['MILK']"]
    assert dict(
        collect_rows(spark.table(lake.recipe_table("RS")).drop("timestamp"))
    ) == {
        "logged": "made-up recipe",
        "a": stub_recipe("['MILK']"),
        "b": stub_recipe("['BREAD']"),
    }


def test_recipe_upsert_is_idempotent(spark, tmp_path, awkward_dir):
    def run_upsert():
        return standing.recipe_upsert(spark, awkward_dir, folder=str(tmp_path)).drop(
            "action"
        )

    first_run_rows = collect_rows(run_upsert())
    assert_same_rows(run_upsert(), first_run_rows)


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path, awkward_dir):
    merged_df = standing.recipe_upsert(spark, awkward_dir, folder=str(tmp_path))
    original_rows = collect_rows(merged_df.drop("action"))
    table = standing.get_current_recipes_table(spark, str(tmp_path))
    failing_df = table.read().withColumn("recipe", raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        standing.upsert_recipes(table, failing_df)
    assert_same_rows(table.read().drop("revision"), original_rows)


def test_unchanged_lists_skip_model_calls(spark, tmp_path, spy):
    offers = [make_offer("a", material, MONDAY) for material in (MILK, BREAD)]
    offers += [make_offer("a", material, TUESDAY) for material in (SOAP, BREAD, MILK)]
    offers += [make_offer("a", material, WEDNESDAY) for material in (MILK, MILK, BREAD)]
    result_df = calls.recipe_refresh_changed(
        spark, write_shop(tmp_path, offers), Generator(spy)
    )
    dates_df = result_df.select("offer_date", "previous_date")
    assert_same_rows(dates_df, [(MONDAY, None), (WEDNESDAY, TUESDAY)])
    assert spy.prompts() == ["['BREAD', 'MILK', 'MILK']", "['BREAD', 'MILK']"]


def test_distinct_prompts_are_sent_once_across_runs(spark, tmp_path, spy):
    data_dir = write_shop(
        tmp_path,
        [make_offer("a", MILK, MONDAY), make_offer("b", MILK), make_offer("c", SOAP)],
    )
    for _ in range(2):
        result_df = calls.generate_distinct_prompts(
            spark, data_dir, f"{tmp_path}/c", Generator(spy)
        )
        assert_same_rows(
            result_df.select("prompt", "n_lists"), [("['MILK']", 2), ("[]", 1)]
        )
        assert spy.prompts() == ["['MILK']", "[]"]


def test_permanent_failures_are_written_to_separate_table(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, [make_offer("a", MILK)] + [make_offer("trade", MILK)] * 600
    )
    sentinel_file = tmp_path / "failures" / "_note"
    sentinel_file.parent.mkdir()
    sentinel_file.touch()
    calls.generate_with_failures(spark, data_dir, folder=f"{tmp_path}/failures")
    assert sentinel_file.exists()
    failures_df = spark.read.parquet(f"{tmp_path}/failures").select(
        "customer_hash", "error"
    )
    assert collect_rows(failures_df) == [("trade", "too_long")]


def test_late_files_are_merged_once(spark, tmp_path, spy):
    path = "late/RS/PersonalOffers/2024-05-14/offer_allocations_RS_20240514.csv"
    # The last line is intentionally malformed.
    lines = [
        "promotion_header_id,loyalty_card_hash,material_number",
        "7,a,2",
        "7,b,2",
        '7,"c,2',
    ]
    data_dir = write_shop(
        tmp_path,
        [make_offer("a", MILK), make_offer("a", MILK), make_offer("b", BREAD)],
        offer_file_lines=[(path, line_no, line) for line_no, line in enumerate(lines)],
    )
    dataset = Dataset(spark, data_dir)
    store = OfferStore(spark, str(tmp_path / "store"))
    store.append(dataset.offers)
    deliveries = Deliveries(dataset.table("offer_file_lines"))
    for expected_inserts in ([("a", 1)], []):
        merged_df = store.merge(
            deliveries, dataset.catalog, dataset.prompter, Generator(spy)
        )
        assert (
            collect_rows(merged_df.select("customer_hash", "n_inserted"))
            == expected_inserts
        )
        assert spy.prompts() == ["['BREAD', 'MILK', 'MILK']"]
        assert (store.offers().count(), store.redone_recipes.read().count()) == (4, 1)
        assert collect_rows(store.quarantine.read().select("line_no")) == [(3,)]


def test_late_merge_preserves_recipe_on_failed_call_and_recovers_on_rerun(
    spark, tmp_path, spy
):
    path = "late/RS/PersonalOffers/2024-05-14/offer_allocations_RS_20240514.csv"
    lines = [
        "promotion_header_id,loyalty_card_hash,material_number",
        "7,a,2",
        "8,a,2",
        "7,b,1",
    ]
    store = OfferStore(spark, f"{tmp_path}/store")
    retry_spy = SpyModel(tmp_path / "last calls")

    def merge_and_get_recipe(n_lines, model):
        file_lines = [
            (path, line_no, line) for line_no, line in enumerate(lines[:n_lines])
        ]
        folder = tmp_path / str(n_lines)
        data_dir = write_shop(
            folder, [make_offer("a", MILK)], offer_file_lines=file_lines
        )
        merge_late_files(spark, data_dir, store.folder, Generator(model))
        return store.redone_recipes.read().where("customer_hash = 'a'").first().recipe

    initial_recipe = stub_recipe("['BREAD', 'MILK']")
    assert merge_and_get_recipe(2, spy) == initial_recipe
    assert merge_and_get_recipe(4, replace(spy, refuses="BREAD")) == initial_recipe
    assert merge_and_get_recipe(4, retry_spy) == stub_recipe(
        "['BREAD', 'BREAD', 'MILK']"
    )
    assert retry_spy.prompts() == ["['BREAD', 'BREAD', 'MILK']"]
