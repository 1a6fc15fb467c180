from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, current_timestamp, raise_error, when

from offerchef.dataset import Dataset
from offerchef.operators.answer_cache import AnswerCache
from offerchef.operators.generation import DRY_RUN_GENERATOR, Generator
from offerchef.plans import daily
from offerchef.plans.inputs import restore_inputs, create_scratch_lake
from offerchef.sources import files
from offerchef.sources.lake import InputError, Lake
from offerchef.sources.publish import RECIPE_SCHEMA, PublishError, publish
from tests import by_hand
from tests.by_hand import stub_recipe
from tests.helpers import assert_same_rows, collect_rows, utc
from tests.shop import BREAD, MILK, MONDAY, SOAP, TUESDAY, make_offer, write_shop
from tests.spy import SpyModel

OFFERS = [
    make_offer("a", MILK),
    make_offer("b", BREAD),
    make_offer("c", SOAP),
    make_offer("z", BREAD, MONDAY),
    make_offer("a", SOAP, opco="GR"),
]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def shop(spark, tmp_path):
    return Dataset(spark, write_shop(tmp_path, OFFERS))


@pytest.mark.parametrize(
    "job, opco", [(daily.recipe_job_food, "RS"), (daily.recipe_job_all_articles, "GR")]
)
def test_one_recipe_per_customer(spark, data_dir, job, opco):
    table = job(spark, data_dir)
    expected = [
        row[1:]
        for row in by_hand.expected_daily_recipes(data_dir, TUESDAY)
        if row[0] == opco
    ]
    assert table.schema == RECIPE_SCHEMA
    assert_same_rows(table.drop("timestamp"), expected)
    [(run_time,)] = collect_rows(table.select("timestamp").distinct())
    assert run_time is not None


def test_single_entry_point_processes_all_opcos(spark, data_dir):
    recipes = daily.recipe_job_by_opco(spark, data_dir)
    assert_same_rows(
        recipes.drop("timestamp"), by_hand.expected_daily_recipes(data_dir, TUESDAY)
    )


def test_trial_selects_lowest_customer_hashes_per_opco(spark, data_dir):
    all_recipes = by_hand.expected_daily_recipes(data_dir, TUESDAY)
    all_recipes.sort(key=lambda row: row[1] or "")
    opcos = {row[0] for row in all_recipes}
    expected = [
        row for opco in opcos for row in [r for r in all_recipes if r[0] == opco][:20]
    ]
    assert_same_rows(
        daily.recipe_job_trial(spark, data_dir).drop("timestamp"), expected
    )


def test_model_is_called_once_per_selected_customer(shop, tmp_path):
    spy = SpyModel(tmp_path / "calls")
    table = daily.build_dry_run_job(shop, ["RS"], TUESDAY, Generator(spy)).run(
        "RS", TUESDAY, customers=2
    )
    assert table.count() == len(collect_rows(table)) == 2
    assert spy.prompts() == ["['BREAD']", "['MILK']"]
    assert {(call["system_message"], call["temperature"]) for call in spy.calls()} == {
        ("rs", 0)
    }


def test_rerun_overwrites_table_without_affecting_other_opcos(spark, shop):
    job = daily.build_dry_run_job(shop, ["RS", "GR"], TUESDAY)
    job.lake.export_offers(shop.offers, "RS", MONDAY)
    job.run_all(TUESDAY)
    gr_rows = collect_rows(spark.table(job.lake.recipe_table("GR")))

    noon = utc("2024-05-13 12:00")
    job.run("RS", "2024-05-13", run_time=noon)
    rs_table = spark.table(job.lake.recipe_table("RS"))
    assert collect_rows(rs_table) == [("z", stub_recipe("['BREAD']"), noon)]
    assert collect_rows(spark.table(job.lake.recipe_table("GR"))) == gr_rows
    assert spark.catalog.getTable(job.lake.recipe_table("RS")).tableType == "EXTERNAL"


def test_day_without_offers_returns_empty_table(spark, shop):
    table = daily.recipe_job_food(spark, shop.data_dir, "2024-01-01")
    assert table.schema == RECIPE_SCHEMA and table.isEmpty()


@pytest.mark.parametrize(
    "opco, day",
    [("RS", "2024-02-30"), ("RS", "14.05.2024"), ("rs", TUESDAY), ("../GR", TUESDAY)],
)
def test_invalid_parameters_are_rejected(shop, opco, day):
    with pytest.raises(ValueError):
        daily.build_dry_run_job(shop, [], TUESDAY).run(opco, day)


def test_opco_codes_cannot_cause_table_collisions_or_path_traversal(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert (
        len({lake.recipe_table(opco).lower() for opco in ("RS", "rs", "R-S", "R S")})
        == 4
    )
    for opco in ("", "..", "RS/../GR"):
        with pytest.raises(ValueError):
            lake.recipe_path(opco)


def test_tolerated_failures_are_recorded_and_retain_previous_recipes(
    spark, shop, tmp_path
):
    healthy_job = daily.build_dry_run_job(shop, ["RS"], TUESDAY)
    noon = utc("2024-05-14 12:00")
    failing_generator = Generator(SpyModel(tmp_path / "calls", refuses="MILK"))
    tolerant_job = replace(
        healthy_job, generator=failing_generator, max_failed_share=0.4
    )
    assert_same_rows(
        tolerant_job.run("RS", TUESDAY).select("customer_hash"), [("b",), ("c",)]
    )
    failures = spark.read.parquet(healthy_job.lake.failure_path("RS", TUESDAY))
    assert collect_rows(failures.select("customer_hash", "error")) == [("a", "refused")]

    healthy_job.run("RS", TUESDAY, run_time=noon)
    rows = collect_rows(tolerant_job.run("RS", TUESDAY))
    assert len(rows) == 3
    assert [row for row in rows if row[2] == noon] == [
        ("a", stub_recipe("['MILK']"), noon)
    ]


def test_failed_call_blocks_publish_and_rerun_retries_only_that_call(
    spark, shop, tmp_path
):
    def run_job(day, model):
        lake_dir = f"{tmp_path}/lake"
        return daily.recipe_job_food(
            spark, shop.data_dir, day, lake_dir, Generator(model)
        )

    spy = SpyModel(tmp_path / "calls")
    retry_spy = SpyModel(tmp_path / "last calls")
    table = run_job(MONDAY, spy)
    monday_rows = collect_rows(table)
    with pytest.raises(PublishError, match="1 of 3 calls for RS failed"):
        run_job(TUESDAY, replace(spy, refuses="MILK"))
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/lake/RS/Recipes")) == monday_rows
    )
    assert_same_rows(
        run_job(TUESDAY, retry_spy).select("customer_hash"), [("a",), ("b",), ("c",)]
    )
    assert retry_spy.prompts() == ["['MILK']"]


def test_reruns_on_same_folder_register_one_table(spark, shop, tmp_path):
    n_tables = spark.sql("SHOW TABLES").count()
    for _ in range(2):
        table = daily.recipe_job_food(spark, shop.data_dir, folder=f"{tmp_path}/lake")
    assert table.count() == 3 and spark.sql("SHOW TABLES").count() == n_tables + 1


def test_failed_write_or_swap_preserves_existing_table(spark, shop, monkeypatch):
    job = daily.build_dry_run_job(shop, ["RS"], TUESDAY)
    original_move = files.move
    before = collect_rows(job.run("RS", TUESDAY))
    recipe = when(col("id") < 99, "text").otherwise(raise_error("lost"))
    failing_df = spark.range(100).select(
        col("id").cast("string"), recipe, current_timestamp()
    )
    failing_df = failing_df.toDF(*RECIPE_SCHEMA.names)

    def failing_move(spark, source, target):
        if ".incoming" in source:
            raise OSError("lost")
        original_move(spark, source, target)

    monkeypatch.setattr(files, "move", failing_move)
    for recipes in (failing_df, failing_df.where("customer_hash = '1'")):
        with pytest.raises(Exception, match="lost"):
            publish(recipes, job.lake, "RS")
        assert_same_rows(spark.table(job.lake.recipe_table("RS")), before)


def test_rerun_with_cache_retries_only_failed_calls(spark, shop, tmp_path):
    spy = SpyModel(tmp_path / "calls")
    cache = AnswerCache(spark, str(tmp_path / "cache"))
    job = replace(
        daily.build_dry_run_job(shop, ["RS"], TUESDAY, Generator(spy)), cache=cache
    )
    with pytest.raises(PublishError):
        replace(job, generator=Generator(replace(spy, refuses="MILK"))).run(
            "RS", TUESDAY
        )
    failures = spark.read.parquet(job.lake.failure_path("RS", TUESDAY))
    assert collect_rows(failures.select("customer_hash", "error")) == [("a", "refused")]

    prompts = {"a": "['MILK']", "b": "['BREAD']", "c": "[]"}
    expected = [(customer, stub_recipe(prompt)) for customer, prompt in prompts.items()]
    assert_same_rows(job.run("RS", TUESDAY).drop("timestamp"), expected)
    assert spy.prompts() == ["['BREAD']", "['MILK']", "['MILK']", "[]"]


def test_opcos_can_share_a_cache(spark, shop, tmp_path):
    cache = AnswerCache(spark, str(tmp_path / "cache"))
    recipes = replace(
        daily.build_dry_run_job(shop, ["RS", "GR"], TUESDAY), cache=cache
    ).run_all(TUESDAY)
    assert_same_rows(
        recipes.drop("timestamp"),
        by_hand.expected_daily_recipes(shop.data_dir, TUESDAY),
    )


def test_lake_format_and_folders_are_configurable(spark, shop, tmp_path):
    lake = Lake(
        spark, str(tmp_path / "lake"), table_format="orc", table_name="orc_recipes"
    )
    lake = replace(lake, master_subfolder="current", recipe_folder="out")
    restore_inputs(shop, lake, "GR", TUESDAY)
    table = daily.DailyJob(lake, shop.prompter, DRY_RUN_GENERATOR).run("GR", TUESDAY)
    assert collect_rows(table.drop("timestamp")) == [("a", stub_recipe("GR ['SOAP']"))]
    folders = {
        str(file.parent.relative_to(lake.root)) for file in tmp_path.rglob("*.orc")
    }
    assert folders == {"GR/Article/current", "GR/ArticleHierarchy/current", "GR/out"}


def test_existing_recipes_are_preserved_when_all_calls_fail(spark, shop, tmp_path):
    job = daily.build_dry_run_job(shop, ["RS"], TUESDAY)
    before = collect_rows(job.run("RS", TUESDAY))
    failing_generator = Generator(SpyModel(tmp_path / "calls", refuses=""))
    with pytest.raises(PublishError):
        daily.DailyJob(job.lake, job.prompter, failing_generator).run("RS", TUESDAY)
    assert_same_rows(spark.table(job.lake.recipe_table("RS")), before)


def test_publish_rejects_schema_mismatch(spark, shop):
    with pytest.raises(PublishError, match="schema"):
        publish(spark.range(1), create_scratch_lake(shop), "RS")


def test_publish_rejects_existing_table_at_different_location(spark, shop, tmp_path):
    lake = create_scratch_lake(shop)
    recipes = spark.createDataFrame([], RECIPE_SCHEMA)
    publish(recipes, lake, "RS")
    with pytest.raises(PublishError, match="exists"):
        publish(recipes, Lake(spark, str(tmp_path), table_name=lake.table_name), "RS")


def test_republishing_under_a_path_with_special_characters(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path / "our lake's 100% č"), table_name="special_recipes"
    )
    for customer in "ab":
        row = (customer, "text", utc("2024-05-14 12:00"))
        assert collect_rows(
            publish(spark.createDataFrame([row], RECIPE_SCHEMA), lake, "RS")
        ) == [row]


def deliver(lake, text, part_file=""):
    path = Path(lake.offer_path("RS", TUESDAY), part_file)
    path.parent.mkdir(parents=True)
    path.write_text(text, "utf-8")


def test_offer_file_columns_are_resolved_by_header(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert lake.offer_path("RS", TUESDAY).endswith(
        "/RS/PersonalOffers/2024-05-14/offer_allocations_RS_20240514.csv"
    )
    header = "\N{BYTE ORDER MARK}MATERIAL_NUMBER,channel,loyalty_card_hash,promotion_header_id"
    deliver(lake, f'{header}\r\n007,"app, till",a ,1\r\n7,,"",\r\n')
    offers = lake.read_offers("RS", TUESDAY).drop("opco", "offer_date")
    assert_same_rows(offers, [("1", "a ", "007"), (None, None, "7")])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_parses_identically_from_file_and_folder(spark, tmp_path, line_end):
    # The unclosed quote is intentional.
    lines = [
        "promotion_header_id,loyalty_card_hash,material_number",
        '1,"a,1',
        "1,b,2",
        "1,c,3",
    ]
    file_lake, folder_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("file", "folder")
    )
    deliver(file_lake, line_end.join(lines))
    deliver(folder_lake, line_end.join(lines), "part-1.csv")
    offers = collect_rows(file_lake.read_offers("RS", TUESDAY))
    assert (
        len(offers) == 3
        and collect_rows(folder_lake.read_offers("RS", TUESDAY)) == offers
    )


def test_offer_export_round_trip(spark, tmp_path):
    values = [
        " a ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#",
        "x\ny",
        "x\r\ny",
        "\r",
        "\t",
        "\0",
        "null",
    ]
    offers = [
        (value, value, None, value, *make_offer("", "")[4:])
        for value in [*values, None]
    ]
    lake = Lake(spark, str(tmp_path))
    lake.export_offers(
        Dataset(spark, write_shop(tmp_path, offers)).offers, "RS", TUESDAY
    )
    actual = lake.read_offers("RS", TUESDAY).drop("opco", "offer_date")
    assert_same_rows(actual, [(value,) * 3 for value in [*values, None]])


def test_input_errors_identify_missing_files_and_columns(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    with pytest.raises(
        InputError, match="offer_allocations_RS_20240514.csv does not exist"
    ):
        lake.load("RS", TUESDAY)
    deliver(lake, "promotion_header_id,customer_public_hash,material_number\n")
    with pytest.raises(InputError, match="lacks loyalty_card_hash"):
        lake.load("RS", TUESDAY)


def test_inputs_are_registered_as_sql_views(spark, shop):
    lake = create_scratch_lake(shop)
    restore_inputs(shop, lake, "GR", TUESDAY)
    lake.load("GR", TUESDAY).register_views("run")
    joined_df = spark.sql(
        "SELECT customer_hash, article_ft FROM run_offers"
        " JOIN run_articles ON material_number = trim(LEADING '0' FROM article_number)"
    )
    assert collect_rows(joined_df) == [("a", "SOAP")]
