from dataclasses import replace

import pytest

from offerchef.companies import COMPANIES, COMPANY_RULES_CONF, CompanyRegistry
from offerchef.dataset import Dataset
from offerchef.operators.lists import build_article_lists
from offerchef.plans.customers import customer_article_lists, recipe_prompts
from offerchef.plans.matching import offers_for_customer
from tests import by_hand
from tests.helpers import assert_same_rows, collect_rows, session_settings, write_tables
from tests.shop import BREAD, MILK, SOAP, make_offer, write_shop


@pytest.mark.parametrize(
    "opco, list_of_a",
    [
        ("RS", "BREAD | MILK 1L | MILK 1L"),
        ("GR", "BREAD | MAN'S SOAP | MILK 1L | MILK 1L"),
    ],
)
def test_lists_handle_zero_padding_duplicates_and_nulls(
    spark, tmp_path, both_plans, opco, list_of_a
):
    offers = [
        ("a", "101"),
        ("a", "102"),
        ("a", "104"),
        ("padded", "0101"),
        ("zero", "0"),
    ]
    offers += [("unnamed", "103"), (None, "102"), ("unknown", "999")]
    names = [("000101", "MILK 1L"), ("0102", "BREAD"), ("103", None), ("0000", "ZERO")]
    departments = [
        ("00101", "S01"),
        ("00101", "S41"),
        ("000102", "S02"),
        ("103", "S03"),
    ]
    data_dir = write_tables(
        tmp_path,
        personal_offers=[
            make_offer(customer, material, opco=opco) for customer, material in offers
        ],
        articles=[(*row, opco) for row in [*names, ("000104", "MAN'S SOAP")]],
        article_hierarchy=[
            (*row, opco) for row in [*departments, ("00", "S01"), ("104", "S20")]
        ],
    )
    assert_same_rows(
        customer_article_lists(spark, data_dir).select("customer_hash", "items"),
        [("a", list_of_a), ("unnamed", "None")]
        + [(customer, "") for customer in ("padded", "zero", "unknown", None)],
    )


def test_lists_preserve_duplicates(spark, tmp_path, both_plans):
    names = [("1", None), ("1", None), ("2", ""), ("3", "B'S")]
    offers = [("a", "1"), ("a", "2"), ("a", "3"), ("none", "9"), *[("hot", "3")] * 5]
    data_dir = write_tables(
        tmp_path,
        personal_offers=[
            make_offer(customer, material) for customer, material in offers
        ],
        articles=[(*row, "RS") for row in names],
        article_hierarchy=[(number, "S01", "RS") for number in "1233"],
    )
    dataset = Dataset(spark, data_dir)
    assert_same_rows(
        build_article_lists(dataset.offers, dataset.catalog).drop("opco", "offer_date"),
        [
            ("a", 5, 2, str([None, None, "", "B'S", "B'S"])[1:-1]),
            ("hot", 10, 0, str(["B'S"] * 10)[1:-1]),
            ("none", 0, 0, ""),
        ],
    )


def test_prompts_match_reference_implementation(spark, awkward_dir, both_plans):
    expected = [(*key, prompt) for key, prompt in by_hand.prompts(awkward_dir).items()]
    assert_same_rows(
        recipe_prompts(spark, awkward_dir).drop("system_message"), expected
    )


def test_prompt_lengths_match_rendered_prompts(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    lengths_df = dataset.prompter.prompt_lengths(dataset.offers, dataset.catalog)
    expected = [
        (*key, len(prompt)) for key, prompt in by_hand.prompts(awkward_dir).items()
    ]
    columns = ["opco", "offer_date", "customer_hash", "prompt_chars"]
    assert_same_rows(lengths_df.select(columns), expected)


def test_food_filter_is_configurable(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, [make_offer("a", MILK, opco="GR"), make_offer("a", SOAP, opco="GR")]
    )
    food_only_registry = CompanyRegistry(
        {"GR": replace(COMPANIES.of("GR"), food_only=True)}
    )
    assert Dataset(spark, data_dir).prompts().first().prompt == "GR ['MILK', 'SOAP']"
    assert (
        Dataset(spark, data_dir, food_only_registry).prompts().first().prompt
        == "GR ['MILK']"
    )


def test_session_config_overrides_company_rules(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, [make_offer("a", MILK, opco="GR"), make_offer("a", SOAP, opco="GR")]
    )
    rules = '{"GR": {"food_only": true, "food_departments": ["GS20"]}}'
    with session_settings(spark, {COMPANY_RULES_CONF: rules}):
        assert recipe_prompts(spark, data_dir).first().prompt == "GR ['SOAP']"


@pytest.mark.parametrize("rules", ["{", '{"GR": {"fod_only": true}}', '["GR"]'])
def test_rejects_invalid_company_rules(spark, tmp_path, rules):
    with session_settings(spark, {COMPANY_RULES_CONF: rules}):
        with pytest.raises(ValueError, match=COMPANY_RULES_CONF):
            Dataset(spark, str(tmp_path))


def test_customer_lookup_prevents_sql_injection(spark, tmp_path):
    # Synthetic hash that would alter the query if interpolated into SQL.
    malicious_hash = "x' OR '1'='1"
    data_dir = write_shop(
        tmp_path, [make_offer(malicious_hash, MILK), make_offer("x", BREAD)]
    )
    result = offers_for_customer(spark, data_dir, malicious_hash).select(
        "customer_hash", "article_ft"
    )
    assert collect_rows(result) == [(malicious_hash, "MILK")]
