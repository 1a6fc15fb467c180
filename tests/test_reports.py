"""Tests for reports on small, manually verifiable inputs. Recipes and hashes are synthetic."""

from datetime import timedelta

from offerchef.learning.tokens import run_cost_forecast
from offerchef.reports.ingredients import promotion_uptake, recipe_shopping_lists
from offerchef.reports.model_runs import run_concurrency
from offerchef.reports.offer_feed import damaged_customer_hashes, outdated_requests
from offerchef.reports.recipe_quality import recipe_defects
from tests.helpers import assert_same_rows, collect_rows, utc, write_tables
from tests.shop import BREAD, MILK, SOAP, TUESDAY, make_offer, write_shop

NOON = utc("2024-05-14 12:00")


def test_matches_ingredients_to_listed_offers_and_promotions(spark, tmp_path):
    offers = [
        make_offer("a", MILK),
        make_offer("a", SOAP),
        ("8", *make_offer("a", BREAD)[1:]),
        make_offer("b", MILK),
    ]
    recipe = "Pudding\n- Milk: 1 l\n* soap\n- MILK: more\n1. Stir."
    data_dir = write_shop(
        tmp_path,
        offers,
        past_recipes=[("a", recipe, NOON, "RS"), ("b", None, NOON, "RS")],
    )
    lists_df = recipe_shopping_lists(spark, data_dir).drop("opco", "published_at")
    assert_same_rows(
        lists_df, [("a", "MILK", "offered", MILK), ("a", "SOAP", "extra", None)]
    )
    uptake_df = promotion_uptake(spark, data_dir)
    assert_same_rows(uptake_df, [("RS", "7", 2, 1, 0.5), ("RS", "8", 1, 0, 0.0)])


def test_classifies_each_defect_type(spark, tmp_path):
    recipes = {
        "sound": "Tea\r\n  * Water\r\n1. Boil.\r\n",
        "blank": " \n",
        "cut_off": "Tea\n- Water\n1. Bo",
        "no_ingredients": "I cannot help with that.",
        "no_steps": "Tea\n- Water\n1.",
        "too_long": "Tea\n- Water\n" + "1. Boil.\n" * 10,
    }
    data_dir = write_tables(
        tmp_path, past_recipes=[(*row, NOON, "RS") for row in recipes.items()]
    )
    defects_df = recipe_defects(spark, data_dir, max_chars=50).select(
        "customer_hash", "defect"
    )
    assert_same_rows(defects_df, [(name, name) for name in recipes if name != "sound"])


def test_truncation_check_allows_closing_punctuation_but_flags_empty_steps(
    spark, tmp_path
):
    complete_endings = [
        "Boil (10 min.)",
        "Boil.\n**Καλή όρεξη!**",
        "Boil 🍵",
        "Boil. ❤️\n",
        "Say “Enjoy!”",
    ]
    truncated_endings = ["Boil.\n2.", "Boil.\r\n 2) ", "Boil (10", "Boil **"]
    recipes = [
        (ending, f"Tea\n- Water\n1. {ending}", NOON, "RS")
        for ending in complete_endings + truncated_endings
    ]
    defects_df = recipe_defects(spark, write_tables(tmp_path, past_recipes=recipes))
    assert_same_rows(
        defects_df.select("customer_hash", "defect"),
        [(ending, "cut_off") for ending in truncated_endings],
    )


def test_malformed_hashes_are_matched_within_their_company(spark, tmp_path):
    rs_hash, gr_hash = "ab" * 32, "cd" * 32
    customers = [
        rs_hash,
        rs_hash.upper(),
        rs_hash.upper(),
        f"'{gr_hash}",
        rs_hash[:32],
        None,
    ]
    offers = [make_offer(customer, MILK) for customer in customers] + [
        make_offer(gr_hash, MILK, opco="GR")
    ]
    assert_same_rows(
        damaged_customer_hashes(spark, write_shop(tmp_path, offers)),
        [
            ("RS", rs_hash.upper(), "upper_case", rs_hash, True, 2),
            ("RS", f"'{gr_hash}", "stray_characters", gr_hash, False, 1),
            ("RS", rs_hash[:32], "wrong_length", None, False, 1),
        ],
    )


def test_latest_request_is_outdated_only_when_listed_offer_arrives_later(
    spark, tmp_path
):
    offers = [make_offer("late", MILK), make_offer("just", MILK, at="12:00")]
    late_offers = {"late": BREAD, "soap": SOAP, "resent": MILK}
    offers += [
        make_offer(customer, material, at="13:00")
        for customer, material in late_offers.items()
    ]
    request_times = [
        (customer, NOON) for customer in ("late", "soap", "resent", "just")
    ]
    request_times += [("resent", utc("2024-05-14 14:00"))]
    requests = [
        (1, c_id, customer, "RS", TUESDAY, sent_at, 9)
        for c_id, (customer, sent_at) in enumerate(request_times)
    ]
    outdated_df = outdated_requests(
        spark, write_shop(tmp_path, offers, recipe_requests=requests)
    )
    assert collect_rows(
        outdated_df.select("customer_hash", "n_offers", "n_missed")
    ) == [("late", 2, 1)]


def test_back_to_back_calls_are_not_counted_as_concurrent(spark, tmp_path):
    call_intervals = [(0, 2), (2, 6), (3, 5), (5, 8)]
    timeout_fields = ("timeout", None, None, None)
    replies = [
        (
            end,
            1,
            1,
            NOON + timedelta(seconds=end),
            *timeout_fields,
            1000 * (end - start),
        )
        for start, end in call_intervals * 2
    ]
    result = run_concurrency(spark, write_tables(tmp_path, model_replies=replies))
    assert_same_rows(result, [(1, 4, 2, NOON + timedelta(seconds=3), 11 / 8)])


def test_forecast_uses_per_company_rates_and_counts_failed_calls(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        [
            make_offer("a", MILK),
            make_offer("b", SOAP),
            make_offer("a", MILK, opco="GR"),
        ],
        recipe_requests=[
            (1, chars, "a", "RS", TUESDAY, NOON, chars) for chars in (10, 30)
        ],
        model_replies=[
            (chars, 1, chars, NOON, "ok", "text", 3 + chars // 2, 10 * chars, 900_000)
            for chars in (10, 30)
        ]
        + [(99, 1, 10, NOON, "timeout", None, None, None, 1_800_000)] * 2,
    )
    prompt_tokens = 2 * 3 + len("['MILK']" + "[]") / 2
    assert_same_rows(
        run_cost_forecast(spark, data_dir),
        [
            ("RS", TUESDAY, 2, prompt_tokens, 400.0, 1.0),
            ("GR", TUESDAY, 1, None, None, None),
        ],
    )
