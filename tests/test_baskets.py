"""Test basket mining against brute force, using varied basket sizes and many near-duplicates."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from offerchef.baskets import companions, similarity
from offerchef.baskets.companions import companion_articles, find_top_companions
from offerchef.baskets.cover import fallback_ingredient_cover
from offerchef.baskets.itemsets import frequent_sets
from offerchef.baskets.similarity import families, similar_pairs
from offerchef.sources.scratch import stage
from tests import by_hand
from tests.helpers import assert_same_rows, collect_rows
from tests.shop import BREAD, MILK, SOAP, make_offer, write_shop


def make_overlapping_baskets(seed=3):
    """Generate baskets for two opcos by repeatedly adding or removing a few materials."""
    rng, baskets = random.Random(seed), Counter()
    assortment = [str(number) for number in range(150)]
    for size in [1, 2, 3, 4, 6, 8, 9, 11, 12, 13, 15, 16, 17, 20, 28, 70, 90]:
        basket = set(rng.sample(assortment, size))
        for _ in range(14):
            for opco in rng.choice([["RS"], ["RS"], ["RS", "GR"]]):
                baskets[opco, tuple(sorted(basket | {"hot"}))] += rng.choice(
                    [1, 1, 1, 3]
                )
            for _ in range(rng.randint(1, 2 + size // 5)):
                basket ^= {
                    rng.choice(rng.choice([assortment, sorted(basket) or assortment]))
                }
    return baskets


def make_baskets_df(spark, baskets):
    rows = [
        (*key, weight, index) for index, (key, weight) in enumerate(baskets.items())
    ]
    schema = "opco string, materials array<string>, weight long, basket_id long"
    return stage(spark.createDataFrame(rows, schema), "baskets")


def all_similar_pairs(baskets):
    for (opco, a), (other_opco, b) in combinations(sorted(baskets), 2):
        jaccard = len({*a} & {*b}) / len({*a, *b})
        if opco == other_opco and jaccard >= 0.75:
            yield opco, a, b, jaccard


def test_every_similar_pair_is_found_once(spark, both_plans):
    baskets = make_overlapping_baskets()
    pairs = similar_pairs(make_baskets_df(spark, baskets))
    actual = collect_rows(
        pairs.select("opco", "materials_a", "materials_b", "similarity")
    )
    expected = sorted(all_similar_pairs(baskets))
    assert (
        sorted((opco, *sorted([(*a,), (*b,)]), s) for opco, a, b, s in actual)
        == expected
    )
    assert any(s == 0.75 for *_, s in expected)
    assert any(
        min(len(a), len(b)) <= 15 < max(len(a), len(b)) for _, a, b, _ in expected
    )


@pytest.mark.parametrize("seed, crowd", [(3, 64), (4, 64), (3, 2)])
def test_families_are_connected_components_of_similar_pairs(
    spark, both_plans, seed, crowd
):
    baskets = make_overlapping_baskets(seed)
    components = {basket: {basket} for basket in baskets}
    for opco, a, b, _ in all_similar_pairs(baskets):
        merged = components[opco, a] | components[opco, b]
        components.update(dict.fromkeys(merged, merged))
    actual = {}
    for row in families(make_baskets_df(spark, baskets), crowd).collect():
        actual.setdefault(row.component, []).append((row.opco, tuple(row.materials)))
    expected = {frozenset(members) for members in components.values()}
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("n_shared", [6, 30])
def test_many_near_duplicates_are_clustered_without_enumerating_pairs(spark, n_shared):
    shared = [f"a{number:02}" for number in range(n_shared)]
    baskets = {("RS", (*shared, f"b{number}")): 1 for number in range(20_000)}
    sizes = families(make_baskets_df(spark, baskets)).groupBy("component").count()
    assert collect_rows(sizes.select("count")) == [(20_000,)]


def spy_on_row_counts(monkeypatch, module, function_name):
    """Patch a function to record the input row count of each call."""
    counts = []
    original = getattr(module, function_name)

    def wrapper(df, *args):
        counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, function_name, wrapper)
    return counts


@pytest.mark.parametrize("search", [similar_pairs, families])
def test_dissimilar_baskets_from_small_assortment_yield_few_candidates(
    spark, monkeypatch, search
):
    rng = random.Random(1)
    assortment = [str(number) for number in range(300)]
    baskets = {
        ("RS", tuple(sorted(rng.sample(assortment, 20)))): 1 for _ in range(8_000)
    }
    candidate_counts = spy_on_row_counts(monkeypatch, similarity, "_verified")
    search(make_baskets_df(spark, baskets))
    assert sum(candidate_counts) < 60_000


def assert_best_companions(spark, baskets, **limits):
    pair_counts = Counter()
    for (opco, materials), weight in baskets.items():
        for pair in permutations(materials, 2):
            pair_counts[(opco, *pair)] += weight
    expected, ranks = [], Counter()
    for (opco, a, b), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[opco, a] += 1
        if count >= 2 and ranks[opco, a] <= 2:
            expected.append((opco, a, ranks[opco, a], b, count))
    actual = find_top_companions(make_baskets_df(spark, baskets), 2, **limits)
    columns = ["opco", "material_number", "place", "companion", "n_together"]
    assert_same_rows(actual.select(columns), expected)


@pytest.mark.parametrize("short", [0, 10, 64, 1000])
def test_companions_are_independent_of_basket_size_threshold(spark, short):
    assert_best_companions(spark, make_overlapping_baskets(), short=short)


@pytest.mark.parametrize("band_size", [700, 150])
def test_companions_are_independent_of_large_basket_partitioning(
    spark, as_if_huge, band_size
):
    assert_best_companions(
        spark, make_overlapping_baskets(), short=10, band_size=band_size
    )


def test_tiles_per_basket_are_bounded_by_basket_size(spark, monkeypatch):
    rng = random.Random(2)
    materials = [f"{number:03}" for number in range(1_000)]
    baskets = {("RS", tuple(sorted(rng.sample(materials, 100)))): 1 for _ in range(30)}
    tiles, search = [], companions._search_tiles
    monkeypatch.setattr(
        companions, "_search_tiles", lambda *a: tiles.append(a[0]) or search(*a)
    )
    find_top_companions(
        make_baskets_df(spark, baskets | {("RS", tuple(materials)): 7}),
        2,
        band_size=300,
    )
    assert 100 < tiles[0].where("weight = 7").count() <= 1_000


def test_lift_is_ratio_of_observed_to_expected_cooccurrence(spark, tmp_path):
    baskets = {
        "a": [MILK, BREAD, BREAD],
        "b": [MILK, BREAD],
        "c": [MILK, SOAP],
        "d": [MILK],
    }
    baskets |= {"e": [BREAD], "no food": [SOAP], None: [MILK, BREAD]}
    offers = [
        make_offer(customer, material)
        for customer in baskets
        for material in baskets[customer]
    ]
    lift = 2 * 5 / (4 * 3)
    expected = [("RS", MILK, 1, BREAD, 2, lift), ("RS", BREAD, 1, MILK, 2, lift)]
    assert_same_rows(companion_articles(spark, write_shop(tmp_path, offers)), expected)


def test_top_companion_is_found_at_end_of_large_basket(spark):
    head = tuple(f"{number:03}" for number in range(530))
    tail = ("w", "x", "y", "z")
    baskets = {("RS", head + tail): 2, ("RS", tail): 1, ("RS", ("529", "z")): 1}
    assert_best_companions(spark, baskets, short=0)


def test_very_large_baskets_are_not_exploded_into_all_pairs(spark):
    materials = tuple(f"{number:05}" for number in range(60_000))
    baskets = {
        ("RS", materials): 1,
        ("RS", materials[10:]): 1,
        ("RS", ("00020", "59999")): 1,
    }
    actual = find_top_companions(make_baskets_df(spark, baskets), 2)
    actual = collect_rows(
        actual.select("material_number", "place", "companion", "n_together")
    )
    assert len(actual) == 2 * 59_990
    assert {
        ("00020", 1, "59999", 3),
        ("00020", 2, "00010", 2),
        ("00010", 2, "00012", 2),
    } < {*actual}


def test_frequent_itemsets_match_brute_force_counts(spark, both_plans):
    baskets = {
        key: weight
        for key, weight in make_overlapping_baskets().items()
        if len(key[1]) < 15
    }
    counts, totals = Counter(), Counter()
    for (opco, materials), weight in baskets.items():
        totals[opco] += weight
        for size in range(1, 5):
            counts.update(
                {(opco, subset): weight for subset in combinations(materials, size)}
            )
    expected = [
        (opco, list(subset), count, count / totals[opco])
        for (opco, subset), count in counts.items()
        if count >= 6 and count * 20 >= totals[opco]
    ]
    assert any(len(row[1]) == 4 for row in expected)
    assert_same_rows(
        frequent_sets(make_baskets_df(spark, baskets), Fraction(1, 20), 6, 4), expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_set_cover_matches_greedy_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    baskets = {}
    for opco, day, customer, material in by_hand.food_offers(data_dir):
        baskets.setdefault(opco, {}).setdefault((day, customer), set()).add(material)
    expected = []
    for opco, opco_baskets in baskets.items():
        uncovered = list(opco_baskets.values())
        for step in range(1, 11):
            counts = Counter(material for basket in uncovered for material in basket)
            if counts:
                best = min(counts, key=lambda material: (-counts[material], material))
                uncovered = [basket for basket in uncovered if best not in basket]
                expected.append(
                    (
                        opco,
                        step,
                        best,
                        counts[best],
                        1 - len(uncovered) / len(opco_baskets),
                    )
                )
    assert_same_rows(fallback_ingredient_cover(spark, data_dir), expected)
