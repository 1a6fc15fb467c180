"""Tests for the ML queries: exact outputs against brute force, model quality on held-out rows."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from offerchef.learning.departments import predict_missing_department
from offerchef.learning.segments import customer_taste_segments
from offerchef.learning.suggestions import suggest_extra_ingredients
from tests import by_hand
from tests.helpers import assert_same_rows, collect_rows, write_tables
from tests.shop import BREAD, MILK, MONDAY, TUESDAY, make_offer, write_shop


@pytest.mark.parametrize("tables, accuracy", [("sample_dir", 0.85), ("awkward_dir", 0)])
def test_department_predictions_meet_accuracy_threshold(
    spark, request, tables, accuracy
):
    data_dir = request.getfixturevalue(tables)
    departments = by_hand.master(data_dir, "article_hierarchy")
    expected = []
    for (opco, key), names in by_hand.master(data_dir, "articles").items():
        known_departments = set(departments[opco, key]) - {None}
        label = known_departments.pop() if len(known_departments) == 1 else None
        split = (
            "unlabelled" if label is None else "test" if key[-1] in "37" else "train"
        )
        if any(names):
            expected.append((opco, key, min(filter(None, names)), label, split))
    result = predict_missing_department(spark, data_dir)
    assert_same_rows(result.drop("predicted_department"), expected)

    for _, rows in result.toPandas().groupby("opco"):
        train = rows[rows.split == "train"]
        test = rows[rows.split == "test"]
        assert set(rows.predicted_department) <= set(train.known_department)
        assert (
            test.predicted_department == test.known_department
        ).sum() >= accuracy * len(test)


def test_department_predictions_ignore_case_and_held_out_labels(spark, tmp_path):
    names = {
        "1": "ΧΥΜΟΣ",
        "2": "SIR",
        "4": "SIR",
        "3": "Χυμος",
        "7": "χυμος",
        "13": "ΧΥΜΟΣ",
    }
    labels = {
        "1": "juice",
        "2": "cheese",
        "4": "cheese",
        "3": "leak",
        "7": "leak",
        "13": "leak",
    }
    data_dir = write_tables(
        tmp_path,
        articles=[(*row, "GR") for row in names.items()]
        + [("5", "42", "GR"), ("9", "SIR", "RS")],
        article_hierarchy=[(*row, "GR") for row in labels.items()],
    )
    result = predict_missing_department(spark, data_dir)
    predicted = dict(collect_rows(result.select("article_key", "predicted_department")))
    assert {predicted[key] for key in ("1", "3", "7", "13")} == {"juice"}
    assert (predicted["5"], predicted["9"]) == ("cheese", None)


@pytest.mark.parametrize(
    "tables, error_left", [("sample_dir", 0.7), ("awkward_dir", 1)]
)
def test_segments_meet_squared_error_threshold(spark, request, tables, error_left):
    data_dir = request.getfixturevalue(tables)
    departments = by_hand.master(data_dir, "article_hierarchy")
    counts = defaultdict(Counter)
    for opco, _, customer, material in by_hand.offers(data_dir):
        for department in departments[opco, material]:
            if customer is not None and department is not None:
                counts[opco, customer][department] += 1
    features = sorted(
        {department for counter in counts.values() for department in counter}
    )
    result = customer_taste_segments(spark, data_dir).toPandas()
    assert sorted(zip(result.opco, result.customer_hash)) == sorted(counts)

    for opco, rows in result.groupby("opco"):
        department_counts = [counts[opco, customer] for customer in rows.customer_hash]
        matrix = np.array(
            [
                [counter[feature] for feature in features]
                for counter in department_counts
            ]
        )
        vectors, segments = (
            matrix / matrix.sum(axis=1, keepdims=True),
            rows.segment.to_numpy(),
        )
        centroids = {
            segment: vectors[segments == segment].mean(axis=0)
            for segment in set(segments)
        }
        sq_distances = (
            (vectors - [centroids[segment] for segment in segments]) ** 2
        ).sum(axis=1)
        assert list(rows.n_matches) == list(matrix.sum(axis=1))
        assert set(segments) <= set(range(8))
        assert len({*zip(map(tuple, vectors), segments)}) == len({*map(tuple, vectors)})
        assert list(rows.sq_distance) == pytest.approx(list(sq_distances), abs=1e-12)
        assert (
            sq_distances.sum()
            <= error_left * ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize("n_shared_offers, n_unoffered", [(3, 0), (0, 600)])
def test_eight_distinct_profiles_produce_eight_segments(
    spark, tmp_path, n_shared_offers, n_unoffered
):
    """Clusters are recovered despite a dominant shared department or many large unoffered ones."""
    hierarchy = [(str(profile), f"own {profile}", "RS") for profile in range(1, 9)] + [
        ("9", "all", "RS")
    ]
    hierarchy += [
        (str(100 + n), f"unoffered {n // 2}", "RS") for n in range(n_unoffered)
    ]
    offers = [
        make_offer(str(customer), material)
        for customer in range(800)
        for material in ["9"] * n_shared_offers + [str(1 + customer % 8)] * 2
    ]
    data_dir = write_tables(
        tmp_path, personal_offers=offers, article_hierarchy=hierarchy
    )
    result = customer_taste_segments(spark, data_dir).toPandas()
    assert list(result.segment.value_counts()) == [100] * 8
    assert result.sq_distance.sum() == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("tables, gain", [("sample_dir", 3), ("awkward_dir", 0)])
def test_suggestions_meet_minimum_lift_over_popularity_baseline(
    spark, request, tables, gain
):
    data_dir = request.getfixturevalue(tables)
    train_baskets = defaultdict(lambda: defaultdict(set))
    for opco, day, customer, material in by_hand.food_offers(data_dir):
        if day < TUESDAY:
            train_baskets[opco][customer].add(material)
    holdout_offers = {
        (opco, *rest) for opco, day, *rest in by_hand.offers(data_dir) if day >= TUESDAY
    }
    suggestions, hits = defaultdict(list), Counter()
    for row in sorted(collect_rows(suggest_extra_ingredients(spark, data_dir))):
        opco, customer, rank, material, is_hit = row
        suggestions[opco, customer].append(material)
        hits[opco] += is_hit
        assert rank == len(suggestions[opco, customer])
        assert is_hit == ((opco, customer, material) in holdout_offers)

    for opco, baskets in train_baskets.items():
        reach = Counter(material for basket in baskets.values() for material in basket)
        popular, baseline_hits = (
            sorted(reach, key=lambda material: (-reach[material], material)),
            0,
        )
        for customer, basket in baskets.items():
            baseline = list(
                islice((material for material in popular if material not in basket), 2)
            )
            actual = suggestions.pop((opco, customer), [])
            assert len(set(actual)) == len(actual) == len(baseline)
            assert all(
                material in reach and material not in basket for material in actual
            )
            baseline_hits += sum(
                (opco, customer, material) in holdout_offers for material in baseline
            )
        assert hits[opco] >= gain * baseline_hits
    assert not suggestions


def test_returns_fewer_suggestions_only_when_candidates_are_exhausted(
    spark, tmp_path, both_plans
):
    offers = [
        make_offer("all", MILK, MONDAY),
        make_offer("all", BREAD, MONDAY),
        make_offer("a", MILK, MONDAY),
    ]
    result = suggest_extra_ingredients(
        spark, write_shop(tmp_path, [*offers, make_offer("a", BREAD)])
    )
    assert collect_rows(result) == [("RS", "a", 1, BREAD, True)]
