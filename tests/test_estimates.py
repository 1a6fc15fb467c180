from collections import defaultdict
from datetime import timedelta

import pytest

from offerchef.reports.estimates import (
    approx_department_reach,
    approx_prompt_size_quantiles,
)
from tests import by_hand
from tests.helpers import assert_same_rows, collect_rows
from tests.shop import MILK, MONDAY, TUESDAY, make_offer, write_shop


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent_of_the_exact_count(spark, data_dir):
    departments = by_hand.master(data_dir, "article_hierarchy")
    customers = defaultdict(list)
    for opco, day, customer, material in by_hand.offers(data_dir):
        for department in departments[opco, material]:
            if customer is not None and department is not None:
                for week in (day - timedelta(day.weekday()), None):
                    customers[opco, department, week].append(customer)
    result = collect_rows(approx_department_reach(spark, data_dir))
    assert len(result) == len(customers)
    for *key, n_rows, n_customers in result:
        exact = customers[tuple(key)]
        assert n_rows == len(exact)
        assert n_customers == pytest.approx(len(set(exact)), rel=0.05, abs=2)


def test_daily_sketches_are_refreshed_incrementally(spark, tmp_path):
    sketch_dir = str(tmp_path / "sketches")
    initial_dir = write_shop(
        tmp_path / "first",
        [make_offer("a", MILK, MONDAY), make_offer("withdrawn", MILK)],
    )
    approx_department_reach(spark, initial_dir, folder=sketch_dir)
    tuesday_dir = write_shop(
        tmp_path / "second", [make_offer("a", MILK), make_offer("b", MILK)]
    )
    reach = approx_department_reach(spark, tuesday_dir, TUESDAY, sketch_dir)
    assert_same_rows(reach, [("RS", "S01", MONDAY, 3, 2), ("RS", "S01", None, 3, 2)])


def test_prompt_length_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    lengths = defaultdict(list)
    for (opco, day, _), prompt in by_hand.prompts(data_dir).items():
        lengths[opco, day].append(len(prompt))
    result = collect_rows(approx_prompt_size_quantiles(spark, data_dir))
    assert len(result) == len(lengths)
    for opco, day, n_prompts, max_length, *quantiles in result:
        exact = lengths[opco, day]
        assert (n_prompts, max_length) == (len(exact), max(exact))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in exact
            assert (
                sum(length < value for length in exact)
                <= (probability + 0.002) * n_prompts
            )
            assert (
                sum(length <= value for length in exact)
                >= (probability - 0.002) * n_prompts
            )
