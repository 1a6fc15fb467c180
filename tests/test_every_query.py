"""Test invariants shared by all registered queries."""

import pytest

from offerchef.plans.inputs import load_run_inputs
from offerchef.registry import named_queries
from tests.helpers import collect_rows, running_queries, write_tables
from tests.shop import MILK, make_offer


@pytest.mark.parametrize("query", named_queries().values())
class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, request, spark, empty_dir):
        with running_queries(request, spark, empty_dir) as get_result:
            yield get_result

    def test_returns_no_rows(self, outcome, query):
        rows = collect_rows(outcome(query).table)
        if query is load_run_inputs:
            assert [row[3:] for row in rows] == [(0, 0, 0)] * 21
        else:
            assert rows == []


@pytest.mark.parametrize(
    "name",
    ["recipe_job_by_opco", "recipe_job_trial", "load_run_inputs", "offers_for_run"]
    + ["recipe_job_live_model", "publish_all_or_nothing", "import_batch_answers"],
)
def test_returns_no_rows_without_opco_settings(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, personal_offers=[make_offer("a", MILK)])
    result = named_queries()[name](spark, data_dir)
    assert "opco" in result.columns and result.isEmpty()
