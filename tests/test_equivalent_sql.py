"""Test that each query with an equivalent SQL statement returns the same result as that SQL."""

import pytest

from offerchef.equivalent_sql import load_equivalent_sql, has_equivalent_sql
from offerchef.registry import named_queries
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_table,
    run_sql,
    running_queries,
    session_settings,
)

QUERIES_WITH_SQL = [
    query for query in named_queries().values() if has_equivalent_sql(query)
]

pytestmark = pytest.mark.parametrize("query", QUERIES_WITH_SQL)


def check(actual, query, data_dir):
    expected = run_sql(data_dir, load_equivalent_sql(query))
    assert expected.num_rows > 0
    assert_same_table(actual, expected)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, request, spark, sample_dir):
        with running_queries(request, spark, sample_dir) as get_result:
            yield get_result

    def test_result_matches_sql(self, outcome, query, sample_dir):
        check(outcome(query).table, query, sample_dir)

    def test_plan_has_no_cross_join_or_row_at_a_time_udf(self, outcome, query):
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
            assert operator not in outcome(query).plan


class TestOnAwkwardRowsWithThePlansForHugeTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, request, spark, awkward_dir):
        with session_settings(spark, LARGE_DATA_CONF):
            with running_queries(request, spark, awkward_dir) as get_result:
                yield get_result

    def test_result_matches_sql(self, outcome, query, awkward_dir):
        check(outcome(query).table, query, awkward_dir)
