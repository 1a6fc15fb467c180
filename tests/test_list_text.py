import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from offerchef.functions.list_text import printed_name
from tests.awkward import NAMES
from tests.helpers import collect_rows


def assert_matches_python_repr(spark, names):
    df = spark.createDataFrame([(name,) for name in names], "name string")
    actual = collect_rows(df.select(printed_name(col("name"))))
    assert actual == [(repr(name),) for name in names]


def test_matches_repr_for_edge_case_names(spark):
    assert_matches_python_repr(spark, NAMES)


def test_matches_repr_for_every_code_point(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    names = [
        "".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    assert_matches_python_repr(spark, names)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("a'\"\\\n\x7f\xa0 ž🫘", max_size=8), min_size=50, max_size=50))
def test_matches_repr_for_mixed_quotes_and_escapes(spark, names):
    assert_matches_python_repr(spark, names)
