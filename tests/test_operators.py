import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    when,
)

from offerchef.operators.components import connected_components
from offerchef.operators.joins import (
    fits_broadcast,
    lookup_join,
    many_to_many_join,
    salted_join,
    subtract_distinct,
)
from offerchef.operators.ordering import (
    range_partition_rows,
    with_row_number,
    with_preceding_sum,
)
from offerchef.operators.skew import hot_keys
from offerchef.session import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from tests.helpers import assert_same_rows, collect_rows, session_settings


def make_skewed_df(spark, n_rows):
    """Build a DataFrame in which a third of the rows are duplicates with key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(n_rows, numPartitions=24).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_plain_join(spark, both_plans, how, null_safe):
    df = spark.createDataFrame(
        [(key,) for key in [1, None, 5] * 20 + [2, 3]], "key int"
    )
    lookup_df = spark.createDataFrame(
        [(1, 1), (1, 2), (None, 3), (2, 4), (9, 5)], "key int, value int"
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    expected = collect_rows(df.join(lookup_df, join_condition, how).drop(lookup_df.key))
    assert_same_rows(
        lookup_join(df, lookup_df, on=["key"], how=how, null_safe=null_safe), expected
    )


def test_salting_distributes_duplicate_rows_across_partitions(spark, as_if_huge):
    lookup_df = spark.range(30_000).groupBy(col("id").alias("key")).count()
    with session_settings(
        spark, {HOT_KEY_ROWS_CONF: "500", "spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_join(make_skewed_df(spark, 30_000), lookup_df, on=["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000


def test_only_hot_keys_are_reported(spark):
    df = make_skewed_df(spark, 3_000_000).withColumn(
        "id", monotonically_increasing_id()
    )
    by_key, by_id = hot_keys(df, ["key"], ["id"])
    assert by_key.slots["n_rows"].to_pylist() == [pytest.approx(1_000_000, rel=0.2)]
    assert not by_id


def test_detects_all_hot_keys_at_high_cardinality(spark, as_if_huge):
    df = spark.range(150_000).select((col("id") % 30_000).alias("key"))
    [detected_keys] = hot_keys(df, ["key"])
    assert (
        detected_keys.with_estimate(df, "n_rows").where("n_rows = 5").count() == 150_000
    )


def test_many_to_many_join_distributes_hot_key_pairs_across_partitions(
    spark, as_if_huge
):
    left_df = spark.range(450).select(
        greatest(col("id") - 299, lit(0)).alias("key"), "id"
    )
    right_df = left_df.where("id % 2 = 0").toDF("key", "other")
    with session_settings(spark, {HOT_KEY_ROWS_CONF: "100"}):
        pairs_df = many_to_many_join(left_df, right_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        assert_same_rows(
            pairs_df.drop("task"), collect_rows(left_df.join(right_df, "key"))
        )
        assert (
            pairs_df.groupBy("task").count().agg(F.max("count")).first()[0]
            < 300 * 150 / 3
        )


def test_broadcast_depends_on_decoded_size_not_file_size(spark, tmp_path):
    spark.range(2_000).select(lit("x" * 1_000).alias("name")).write.parquet(
        f"{tmp_path}/names"
    )
    names_df = spark.read.parquet(f"{tmp_path}/names")
    assert fits_broadcast(names_df)
    with session_settings(spark, {BROADCAST_BYTES_CONF: "1000000"}):
        assert not fits_broadcast(names_df)


def test_subtract_distinct_is_null_safe(spark):
    df = spark.createDataFrame(
        [(1, None), (2, None), (2, None), (3, "")], "a int, b string"
    )
    existing_df = spark.createDataFrame(
        [(1, None, 0), (3, None, 0)], "a int, b string, other int"
    )
    assert_same_rows(subtract_distinct(df, existing_df), [(2, None), (3, "")])


def test_running_totals_and_row_numbers_span_range_partitions(spark, as_if_huge):
    keys = [None, "", *(f"same-prefix-{number:04}" for number in range(500))]
    weights = [len(key or "") + index % 5 for index, key in enumerate(keys)]
    rows = [(group, *pair) for group in "ab" for pair in zip(keys, weights)]
    df = spark.createDataFrame(rows[::-1], "group string, key string, weight long")
    assert (
        range_partition_rows(df, ["group", "key"]).select("slice").distinct().count()
        > 4
    )

    preceding_sums = [0, *accumulate(weights[:-1])] * 2
    totals_df = with_preceding_sum(df, ["group"], "key", col("weight"), "before")
    assert_same_rows(
        totals_df, [(*row, total) for row, total in zip(rows, preceding_sums)]
    )
    numbered_rows = [(*row, index % len(keys) + 1) for index, row in enumerate(rows)]
    assert_same_rows(with_row_number(df, ["group"], "key", "position"), numbered_rows)


def test_finds_connected_components_in_chain_star_and_pair_graphs(spark):
    nodes = random.Random(1).sample(range(-(10**12), 10**12), 702)
    chain = nodes[:600]
    star = nodes[600:700]
    pair = nodes[700:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = (
        labels_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, [chain, star, pair])
    )
    assert all(label in members for label, members in components)
