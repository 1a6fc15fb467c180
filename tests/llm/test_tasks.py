import numpy as np
from pyspark.sql.functions import floor, sqrt

from offerchef.llm.frames import bounded_sample
from offerchef.llm.tasks import map_groups, sum_over_tasks
from tests.helpers import assert_same_rows, collect_rows, session_settings


def test_groups_are_not_split_across_batches(spark):
    def count_by_key(batch):
        return dict(zip(["key", "n"], np.unique(batch["key"], return_counts=True)))

    keys_df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = map_groups(keys_df, "key", count_by_key, "key long, n long")
        assert_same_rows(counts_df, [(key, 2 * key + 1) for key in range(20)])


def test_sums_arrays_across_tasks(spark):
    def compute_histogram(batches):
        counts = (
            np.bincount(batch["id"].to_numpy() % 70, minlength=100) for batch in batches
        )
        return sum(counts, np.zeros(100, np.int64))

    total = sum_over_tasks(
        spark.range(700, numPartitions=5), compute_histogram, 100, np.int64
    )
    assert total.tolist() == [10] * 70 + [0] * 30


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(9000, None, 1, n), ["id"], 100, 0) for n in (1, 7)
    )
    assert (
        collect_rows(single_partition_df) == collect_rows(multi_partition_df)
        and single_partition_df.count() == 100
    )
    assert bounded_sample(spark.range(30), ["id"], 100, 0).count() == 30
