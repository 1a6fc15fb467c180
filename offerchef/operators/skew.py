"""Detect hot keys: skewed key values with too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from offerchef.session import hot_key_rows

_SAMPLES_PER_HOT_KEY = 100

# Hot keys are tracked by hash slot. This caps their table at 16 MB regardless of their number,
# without omitting any; a key that collides with a hot key is just split unnecessarily.
_NUM_HASH_SLOTS = 2**20


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``key`` columns, stored as an estimated ``n_rows`` per hash ``slot``."""

    key: Sequence[str]
    slots: pa.Table

    def __bool__(self) -> bool:
        return self.slots.num_rows > 0

    def with_estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the estimated row count of each row's key as ``output_col``; null if not hot."""
        if not self:
            return df.withColumn(output_col, lit(None).cast("long"))
        slots_df = broadcast(
            df.sparkSession.createDataFrame(self.slots).toDF("_slot", output_col)
        )
        matches_slot = _slot(xxhash64(*self.key)) == col("_slot")
        return df.join(slots_df, matches_slot, "left").drop("_slot")


def hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Detect each key's hot values from one sample. They affect query plans but not results."""
    threshold = hot_key_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    hot_slots = (
        df.select(*dict.fromkeys(column for key in keys for column in key))
        .sample(fraction, seed=1)
        .select(
            posexplode(array([xxhash64(*key) for key in keys])).alias("key", "value")
        )
        .groupBy("value", "key")
        .agg(ceil(count("*") / fraction).alias("n_rows"))
        .where(col("n_rows") >= threshold)
        .groupBy("key", _slot("value").alias("slot"))
        .agg(F.max("n_rows").alias("n_rows"))
        .toArrow()
    )
    return [
        HotKeys(key, hot_slots.filter(pc.field("key") == index).drop_columns("key"))
        for index, key in enumerate(keys)
    ]


def _slot(key_hash: Column | str) -> Column:
    return pmod(key_hash, lit(_NUM_HASH_SLOTS))
