"""Pack integer and boolean lookup tables so that several times as many keys can be broadcast.

Per-row overhead dominates the size of a narrow broadcast table. Packing hashes keys into buckets
and serializes each bucket as one row with a string such as ``;101=7,1;205=12,0``. Keys are stored
in full, so lookups are exact.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    replace,
    size,
    substring_index,
    transform,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegralType, StringType, StructField

from offerchef.operators.joins import fits_broadcast, lookup_join
from offerchef.session import get_max_broadcast_bytes
from offerchef.sources.scratch import stage

_KEYS_PER_BUCKET = 32


@dataclass(frozen=True)
class PackedTable:
    """Broadcastable ``buckets`` whose strings encode the first ``on`` column and the ``values``."""

    buckets: DataFrame
    n_buckets: int
    on: Sequence[str]
    values: Sequence[StructField]

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the table without a shuffle. Supports inner, left, semi and anti joins."""
        key, *other_keys = self.on
        aliases = {column: f"_packed_{column}" for column in other_keys}
        conditions = [
            _bucket(key, self.n_buckets) == col("_bucket"),
            *[col(column) == col(alias) for column, alias in aliases.items()],
            col("_entries").contains(col("_label")),
        ]
        buckets_df = broadcast(self.buckets.withColumnsRenamed(aliases))
        joined_df = df.withColumn("_label", _label(key)).join(
            buckets_df, conditions, how
        )
        if how in ("left_semi", "left_anti"):
            return joined_df.drop("_label")
        after_label = call_function("substring_index", "_entries", "_label", lit(-1))
        value_cols = [
            substring_index(substring_index("_entry", ",", position), ",", -1)
            .try_cast(field.dataType)
            .alias(field.name)
            for position, field in enumerate(self.values, 1)
        ]
        # Without the explode, every downstream filter on a value would scan the bucket again.
        entry = explode(array(substring_index(after_label, ";", 1)))
        return joined_df.withColumn("_entry", entry).select(*df.columns, *value_cols)


def is_packable(table: DataFrame, on: Sequence[str]) -> bool:
    """Check whether the first join key is a string and all values are integers or booleans."""
    return table.schema[on[0]].dataType == StringType() and all(
        isinstance(field.dataType, (IntegralType, BooleanType))
        for field in _get_value_fields(table, on)
    )


def pack_table(table: DataFrame, on: Sequence[str]) -> PackedTable | None:
    """Pack the table; return None if it is empty, not packable, too large or has duplicate keys."""
    max_bytes = get_max_broadcast_bytes(table.sparkSession)
    if max_bytes <= 0 or not is_packable(table, on):
        return None
    (key, *other_keys), value_fields = on, _get_value_fields(table, on)
    encoded_values = [
        coalesce(col(field.name).cast("long").cast("string"), lit(""))
        for field in value_fields
    ]
    entry = concat(_label(key), concat_ws(",", *encoded_values))
    n_keys, n_bytes = table.agg(count(entry), F.sum(octet_length(entry))).first()
    if not n_keys or n_bytes > max_bytes:
        return None
    n_buckets = math.ceil(n_keys / _KEYS_PER_BUCKET)
    entries = collect_list("_entry")
    labels = transform(entries, lambda text: substring_index(text, "=", 1))
    buckets_df = (
        table.select(
            _bucket(key, n_buckets).alias("_bucket"), *other_keys, entry.alias("_entry")
        )
        .repartition("_bucket")
        .groupBy("_bucket", *other_keys)
        .agg(
            concat_ws("", entries).alias("_entries"),
            (size(array_distinct(labels)) < size(entries)).alias("_repeats"),
        )
    )
    buckets_df = stage(buckets_df, "packed")
    if not buckets_df.where("_repeats").isEmpty() or not fits_broadcast(
        buckets_df.drop("_repeats")
    ):
        return None
    return PackedTable(buckets_df.drop("_repeats"), n_buckets, on, value_fields)


def packed_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], small: bool = False
) -> DataFrame:
    """Perform an inner ``lookup_join``, packing the table if that avoids shuffling ``df``.

    Pass ``small`` if data at least as large is known to fit the broadcast limit.
    """
    small = small or fits_broadcast(table)
    if not small and (packed_table := pack_table(table, on)):
        return packed_table.join(df)
    return lookup_join(df, table, on=on, small=small)


def _get_value_fields(table: DataFrame, on: Sequence[str]) -> list[StructField]:
    return [field for field in table.schema if field.name not in on]


def _bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets))


def _label(key: str) -> Column:
    """Build a key's entry prefix, escaping delimiters so that it cannot match another entry."""
    text = col(key)
    for character, escaped in (("%", "%25"), (";", "%3B"), ("=", "%3D")):
        text = replace(text, lit(character), lit(escaped))
    return concat(lit(";"), text, lit("="))
