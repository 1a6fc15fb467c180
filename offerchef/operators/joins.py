"""Join strategies for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case for an aggregated side. These joins therefore detect hot keys themselves.
"""

import math
import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from offerchef.operators.skew import HotKeys, hot_keys
from offerchef.session import (
    get_max_broadcast_bytes,
    hot_key_rows,
    get_shuffle_partitions,
)
from offerchef.sources.scratch import stage

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8
_BITMAP_WORDS = 2**20
_SAMPLES_PER_SLICE = 30
# Frequent-key detection samples one row per this many bytes of the broadcast limit.
_BYTES_PER_SAMPLE = 16
# Initial size estimate for one key's table rows; the actual size is measured afterwards.
_BYTES_PER_COMMON_KEY = 192

BLOCK_COLUMN = "_block"
# A block's table rows are held in memory, and a block has at most one join key per input row.
_BLOCK_ROWS = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def subtract_distinct(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``seen_df``, treating nulls as equal.

    Unlike an anti join, the aggregation deduplicates both sides before its single shuffle.
    """
    combined_df = union_all([df, seen_df.select(*df.columns, lit(True).alias("_seen"))])
    counts_df = combined_df.groupBy(df.columns).agg(count("_seen").alias("_seen"))
    return counts_df.where(col("_seen") == 0).drop("_seen")


def fits_broadcast(*tables: DataFrame) -> bool:
    """Check whether the combined size of the tables is within the broadcast limit.

    Measures the decoded size because file size is no upper bound: master data compresses 50-fold.
    """
    max_bytes = get_max_broadcast_bytes(tables[0].sparkSession)
    if max_bytes < 0:
        return False
    sizes_df = union_all(
        table.select(_estimate_row_bytes(table).alias("bytes")) for table in tables
    )
    return (sizes_df.agg(F.sum("bytes")).first()[0] or 0) <= max_bytes


def _estimate_row_bytes(table: DataFrame) -> Column:
    variable_bytes = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in table.schema
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
    ]
    fixed_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns)).cast(
        "long"
    )
    return reduce(operator.add, variable_bytes, fixed_bytes)


def salted_join(
    df: DataFrame,
    *tables: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to each table in turn, salting hot keys to spread their rows across tasks.

    The salt is derived from the input partition ID. Unlike a row hash, this also spreads exact
    duplicates, and unlike a random number, it is deterministic across task retries.
    Only the table rows of hot keys are replicated, and ``df`` is shuffled once for all tables.
    Pass ``hot`` if the hot keys of ``df`` are already known.
    """
    join_fn = join_null_safe if null_safe else DataFrame.join
    if hot is None:
        [hot] = hot_keys(df, on)
    if hot:
        spark = df.sparkSession
        required_salts = coalesce(ceil(col("_salt") / hot_key_rows(spark)), lit(1))
        n_salts = least(required_salts, lit(4 * get_shuffle_partitions(spark)))
        all_salts = explode(sequence(lit(0), n_salts - 1))
        df = hot.with_estimate(df, "_salt").withColumn(
            "_salt", spark_partition_id() % n_salts
        )
        tables = [
            hot.with_estimate(t, "_salt").withColumn("_salt", all_salts) for t in tables
        ]
        on = [*on, "_salt"]
    for table in tables:
        df = join_fn(df, table, list(on), how)
    return df.drop("_salt")


def block_join(
    df: DataFrame,
    *tables: DataFrame,
    on: Sequence[str],
    owner: Sequence[str],
    how: str = "inner",
    hot: Sequence[HotKeys | None] | None = None,
    asking: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join ``df`` to the inner join of large tables, co-locating rows with the same ``owner`` key.

    Shuffling by ``on`` would scatter an owner's rows, so each would carry the long owner key
    uncompressed through two shuffles. Instead, rows are shuffled once, by their owner's
    ``BLOCK_COLUMN``. Only their join keys are shuffled to the tables, and each table row is
    replicated once per block that references it. Grouping the result by ``BLOCK_COLUMN`` plus
    other columns needs no further shuffle.

    Hot join keys are replicated to all blocks. Hot owners are spread across blocks, in which case
    the result has no ``BLOCK_COLUMN``. Pass ``hot`` if the hot owners and hot join keys are known;
    None for the owners disables spreading. ``df`` is read more than once and must be deterministic.
    ``asking`` may filter out keys known to be missing from the tables, to avoid looking them up.
    """
    hot_owners, hot_join_keys = hot or hot_keys(df, owner, on)
    n_blocks = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(df.count() / _BLOCK_ROWS)
    )
    df = hot_join_keys.with_estimate(df, "_n_key")
    is_hot = col("_n_key").isNotNull()
    block_hash = xxhash64(*owner)
    if hot_owners:
        df = hot_owners.with_estimate(df, "_n_owner")
        block_hash = when(col("_n_owner").isNull(), block_hash).otherwise(
            xxhash64(*owner, *on)
        )
    df = df.withColumn(BLOCK_COLUMN, pmod(block_hash, lit(n_blocks)).cast("int"))
    block_keys_df = (
        asking(df.where(~is_hot))
        .select(*on, BLOCK_COLUMN)
        .repartition(n_blocks, *on)
        .distinct()
    )
    if hot_owners and hot_join_keys:
        salt = when(
            is_hot & col("_n_owner").isNotNull(), spark_partition_id()
        ).otherwise(0)
        df = df.withColumn(BLOCK_COLUMN, (col(BLOCK_COLUMN) + salt) % n_blocks)

    first_table, *other_tables = tables
    lookup_df = hot_join_keys.with_estimate(
        first_table.join(block_keys_df, list(on), "left"), "_n_key"
    )
    lookup_df = lookup_df.where(is_hot | col(BLOCK_COLUMN).isNotNull())
    for table in other_tables:
        lookup_df = lookup_df.join(table, list(on))
    # Emulate semi and anti joins with a flag, as Spark would push them below the block shuffle.
    if how in ("left_semi", "left_anti"):
        lookup_df = (
            lookup_df.select(*on, BLOCK_COLUMN, "_n_key")
            .distinct()
            .withColumn("_found", lit(True))
        )
    target_blocks = when(is_hot, sequence(lit(0), lit(n_blocks - 1))).otherwise(
        array(BLOCK_COLUMN)
    )
    lookup_df = lookup_df.withColumn(BLOCK_COLUMN, explode(target_blocks)).drop(
        "_n_key"
    )

    joined_df = (
        df.drop("_n_key", "_n_owner")
        .repartitionById(n_blocks, col(BLOCK_COLUMN))
        .join(
            lookup_df.repartitionById(n_blocks, col(BLOCK_COLUMN)).hint("shuffle_hash"),
            [*on, BLOCK_COLUMN],
            {"left_semi": "inner", "left_anti": "left"}.get(how, how),
        )
    )
    if how == "left_anti":
        joined_df = joined_df.where(col("_found").isNull())
    return (
        joined_df.drop("_found", BLOCK_COLUMN)
        if hot_owners
        else joined_df.drop("_found")
    )


def block_lookup(
    df: DataFrame,
    *tables: DataFrame,
    on: Sequence[str],
    owner: Sequence[str],
    how: str = "inner",
    hot: Sequence[HotKeys | None] | None = None,
) -> DataFrame:
    """Perform a ``block_join``, broadcasting the table rows of the most frequent keys.

    Nearly every block references those keys and would otherwise get its own copy of their rows.
    """
    join_keys = list(on)
    table = reduce(lambda acc, other: acc.join(other, join_keys), tables)
    common_hashes_df = _sample_common_keys(df, table, on)
    if common_hashes_df is None:
        return block_join(df, *tables, on=on, owner=owner, how=how, hot=hot)
    if how in ("left_semi", "left_anti"):
        table = table.select(join_keys).distinct()
    if how != "left":
        table = table.withColumn("_matched", lit(True))

    def exclude_common_keys(input_df: DataFrame) -> DataFrame:
        return _join_on_key_hash(input_df, common_hashes_df, on, "left_anti")

    aliases = {
        column: f"_common_{column}" for column in table.columns if column not in on
    }
    broadcast_df = _join_on_key_hash(
        table, common_hashes_df, on, "left_semi"
    ).withColumnsRenamed(aliases)
    # Common and rare keys are disjoint, so each key matches in at most one of the two joins.
    joined_df = (
        block_join(
            df,
            exclude_common_keys(table),
            on=on,
            owner=owner,
            how="left",
            hot=hot,
            asking=exclude_common_keys,
        )
        .join(broadcast(broadcast_df), join_keys, "left")
        .withColumns(
            {column: coalesce(column, alias) for column, alias in aliases.items()}
        )
        .drop(*aliases.values())
    )
    if how == "left":
        return joined_df
    is_matched = col("_matched").isNotNull()
    return joined_df.where(~is_matched if how == "left_anti" else is_matched).drop(
        "_matched"
    )


def _sample_common_keys(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame | None:
    """Return hashes of the most frequent sampled keys whose table rows fit a broadcast, or None.

    The broadcast limit bounds both the sample and the hashes; neither affects the join result.
    """
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    if max_bytes < _BYTES_PER_COMMON_KEY:
        return None
    ranked_hashes = (
        df.select(xxhash64(*on).alias("_key_hash"))
        .sample(min(1.0, max_bytes / _BYTES_PER_SAMPLE / max(df.count(), 1)), seed=1)
        .groupBy("_key_hash")
        .count()
        .where(col("count") > 1)
        .orderBy(desc("count"), "_key_hash")
        .limit(max_bytes // _BYTES_PER_COMMON_KEY)
        .select("_key_hash")
        .toArrow()
    )
    while ranked_hashes.num_rows:
        hashes_df = df.sparkSession.createDataFrame(ranked_hashes)
        if fits_broadcast(
            hashes_df, _join_on_key_hash(table, hashes_df, on, "left_semi")
        ):
            return hashes_df
        ranked_hashes = ranked_hashes.slice(0, ranked_hashes.num_rows // 4)
    return None


def _join_on_key_hash(
    df: DataFrame, hashes_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return df.join(broadcast(hashes_df), xxhash64(*on) == col("_key_hash"), how)


def with_block_key(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the grouping key, plus ``BLOCK_COLUMN`` if ``df`` has it, which avoids a shuffle."""
    return [*key, BLOCK_COLUMN] if BLOCK_COLUMN in df.columns else list(key)


def broadcast_join_hot_keys(
    df: DataFrame,
    *tables: DataFrame,
    on: Sequence[str],
    store: Callable[[DataFrame, str], DataFrame] = stage,
) -> tuple[DataFrame, DataFrame]:
    """Return the broadcast inner join for the most frequent keys, and the remaining rows.

    Keys are ranked from a sample, and as many as fit are broadcast with all their table rows. The
    caller joins the remaining rows separately, so sampling does not affect the final result.
    """
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    join_keys = list(on)

    def join_tables(left: DataFrame) -> DataFrame:
        return reduce(lambda acc, table: acc.join(table, join_keys), tables, left)

    if max_bytes <= 0:
        return join_tables(df.limit(0)), df
    fraction = min(1.0, max_bytes / _BYTES_PER_SAMPLE / max(df.count(), 1))
    # The hash splits the many equally rare keys into buckets, some of which may still fit.
    rank_col = (8 * floor(2 * log2(count("*"))) + pmod(xxhash64(*on), 8)).alias("_rank")
    ranked_df = store(
        join_tables(
            df.select(join_keys).sample(fraction, 1).groupBy(join_keys).agg(rank_col)
        ),
        "popular",
    )
    rank_sizes = (
        ranked_df.groupBy("_rank")
        .agg(F.sum(_estimate_row_bytes(ranked_df.drop("_rank"))))
        .collect()
    )
    top_ranks = [
        rank
        for rank, _ in rank_sizes
        if sum(n for other, n in rank_sizes if other >= rank) <= max_bytes
    ]
    broadcast_df = ranked_df.where(col("_rank").isin(top_ranks)).drop("_rank")
    remaining_df = df.join(
        broadcast(broadcast_df.select(join_keys)), join_keys, "left_anti"
    )
    return df.join(broadcast(broadcast_df), join_keys), remaining_df


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two sides that both repeat keys, so each key yields a Cartesian product.

    Both sides of a hot key are split into slices, and each pair of slices is joined as a separate
    tile. Hot keys are detected from a sample, which affects the plan but not the result.
    """
    rows_per_slice = math.isqrt(10 * hot_key_rows(left.sparkSession))
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    keys_df = union_all(
        [left.select(*on, lit(True).alias("_is_left")), right.select(*on)]
    )
    n_left = count("_is_left")

    def estimate_slices(n_sampled: Column) -> Column:
        return greatest(ceil(n_sampled / fraction / rows_per_slice), lit(1))

    hot_keys_df = (
        keys_df.sample(fraction, seed=1)
        .groupBy(*on)
        .agg(
            estimate_slices(n_left).alias("_left"),
            estimate_slices(count("*") - n_left).alias("_right"),
        )
        .where(col("_left") * col("_right") > 1)
    )
    hot_keys_df = stage(hot_keys_df, "crowded-keys")
    if hot_keys_df.isEmpty():
        return left.join(right, list(on))
    can_broadcast = fits_broadcast(hot_keys_df)

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup_join(df, hot_keys_df, on=on, how="left", small=can_broadcast)
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
        )

    tile_cols = ["_left", "_right"]
    return (
        assign_tiles(left, *tile_cols)
        .join(assign_tiles(right, *reversed(tile_cols)), [*on, *tile_cols])
        .drop(*tile_cols)
    )


def lookup_join(
    df: DataFrame,
    *tables: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    small: bool | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to lookup tables, using a broadcast join if they fit and a salted join if not.

    Pass ``small`` to reuse a ``fits_broadcast`` result for data that is at least as large.
    """
    if not (fits_broadcast(*tables) if small is None else small):
        return salted_join(df, *tables, on=on, how=how, null_safe=null_safe, hot=hot)
    join_fn = join_null_safe if null_safe else DataFrame.join
    for table in tables:
        df = join_fn(df, broadcast(table), list(on), how)
    return df


def bloom_prefilter(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    store: Callable[[DataFrame, str], DataFrame] = stage,
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``table``, without shuffling ``df``.

    Uses a size-bounded Bloom filter, so no match is lost, but false positives need an exact join.
    """
    max_words = get_max_broadcast_bytes(df.sparkSession) // (
        _BYTES_PER_ROW + 2 * _BYTES_PER_FIELD
    )
    if max_words < 1:
        return df
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 12), lit(min(max_words, _BITMAP_WORDS)))
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (key_hash, shiftright(key_hash, 6))
    )
    bit_mask = first_bit.bitwiseOR(second_bit)
    bitmap_df = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(broadcast(store(bitmap_df, "bitmap")), might_contain, "left_semi")


def filter_to_batch_keys(
    df: DataFrame, batch_df: DataFrame, key: list[str], batch_rows: int
) -> DataFrame:
    """Filter a large table to the keys in ``batch_df``, which has ``batch_rows`` rows.

    Keys are compared by hash, so collisions may let other keys through. The hashes of a small
    batch are broadcast, which avoids shuffling the table.
    """
    key_hash = xxhash64(*key).alias("_key_hash")
    can_broadcast = batch_rows * (
        _BYTES_PER_ROW + _BYTES_PER_FIELD
    ) <= get_max_broadcast_bytes(df.sparkSession)
    hashed_df = df.select("*", key_hash)
    batch_hashes_df = batch_df.select(key_hash).distinct()
    return lookup_join(
        hashed_df,
        batch_hashes_df,
        on=["_key_hash"],
        how="left_semi",
        small=can_broadcast,
    ).drop("_key_hash")
