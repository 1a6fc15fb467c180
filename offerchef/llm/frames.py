"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from offerchef.operators.joins import union_all

# Composite key for joining results back to documents. Rows that match on both columns are
# duplicates. The text hash stops rows that share only an id from getting each other's results.
DOCUMENT_KEY = ["doc_id", "text_hash"]
DOCUMENT_KEY_SCHEMA = "doc_id long, text_hash int"

_BLOOM_FILTER_WORDS = 2**18


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select only the ``DOCUMENT_KEY`` columns and ``text``."""
    return documents.select(
        col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text"
    )


def select_non_null_id_documents(documents: DataFrame) -> DataFrame:
    """Apply ``select_keyed_text`` and drop rows with a null ``doc_id``."""
    return select_keyed_text(documents).where(col("doc_id").isNotNull())


def document_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join to a selective, materialised lookup table without shuffling most unmatched rows.

    A Bloom filter on the lookup table's join keys selects the rows that may match. Its size is
    capped, so with very many keys the false positive rate rises and this degrades to a plain join.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 18), lit(_BLOOM_FILTER_WORDS))
    one = lit(1).cast("long")
    bits = [
        call_function("shiftleft", one, shiftright(key_hash, shift) % 64)
        for shift in (0, 6, 12)
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])

    lookup_keys = lookup_df.select(
        [col(name).cast(df.schema[name].dataType) for name in on]
    )
    bloom = lookup_keys.groupBy(word_index.alias("_bloom_word")).agg(
        bit_or(mask).alias("_bloom_bits")
    )
    may_match = (word_index == bloom["_bloom_word"]) & (
        bloom["_bloom_bits"].bitwiseAND(mask) == mask
    )
    joined = df.join(broadcast(bloom), may_match, "left_semi").join(lookup_df, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return union_all([df.join(broadcast(bloom), may_match, "left_anti"), joined])


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join to the materialised ``rejected`` table on ``doc_id``, preserving the columns."""
    return bloom_join(documents, rejected.select("doc_id"), ["doc_id"], "left_anti")


def bounded_sample(
    df: DataFrame, key: Sequence[str], limit: int, seed: int
) -> DataFrame:
    """Sample at most ``limit`` training rows by a hash of ``key``, independent of partitioning.

    A pre-filter keeps about twice the limit, so few rows are collected into a single task.
    """
    uniform_hash = pmod(xxhash64(lit(seed), *key), lit(2**53)) / 2**53
    return (
        df.where(uniform_hash < 2 * limit / max(df.count(), 1))
        .orderBy(uniform_hash)
        .limit(limit)
    )


def deterministic_salt(n_buckets: Column | str, *key: Column | str) -> Column:
    """Hash ``key`` to a salt in ``[0, n_buckets)`` that is stable across task retries."""
    return pmod(xxhash64(*key), n_buckets)
