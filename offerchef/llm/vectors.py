"""Embedding table utilities and exact cosine search, the ground truth for approximate search."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    forall,
    lit,
    sqrt,
    try_divide,
    xxhash64,
    zip_with,
)

from offerchef.llm.frames import deterministic_salt
from offerchef.llm.tasks import Columns, map_pieces
from offerchef.operators.joins import union_all
from offerchef.operators.ordering import top_per_group
from offerchef.sources.scratch import stage

_QUERIES_PER_BATCH = 1000


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``node`` (a hash of the vector) for valid embeddings.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite
    value. Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return (
        embeddings.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("vector"))
        .withColumn("node", xxhash64(col("vector").cast("array<double>")))
    )


def cosine_similarity(col1: str, col2: str) -> Column:
    """Compute the cosine similarity of two vector columns in double precision."""

    def dot(left: str, right: str) -> Column:
        products = zip_with(
            left, right, lambda x, y: x.cast("double") * y.cast("double")
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return try_divide(dot(col1, col2), sqrt(dot(col1, col1)) * sqrt(dot(col2, col2)))


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert valid vectors of equal dimension to a matrix whose rows have unit L2 norm."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def ranked(scored: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` matches per query, excluding self-matches.

    ``rank`` starts at 1, and ties are broken by ascending ``vec_id``.
    """
    candidates = scored.where(col("query_id") != col("vec_id"))
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], count)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def exact_neighbours(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Run brute-force k-NN on valid vectors of equal dimension, with one scan per query batch."""
    n_batches = -(-queries.count() // _QUERIES_PER_BATCH) or 1
    results = []
    for batch_id in range(n_batches):
        query_batch = queries.where(
            deterministic_salt(lit(n_batches), "vec_id") == batch_id
        ).toArrow()
        score_batch = partial(_top_k_in_batch, queries=query_batch, count=count + 1)
        scored = map_pieces(
            vectors, score_batch, "query_id long, vec_id long, score double"
        )
        results.append(stage(ranked(scored, count), "exact-neighbours"))
    return union_all(results)


def _top_k_in_batch(
    piece: pa.RecordBatch, queries: pa.Table, count: int
) -> Iterator[Columns]:
    if queries.num_rows:
        piece = piece.sort_by("vec_id")
        scores = (
            normalize_rows(queries["vector"].combine_chunks())
            @ normalize_rows(piece["vector"]).T
        )
        scores = scores.round(14)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        yield {
            "query_id": np.repeat(queries["vec_id"].to_numpy(), top_indices.shape[1]),
            "vec_id": piece["vec_id"].to_numpy()[top_indices].ravel(),
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
