import numpy as np
import pytest

from offerchef.llm.descent import NNDescent, degree_for
from offerchef.llm.neighbours import NeighbourIndex, beam_for
from offerchef.llm.queries import nearest_neighbours
from tests.helpers import assert_same_rows, read_rows, collect_rows
from tests.llm.corpus import make_df

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    rows: list[tuple], queries: list[tuple], count: int = 5
) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], "f4")
    vectors, neighbours = vectors.astype(float), []
    for query_id, query in queries:
        query = np.array(query, "f4").astype(float)
        scores = (
            (vectors * query).sum(1)
            / np.linalg.norm(vectors, axis=1)
            / np.linalg.norm(query)
        )
        top_indices = [
            n for n in np.lexsort([ids, -scores])[: count + 1] if ids[n] != query_id
        ][:count]
        for rank, n in enumerate(top_indices, 1):
            neighbours.append((query_id, rank, int(ids[n]), float(scores[n])))
    return neighbours


def recall(retrieved: list[tuple], exact: list[tuple]) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in retrieved}
    hits = [(scores[q, v], score) for q, _, v, score in exact if (q, v) in scores]
    assert len(retrieved) == len(exact) and all(
        a == pytest.approx(b, abs=1e-12) for a, b in hits
    )
    return len(hits) / len(exact)


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = read_rows(large_dir, "embeddings", ["vec_id", "embedding"])
    exact = brute_force_neighbours(rows, [row for row in rows if row[0] % 50 == 0])
    assert recall(collect_rows(nearest_neighbours(spark, large_dir)), exact) >= 0.95


def test_recall_for_unseen_queries_on_tightly_clustered_data(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 16))
    points = centres[rng.integers(-6, 12, 2100).clip(0)] + rng.normal(
        0, 0.1, (2100, 16)
    )
    rows = list(enumerate(points.tolist()))
    index = NeighbourIndex.build(
        make_df(spark, rows[:2000], SCHEMA), NNDescent(degree=12)
    )
    queries_df = make_df(spark, rows[2000:], SCHEMA)
    neighbours_df = index.search(queries_df, 5, beam=32)
    measured_recall = recall(
        collect_rows(neighbours_df), brute_force_neighbours(rows[:2000], rows[2000:])
    )
    assert measured_recall >= 0.9 and index.recall(
        queries_df, neighbours_df, 5
    ) == pytest.approx(measured_recall)


@pytest.mark.parametrize(
    "descent",
    [NNDescent(degree=16), NNDescent(degree=2, max_rounds=0)],
    ids=["settled", "random"],
)
def test_meets_recall_target_with_undersized_beam(spark, descent):
    rows = list(
        enumerate(np.random.default_rng(2).standard_normal((1500, 48)).tolist())
    )
    index = NeighbourIndex.build(make_df(spark, rows[:1400], SCHEMA), descent)
    neighbours_df = index.search(make_df(spark, rows[1400:], SCHEMA), 5, beam=20)
    assert (
        recall(
            collect_rows(neighbours_df),
            brute_force_neighbours(rows[:1400], rows[1400:]),
        )
        >= 0.9
    )


def test_degree_and_beam_width_grow_with_row_count():
    for sizing_fn in (degree_for, beam_for):
        assert (
            sizing_fn(0)
            == sizing_fn(50_000)
            < sizing_fn(200_000)
            < sizing_fn(500_000)
            < sizing_fn(10**8)
        )


def test_handles_ties_duplicates_and_invalid_vectors(spark, as_if_huge):
    valid_rows = [(n, [1.0, 0.0]) for n in range(100, 3000)]
    valid_rows += enumerate(
        [[4.0, 0.0], [0.0, 1.0], [1.0, 1.0], [-1.0, 0.0], [0.0, 1e-40]], 1
    )
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    invalid_rows = [*enumerate(invalid_vectors, 10), (None, [0.0, 1.0])]
    embeddings_df = make_df(spark, valid_rows + valid_rows[-2:] + invalid_rows, SCHEMA)
    neighbours_df = NeighbourIndex.build(embeddings_df).search(
        embeddings_df.where("vec_id < 120"), 5
    )
    assert_same_rows(
        neighbours_df,
        brute_force_neighbours(valid_rows, [row for row in valid_rows if row[0] < 120]),
    )


@pytest.mark.parametrize("n_rows", [1, 3])
def test_handles_fewer_candidates_than_requested(spark, n_rows):
    rows = [(n, [1.0, float(n)]) for n in range(n_rows)]
    embeddings_df = make_df(spark, rows, SCHEMA)
    neighbours_df = NeighbourIndex.build(embeddings_df).search(embeddings_df, 5)
    assert_same_rows(neighbours_df, brute_force_neighbours(rows, rows))
