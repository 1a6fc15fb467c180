from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from offerchef.llm import families
from offerchef.llm.jaccard import JaccardJoin, probe_lists
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import jaccard_clusters
from tests.llm.corpus import ProseGenerator, make_df, make_documents_df


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate chain and star clusters of edited texts around the threshold, plus edge cases."""
    generator = ProseGenerator(seed)
    texts = [
        None,
        None,
        "",
        " \t",
        "One",
        "oNE\n",
        "É",
        "é",
        "a b c d",
        "a  b c d",
        "a b c d e",
    ]
    texts += ["x " * 5, "x " * 900, "a\xa0b", "a b"]
    common_suffix = generator.text(60)
    for size in (8, 9, 14, 30, 60, 120, 300):
        text = original = generator.text(size) + generator.choice(
            ["", f" {common_suffix}"]
        )
        for _ in range(15):
            text = generator.edited(text, generator.choice([0, 1, 1, 2]))
            truncated = original.rsplit(" ", generator.randint(1, size // 4))[0]
            texts += [
                text,
                generator.edited(original, generator.randint(0, 1 + size // 30)),
                truncated,
            ]
    texts += [
        f"{generator.text(generator.randint(1, 16))} {common_suffix}" for _ in range(30)
    ]
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, block_rows", [(1, 400), (2, 3)])
def test_clusters_and_link_counts_match_brute_force(spark, seed, block_rows):
    texts = make_near_duplicate_texts(seed)
    clusters_df = JaccardJoin(block_rows=block_rows).classes(
        make_documents_df(spark, texts)
    )
    assert_same_rows(clusters_df, jaccard_clusters(dict(enumerate(texts))))


def test_deduplicate_keeps_one_document_per_cluster(spark, as_if_huge):
    texts = make_near_duplicate_texts(3)
    documents_df = make_df(spark, [*enumerate(texts), (None, texts[0])])
    canonical_ids = {
        doc_id
        for doc_id, _, min_id, _ in jaccard_clusters(dict(enumerate(texts)))
        if doc_id == min_id
    }
    expected = [
        row for row in collect_rows(documents_df) if row[0] in canonical_ids | {None}
    ]
    assert_same_rows(JaccardJoin(block_rows=5).deduplicate(documents_df), expected)


def test_handles_threshold_boundary_long_texts_and_duplicate_ids(spark):
    generator = ProseGenerator(4)
    words = generator.words(104)
    long_text = generator.text(60_000)
    rows = [
        (-1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[-83:])),
    ]
    rows += [
        (4, long_text),
        (4, long_text),
        (5, generator.edited(long_text, 50)),
        (None, long_text),
    ]
    rows += [
        (6, f"{long_text[:200_000]} {generator.text(30_000)}"),
        (7, "one text"),
        (7, "another text"),
    ]
    clusters_df = (
        JaccardJoin()
        .classes(make_df(spark, rows))
        .select("doc_id", "component_id", "n_links")
    )
    expected = [
        (-1, -1, 1),
        (2, -1, 1),
        (3, 3, 0),
        (4, 4, 1),
        (5, 4, 1),
        (6, 6, 0),
        (7, 7, 0),
    ]
    assert_same_rows(clusters_df, expected)


def test_counts_links_in_large_cluster_without_pairwise_comparisons(spark, monkeypatch):
    tile_counts, map_pieces = [], families.map_pieces

    def spy_map_pieces(df, *args):
        tile_counts.append(df.count())
        return map_pieces(df, *args)

    monkeypatch.setattr(families, "map_pieces", spy_map_pieces)
    text = ProseGenerator(5).text(60)
    clusters_df = JaccardJoin().classes(
        make_documents_df(spark, [f"{text} {n}" for n in range(10_000)])
    )
    assert collect_rows(clusters_df.groupBy("component_id", "n_links").count()) == [
        (0, 9_999, 10_000)
    ]
    assert tile_counts == [0]


def test_pruned_index_probe_matches_brute_force_pairs():
    rng = np.random.default_rng(6)
    list_ids, sizes, max_match_sizes = rng.integers(
        [[0], [20], [15]], [[5], [30], [35]], (3, 300)
    )
    order = np.lexsort([-max_match_sizes, sizes, list_ids])
    columns = {
        "list": list_ids,
        "family": np.arange(300),
        "size": sizes,
        "reach": max_match_sizes,
    }
    candidate_batches = probe_lists(pa.record_batch(columns).take(order))
    assert sorted(
        pair
        for batch in candidate_batches
        for pair in zip(batch["family"], batch["other"])
    ) == [
        (a, b)
        for a, b in combinations(range(300), 2)
        if list_ids[a] == list_ids[b]
        and sizes[a] <= max_match_sizes[b]
        and sizes[b] <= max_match_sizes[a]
    ]
