import heapq
from collections import Counter

import pytest

from offerchef.llm.mixing import SourceMixer, allocate_sainte_lague
from offerchef.llm.queries import TRAINING_MIX
from offerchef.sources.literals import create_literal_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, ProseGenerator, collect_by_id, make_df

SCHEMA = "doc_id long, text string, source string"


def test_quotas_match_sequential_sainte_lague_allocation(spark):
    rng, rows, expected = ProseGenerator(1), [], []
    for group_id in range(60):
        votes = [
            rng.choice([0, 1, 3, 3, 9, rng.randrange(5000)])
            for _ in range(group_id % 9)
        ]
        votes, seats = [7, *votes], rng.choice([0, 1, 5, 40, 900])
        quotients = (
            (-v / (2 * s + 1), n) for n, v in enumerate(votes) for s in range(seats)
        )
        quotas = Counter(party for _, party in heapq.nsmallest(seats, quotients))
        rows += [(group_id, party, v, seats) for party, v in enumerate(votes)]
        expected += [(group_id, party, quotas[party]) for party in range(len(votes))]
    parties_df = create_literal_df(
        spark, rows, "house long, party long, votes long, seats long"
    )
    assert_same_rows(
        allocate_sainte_lague(parties_df).select("house", "party", "quota"), expected
    )


class TestTrainingMix:
    """With weights 5, 2, 1, 5, 2 and a 150,000-word budget, Z then é hit the repeat cap; "b" is empty."""

    sizes = {"Z": 5_000, "a": 40_000, "b": 0, "é": 35_000, None: 20_000}
    targets = {"Z": 10_000, "a": 35_000, "b": 0, "é": 70_000, None: 35_000}

    @pytest.fixture(scope="class")
    @classmethod
    def documents(cls, spark):
        sources = [
            source for source, size in cls.sizes.items() for _ in range(size // 50)
        ]
        rows = [
            (n, " ".join(f"{n}.{k}" for k in range(50)), s)
            for n, s in enumerate(sources)
        ]
        return make_df(
            spark, [*rows, (-1, None, "b"), (-2, " \n", "b"), (-3, "", "a")], SCHEMA
        )

    @pytest.fixture(scope="class")
    @classmethod
    def plan(cls, documents):
        return (
            SourceMixer((5, 2, 1), 1.5, 2, shard_documents=100)
            .plan(documents)
            .collect()
        )

    def test_sources_meet_target_word_counts(self, plan):
        for source, target in self.targets.items():
            source_rows = [row for row in plan if row.source == source]
            assert {(row.source_size, row.target) for row in source_rows} == {
                (self.sizes[source], target)
            }
            assert sum(row.taken for row in source_rows) == pytest.approx(
                target, rel=0.002
            )

    def test_documents_are_repeated_evenly_and_rarely_truncated(self, plan):
        assert all(
            row.taken <= (1 if row.source == "a" else 2) * row.size for row in plan
        )
        truncated_per_shard = Counter(
            (row.source, row.shard) for row in plan if row.taken % 50
        )
        assert len(truncated_per_shard) > 4 and max(truncated_per_shard.values()) <= 2

    def test_mix_matches_plan_regardless_of_row_order(
        self, documents, plan, as_if_huge
    ):
        mixer = SourceMixer((5, 2, 1), 1.5, 2, shard_documents=100)
        mixed_df = mixer.mix(documents.repartition(5))
        assert mixed_df.columns == [*documents.columns, "copy"]
        assert collect_rows(mixed_df.select(CONFLICTING_COLUMNS).distinct()) == [
            ("extra",) * len(CONFLICTING_COLUMNS)
        ]
        words = [
            word
            for (text,) in collect_rows(mixed_df.select("text"))
            for word in text.split()
        ]
        assert max(Counter(words).values()) == 2
        words_per_doc = Counter(int(word.partition(".")[0]) for word in words)
        assert words_per_doc == {row.doc_id: row.taken for row in plan if row.taken}


def test_applies_weights_by_source_name_and_varies_sample_by_seed(spark):
    documents_df = make_df(
        spark, [(n, "a b c d", ["x", "y", None][n % 3]) for n in range(300)], SCHEMA
    )
    mixers = [
        SourceMixer({"x": 3, None: 1}, budget=1 / 3, seed=seed) for seed in (0, 1)
    ]
    seed0_counts, seed1_counts = (
        collect_by_id(mixer.plan(documents_df), "taken") for mixer in mixers
    )
    assert [
        sum(seed0_counts[n] for n in range(offset, 300, 3)) for offset in range(3)
    ] == [300, 0, 100]
    assert seed0_counts != seed1_counts


def test_handles_duplicate_rows_null_ids_and_long_text(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c d", "s"),
        (2, "w " * 300_000, "t"),
    ]
    word_counts = Counter()
    for row in TRAINING_MIX.mix(make_df(spark, rows, SCHEMA)).collect():
        word_counts.update(row.text.split())
    assert word_counts == {"a": 4, "b": 4, "c": 2, "d": 2, "w": 449_997}
