import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from offerchef.llm.likelihood import MaskedLanguageModel, WindowNetwork
from offerchef.llm.tables import is_held_out, read_table
from tests.llm.corpus import ProseGenerator, collect_by_id, make_df, make_documents_df

WORDS = [f"{prefix}{n}" for prefix in ("open", "shut") for n in range(60)]


def make_paired_text(seed: int, n_pairs: int = 100) -> str:
    """Generate text in which each ``open<n>`` token is followed by the matching ``shut<n>``."""
    return " ".join(
        f"open{n} shut{n}" for n in ProseGenerator(seed).choices(range(60), k=n_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_paired_text(seed) for seed in range(1500)] + [None, ""]
    return MaskedLanguageModel.fit(make_documents_df(spark, texts), masked_share=0.5)


def test_predicts_words_from_left_and_right_context(model):
    probs = np.exp(
        model.word_log_probabilities(pa.array([make_paired_text(-1)])).values
    )
    assert probs[0::2].mean() > 0.9 and probs[1::2].mean() > 0.9


def test_probabilities_at_masked_position_sum_to_one(model):
    texts = pa.array([f"open3 shut9 {word} open1" for word in [*WORDS, "unknown"]])
    total = sum(
        math.exp(log_probs[2]) for log_probs in model.word_log_probabilities(texts)
    )
    assert total == pytest.approx(1, abs=1e-4)


def test_vocabulary_counts_every_word_in_corpus(model):
    assert model.vocabulary.counts[:-1].sum() == 1500 * 200


@pytest.mark.parametrize("head", [0, 2])
def test_words_beyond_vocabulary_size_keep_their_unigram_counts(spark, head):
    rows = [
        (0, "a a a a b b b c c"),
        (1, "c d once"),
        (None, "d e"),
        (2, "E f"),
        (2, "E f"),
    ]
    rows += [(3, None), (4, "a")]
    counts = Counter(word for _, text in rows for word in (text or "").lower().split())

    def compute_unigram_log_probs(text: str | None) -> list[float]:
        words = (text or "").lower().split()
        return [math.log(max(counts[word], 1) / (counts.total() + 1)) for word in words]

    unigram_model = MaskedLanguageModel.fit(
        make_df(spark, rows), rounds=0, vocabulary_size=head
    )
    rows.append((5, "c unknown"))
    scored_rows = unigram_model.score(make_df(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        assert row.log_likelihood == pytest.approx(
            sum(compute_unigram_log_probs(row.text)), abs=1e-4
        )
    log_probs = unigram_model.word_log_probabilities(
        pa.array(["a b c f once unknown"])
    ).values
    assert log_probs == pytest.approx(
        compute_unigram_log_probs("a b c f once unknown"), abs=1e-4
    )


def test_every_word_is_a_training_target_once(spark, monkeypatch):
    texts = [make_paired_text(seed) for seed in range(20)] + ["open1", "", None]
    targets, gradients = [], WindowNetwork.gradients

    def spy_gradients(network, windows, target_cells):
        targets.extend(target_cells.tolist())
        return gradients(network, windows, target_cells)

    def run_on_driver(df, task_fn, *_):
        return task_fn(iter(df.toArrow().to_batches()))

    monkeypatch.setattr(WindowNetwork, "gradients", spy_gradients)
    monkeypatch.setattr("offerchef.llm.likelihood.sum_over_tasks", run_on_driver)
    vocabulary = MaskedLanguageModel.fit(make_documents_df(spark, texts)).vocabulary
    assert sorted(targets) == sorted(
        np.repeat(vocabulary.cells[:-1], vocabulary.counts[:-1])
    )


def test_scores_reordered_empty_and_long_texts(spark, model):
    text = make_paired_text(-2)
    long_text = make_paired_text(-3, 100_000)
    reordered = " ".join(sorted(text.split()))
    rows = [
        (0, text),
        (None, text.upper()),
        (1, reordered),
        (2, None),
        (3, " "),
        (3, " "),
    ]
    scored_df = model.score(
        make_df(spark, [*rows, (4, long_text), (5, f"{long_text} {reordered}")])
    )
    log_likelihood = collect_by_id(scored_df, "log_likelihood")
    perplexity = collect_by_id(scored_df, "perplexity")
    assert scored_df.count() == 8 and collect_by_id(scored_df, "n_words")[5] == 200_200
    assert (
        log_likelihood[0] == pytest.approx(log_likelihood[None], abs=1e-3)
        and log_likelihood[5] < log_likelihood[4] - 500
    )
    assert perplexity[0] == pytest.approx(math.exp(-log_likelihood[0] / 200))
    assert perplexity[0] < 2 < 100 < perplexity[1]
    assert (log_likelihood[2], log_likelihood[3], perplexity[2], perplexity[3]) == (
        0,
        0,
        None,
        None,
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, large_dir):
    documents_df = read_table(spark, large_dir, "documents")
    trained_model = MaskedLanguageModel.fit(documents_df.where(~is_held_out()))
    unigram_model = replace(
        trained_model,
        network=WindowNetwork.untrained(trained_model.vocabulary.cell_counts, 0),
    )
    trained_scores, unigram_scores = (
        collect_by_id(model.score(documents_df.where(is_held_out())), "log_likelihood")
        for model in (trained_model, unigram_model)
    )
    assert (
        np.mean(
            [
                trained_scores[doc_id] > unigram_scores[doc_id]
                for doc_id in unigram_scores
            ]
        )
        > 0.9
    )
