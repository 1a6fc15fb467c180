import zlib

import numpy as np
import pyarrow as pa
import pytest

from offerchef.llm.quality import Network, QualityClassifier
from offerchef.llm.queries import document_quality
from offerchef.llm.tables import training_labels
from offerchef.llm.word_vectors import WordVectors
from tests.helpers import read_rows, collect_rows
from tests.llm.corpus import ProseGenerator, collect_by_id, make_df, make_documents_df

LABEL_SCHEMA = "doc_id long, quality int"


def make_clean_and_corrupted_texts(count: int, seed: int) -> list[str]:
    """Generate synthetic texts: clean prose at even indices and corrupted text at odd indices."""
    generator = ProseGenerator(seed)
    corruption_fns = [" $$$ ".join, lambda words: " ".join([words[0]] * len(words))]
    token_lists = [generator.words(generator.randint(20, 200)) for _ in range(count)]
    return [
        (generator.choice(corruption_fns) if n % 2 else " ".join)(tokens)
        for n, tokens in enumerate(token_lists)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(n, 1 - n % 2) for n in range(600)]
    invalid_labels = [
        (None, 1),
        (0, None),
        (1, 7),
        (2, 0),
        (9999, 1),
        (600, 1),
        (601, 0),
    ]
    documents_df = make_documents_df(
        spark, make_clean_and_corrupted_texts(600, seed=1) + [None, ""]
    )
    return QualityClassifier.fit(
        documents_df, make_df(spark, labels * 2 + invalid_labels, LABEL_SCHEMA)
    )


def test_predicts_held_out_labels_with_calibrated_probabilities(spark, large_dir):
    rows = collect_rows(document_quality(spark, large_dir))
    assert len(rows) == len(read_rows(large_dir, "documents", ["doc_id"]))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)

    labels = dict(read_rows(large_dir, "labels", ["doc_id", "quality"]))
    test_set = {
        n: (score, labels[n])
        for n, held_out, score, _ in rows
        if held_out and n in labels
    }
    assert (
        not test_set.keys()
        & collect_by_id(training_labels(spark, large_dir), "quality").keys()
    )
    scores, y_true = np.array(list(test_set.values())).T
    assert (scores[y_true == 1] >= 0.7).mean() > 0.98 and (
        scores[y_true == 0] < 0.7
    ).mean() > 0.9
    assert ((scores - y_true) ** 2).mean() < 0.02


def test_classifies_unseen_texts(spark, classifier):
    predicted = collect_by_id(
        classifier.classify(
            make_documents_df(spark, make_clean_and_corrupted_texts(100, 2))
        ),
        "predicted",
    )
    assert predicted == {n: 1 - n % 2 for n in range(100)}


def test_scores_full_text_and_handles_null_empty_and_duplicate_rows(spark, classifier):
    clean_text = ProseGenerator(3).text(150)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, clean_text + " $$$ x" * 100_000),
        (None, clean_text),
        (5, clean_text),
    ]
    documents_df = make_df(spark, rows + rows[-1:])
    scores = [row.score for row in classifier.classify(documents_df).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[3] < 0.3
        and scores[4] == scores[5] == scores[6] > 0.7
    )
    assert (
        collect_rows(classifier.accepted(documents_df))
        == collect_rows(documents_df)[4:]
    )


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0)])
def test_fits_with_fewer_than_two_classes(spark, labels, score):
    documents_df = make_documents_df(spark, ["some words", None])
    classifier = QualityClassifier.fit(
        documents_df, make_df(spark, labels, LABEL_SCHEMA)
    )
    assert collect_by_id(classifier.classify(documents_df), "score") == {
        0: score,
        1: 0.0,
    }


def test_calibration_raises_temperature_of_overfitted_network():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((400, 60), np.float32)
    labels = rng.integers(2, size=400)
    network = Network.fit(
        features[:100], labels[:100].astype(np.float32), n_damped=0, seed=0
    )
    assert network.calibrated(features[100:], labels[100:]).temperature > 2


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"the hungry {pet} eats fish" for pet in ("cat", "dog")] + [
        "a red car needs fuel"
    ]
    vectors = WordVectors.fit(make_documents_df(spark, texts * 5))
    cat, dog, car = vectors.pool(pa.array(["cat", "dog", "car"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog > cat @ car + 0.25
