"""Test quality scoring on held-out texts. The low-quality examples are synthetically corrupted."""

import numpy as np
import pyarrow as pa
import pytest

from loadcast.llm.network import Network, fit_temperature
from loadcast.llm.quality import QualityModel, score_quality
from loadcast.llm.word_vectors import VECTOR_DIM, WordVectors, hash_words_to_slots
from tests.comparison import values
from tests.llm.texts import documents, prose, table, with_edge_case_rows

LABEL_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    "$$$ ".join,
    " | ".join,
    lambda words: " ".join(word for word in words[:4] for _ in range(15)),
]


def example(number: int) -> str:
    """Generate an example text, applying one of four corruptions to every third example."""
    text = prose(number, 20 + number % 70)
    return text if number % 3 else TEXT_CORRUPTIONS[number % 4](text.split())


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    return QualityModel.fit(
        documents(spark, with_edge_case_rows(map(example, range(300)))),
        table(spark, labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts(spark, model):
    df = documents(spark, [(doc_id, example(doc_id)) for doc_id in range(1000, 1300)])
    scores = dict(score_quality(df, model).collect())
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id % 3 > 0) for doc_id, score in scores.items()]
        )
        >= 0.99
    )


def test_score_uses_full_text(spark, model):
    rows = [
        (1, f"{prose(1, 300)} {TEXT_CORRUPTIONS[0](prose(2, 30_000).split())}"),
        (2, f"{example(0)} {prose(3, 30_000)}"),
    ]
    scores = dict(score_quality(documents(spark, rows), model).collect())
    assert scores[1] < 0.5 < scores[2]


def test_edge_case_texts_get_valid_probabilities(spark, model):
    rows = with_edge_case_rows(map(prose, range(3)))
    scored_rows = score_quality(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [dict(scored_rows)[doc_id] for doc_id in (3, 4)] == pytest.approx(
        [dict(scored_rows)[5]] * 2
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    df = documents(spark, [(1, "a b"), (2, None)])
    assert (
        values(
            score_quality(df, QualityModel.fit(df, table(spark, labels, LABEL_SCHEMA))),
            "score",
        )
        == [(score,)] * 2
    )


def test_fit_deduplicates_training_documents(spark):
    df = documents(spark, [(1, "a b")] * 50 + [(2, "c")])
    fitted_model = QualityModel.fit(df, table(spark, [(1, 1), (2, 1)], LABEL_SCHEMA))
    assert set(values(score_quality(df, fitted_model), "score")) == {(0.75,)}


def test_empty_input_returns_no_scores(spark):
    assert score_quality(
        documents(spark, []),
        QualityModel.fit(documents(spark, []), table(spark, [], LABEL_SCHEMA)),
    ).isEmpty()


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    df = documents(
        spark,
        enumerate(
            [
                "we feed cats at noon",
                "we feed dogs at noon",
                "BUY! NOW! cars CHEAP! SALE!",
            ]
            * 3
        ),
    )
    vectors = WordVectors.fit(df).table
    cats, dogs, cars = vectors[hash_words_to_slots(pa.array(["cats dogs cars"]))[0]]
    assert cats @ dogs > cats @ cars + 0.3
    assert np.array_equal(vectors, WordVectors.fit(df.repartition(5)).table)


def test_pooling_averages_over_every_word(model):
    texts = pa.array([prose(1, 10_000), "", "one"])
    slots, offsets = hash_words_to_slots(texts)
    assert offsets.tolist() == [0, 10_000, 10_000, 10_001]
    assert model.vectors.pool(texts)[0, :VECTOR_DIM] == pytest.approx(
        model.vectors.table[slots[:-1]].mean(axis=0), abs=1e-4
    )


def test_probabilities_are_calibrated_on_noisy_xor():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (6000, 2))
    true_probabilities = np.where(features[:, 0] == features[:, 1], 0.85, 0.15)
    network = Network.fit(features, (rng.random(6000) < true_probabilities).astype(int))
    assert network.probabilities(features) == pytest.approx(
        true_probabilities, abs=0.04
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < 1 / (1 + np.exp(-logits))
    ) == pytest.approx(3, rel=0.1)
