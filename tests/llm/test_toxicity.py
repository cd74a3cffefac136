"""Test the toxicity classifier on held-out texts. The toxic terms in these tests are synthetic."""

import numpy as np
import pytest

from faremill.llm.toxicity import Ftrl, FtrlSettings, ToxicityModel
from faremill.sources.tables import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    collect_sorted,
    generate_text,
)


def make_labeled_example(seed: int) -> tuple[int, str, int]:
    """Return (doc_id, text, label). Two in ten are toxic: one by a unigram, one by a skip-gram of two benign words."""
    filler = f"w{seed:x}".translate(str.maketrans("0123456789", "ghijklmnop"))
    phrase = {0: "Blorf!", 1: f"utter {filler} turnip"}.get(
        seed % 10, f"turnip {filler} utter"
    )
    return (
        seed,
        f"{generate_text(seed, 30)} {phrase} {generate_text(-seed - 5000, 30)}",
        int(seed % 10 < 2),
    )


def fit_toxicity_model(spark, examples: list[tuple]) -> ToxicityModel:
    labels_df = create_small_df(
        spark,
        [(doc_id, label) for doc_id, _, label in examples],
        "doc_id long, label int",
    )
    return ToxicityModel.fit(
        create_documents_df(spark, [row[:2] for row in examples]), labels_df
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        spark, [make_labeled_example(seed) for seed in range(400)]
    )


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    holdout = [make_labeled_example(seed) for seed in range(1000, 1200)]
    scores = dict(
        collect_sorted(
            model.score(create_documents_df(spark, [row[:2] for row in holdout])),
            "doc_id",
            "score",
        )
    )
    assert [int(scores[doc_id] >= 0.3) for doc_id, _, _ in holdout] == [
        label for _, _, label in holdout
    ]
    assert 2 <= len(model.weights) <= 30


def test_flags_unseen_inflections_only_when_stem_repeats(spark):
    def make_inflected_example(seed: int) -> tuple[int, str, int]:
        forms = [
            f"zarq{word}"
            for word in generate_text(
                seed + 9000, {0: 2, 1: 1}.get(seed % 5, 0)
            ).split()
        ]
        return (
            seed,
            " ".join(
                [
                    generate_text(seed, 30),
                    *forms[:1],
                    generate_text(-seed - 5000, 30),
                    *forms[1:],
                ]
            ),
            int(len(forms) > 1),
        )

    holdout = [make_inflected_example(seed) for seed in range(1000, 1100)]
    model = fit_toxicity_model(
        spark, [make_inflected_example(seed) for seed in range(600)]
    )
    scores = dict(
        collect_sorted(
            model.score(create_documents_df(spark, [row[:2] for row in holdout])),
            "doc_id",
            "score",
        )
    )
    assert [int(scores[doc_id] >= 0.3) for doc_id, _, _ in holdout] == [
        label for _, _, label in holdout
    ]


def test_scores_every_row_and_detects_toxic_term_at_end_of_long_text(spark, model):
    rows = [*make_edge_case_rows(), (999, generate_text(0, 100_000) + " blorf")]
    scores = collect_sorted(
        model.score(create_documents_df(spark, rows)), "doc_id", "score"
    )
    assert sort_rows((doc_id, score >= 0.3) for doc_id, score in scores) == sort_rows(
        (doc_id, doc_id == 999) for doc_id, _ in rows
    )
    assert (
        dict(scores)[0]
        == dict(scores)[1]
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )


def test_untrained_model_scores_one_half_and_handles_empty_input(spark):
    untrained_model = fit_toxicity_model(spark, [])
    assert collect_sorted(
        untrained_model.score(create_documents_df(spark, [(1, "anything")])), "score"
    ) == [(0.5,)]
    assert untrained_model.score(create_documents_df(spark, [])).collect() == []


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    learner = Ftrl(6, settings)
    weights = np.zeros(6)
    squared_gradient_sums = np.zeros(6)
    for label in rng.integers(2, size=50):
        features = rng.permutation(6)[:3]
        values = rng.random(3)
        gradients = (1 / (1 + np.exp(-weights[features] @ values)) - label) * values
        squared_gradient_sums[features] += gradients**2
        weights[features] -= (
            0.5 / (1 + np.sqrt(squared_gradient_sums[features])) * gradients
        )
        learner.learn(features, values, label)
    assert learner.weights() == pytest.approx(weights)


def test_weight_stays_zero_until_accumulated_gradient_exceeds_l1_penalty():
    learner = Ftrl(1, FtrlSettings(beta=1.0, l1=1.2))
    history = []
    for _ in range(3):
        learner.learn(np.array([0]), np.array([1.0]), 1)
        history.append(learner.weights()[0] > 0)
    assert history == [False, False, True]
