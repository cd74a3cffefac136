"""Test the network's forward pass, gradients and optimizer on a single batch."""

import numpy as np
import pytest

from faremill.model.forward import ForwardPass
from faremill.model.network import (
    FARE_ROW,
    ParameterLayout,
    Network,
    embedding_width,
    smooth_l1,
)
from faremill.model.optimizer import Optimizer, Schedule, initial_parameters


def random_network(embeddings=((24, 12), (2, 1), (7, 4)), widths=(9, 8)) -> Network:
    layout = ParameterLayout(embeddings, widths)
    parameters = initial_parameters(layout, 10.0, seed=1) + np.random.default_rng(
        2
    ).uniform(0, 0.3, layout.size)
    return Network(layout, parameters, (0.0,) * 6, (1.0,) * 6, dropout=0.25)


def random_batch(batch_size: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    categories = [
        rng.integers(0, cardinality, batch_size) for cardinality in (24, 2, 7)
    ]
    return np.vstack(
        [*categories, rng.normal(size=(6, batch_size)), rng.normal(10, 2, batch_size)]
    )


def test_embedding_widths():
    assert [embedding_width(cardinality) for cardinality in (1, 2, 7, 24, 500)] == [
        1,
        1,
        4,
        12,
        50,
    ]


@pytest.mark.parametrize("training", [False, True])
def test_gradient_matches_finite_differences(training):
    network = random_network()
    batch = random_batch(40)

    def forward() -> ForwardPass:
        rng = np.random.default_rng(4)
        return ForwardPass(
            network,
            batch,
            training,
            (lambda shape: rng.random(shape) > 0.25) if training else None,
        )

    def loss_at(index: int, value: float) -> float:
        network.parameters[index] = value
        return smooth_l1(forward().fares - batch[FARE_ROW])[0].sum()

    gradient = forward().gradient(smooth_l1(forward().fares - batch[FARE_ROW])[1])
    for index, value in enumerate(
        network.parameters[: network.layout.trainable_size].tolist()
    ):
        numerical_gradient = (
            loss_at(index, value + 1e-6) - loss_at(index, value - 1e-6)
        ) / 2e-6
        network.parameters[index] = value
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("widths", [(8,), (9, 8), (30, 64, 11)])
def test_predict_with_folded_layers_matches_forward_pass(widths):
    network = random_network(widths=widths)
    batch = random_batch(1500)
    assert network.predict(batch) == pytest.approx(
        ForwardPass(network, batch).fares, rel=1e-12
    )


def test_predictions_are_bitwise_identical_across_batch_sizes_and_orders():
    network = random_network(widths=(37, 13))
    batch = random_batch(2500)
    fares = network.predict(batch)
    permutation = np.random.default_rng(5).permutation(2500)
    for indices in (permutation, permutation[:1], permutation[:1027]):
        assert (network.predict(batch[:, indices]) == fares[indices]).all()


def test_unknown_categories_predict_nan_until_embeddings_are_extended():
    network = random_network(embeddings=((24, 12), (2, 1), (5, 3)))
    batch = random_batch(200)
    batch[4, 0], batch[0, 1] = np.inf, np.nan
    fares = network.predict(batch)
    extended_fares = network.covering_all_categories().predict(batch)
    assert (
        np.isnan(fares[:2]).all() and (np.isnan(fares[2:]) == (batch[2, 2:] >= 5)).all()
    )
    assert np.isfinite(extended_fares[2:]).all()
    assert (extended_fares == fares)[~np.isnan(fares)].all()


def test_resumed_training_matches_uninterrupted_training():
    network = random_network()
    batch = random_batch(130).astype(np.float32)
    schedule = Schedule(0.01, 0.1, 32)
    uninterrupted = Optimizer(network)
    uninterrupted.train_on(batch, schedule, (0, 0.5), np.random.default_rng(1))
    resumed = Optimizer(network, uninterrupted.state)
    for optimizer in (uninterrupted, resumed):
        optimizer.train_on(batch, schedule, (0.5, 1), np.random.default_rng(2))
    assert (resumed.state == uninterrupted.state).all()


def test_weight_decay_shrinks_weights_but_not_biases_or_batch_norm():
    network = random_network()
    batch = random_batch(32).astype(np.float32)
    without_decay = Optimizer(network)
    with_decay = Optimizer(network)
    for optimizer, decay in ((without_decay, 0.0), (with_decay, 0.5)):
        optimizer.train_on(
            batch, Schedule(0.1, decay, 32), (0.25, 0.5), np.random.default_rng(1)
        )
    for key, initial in network.tensors().items():
        expected = (
            -0.05 * initial if key[0].endswith(("weight", "embedding")) else 0 * initial
        )
        delta = (
            with_decay.network().tensors()[key] - without_decay.network().tensors()[key]
        )
        assert delta == pytest.approx(expected, abs=1e-6)


def test_single_row_batch_keeps_optimizer_state_finite():
    optimizer = Optimizer(random_network())
    optimizer.train_on(
        random_batch(1).astype(np.float32),
        Schedule(0.1, 0.1, 32),
        (0, 1),
        np.random.default_rng(1),
    )
    assert np.isfinite(optimizer.state).all()


def test_momentum_is_lowest_at_peak_learning_rate():
    schedule = Schedule(0.1, 0.0, 32)
    assert [
        schedule.momentum(progress) for progress in (0, 0.125, 0.25, 1)
    ] == pytest.approx([0.95, 0.9, 0.85, 0.95])
    assert schedule.rate(0.25) == 0.1


@pytest.mark.parametrize(("rows", "steps"), [(64, 2), (65, 2), (66, 3)])
def test_only_single_row_remainder_is_merged_into_previous_batch(rows, steps):
    optimizer = Optimizer(random_network())
    optimizer.train_on(
        random_batch(rows).astype(np.float32),
        Schedule(0.1, 0.1, 32),
        (0, 1),
        np.random.default_rng(1),
    )
    assert optimizer.steps == steps
