"""Full-batch gradients and statistics for a saved network, and fine-tuning based on them.

In each pass, tasks aggregate a vector no larger than the network, regardless of the number of trips.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.model.forward import ForwardPass
from faremill.model.network import FARE_ROW, Network, iter_blocks, smooth_l1
from faremill.operators.scoring import can_score
from faremill.operators.vectors import StoredMatrices, to_matrix
from faremill.spec import FEATURES, TARGET


def _filter_scorable(trips: DataFrame, network: Network) -> DataFrame:
    return trips.filter(can_score(network)).select(*FEATURES, TARGET)


def mean_loss_gradient(trips: DataFrame, network: Network) -> DataFrame:
    """Compute the gradient of the mean smooth-L1 loss, one row per trainable parameter (tensor, layer_no, i, j)."""

    def sum_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grad_sum = np.zeros(network.layout.trainable_size)
        n_rows = 0
        for batch in batches:
            n_rows += batch.num_rows
            for block in iter_blocks(network.standardize(to_matrix(batch.columns))):
                forward = ForwardPass(network, block)
                grad_sum += forward.gradient(
                    smooth_l1(forward.fares - block[FARE_ROW])[1]
                )
        if n_rows:
            for (tensor_name, layer_no), sums in network.layout.views(grad_sum).items():
                common_fields = {
                    "tensor": tensor_name,
                    "layer_no": layer_no,
                    "n": n_rows,
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {**common_fields, "i": i, "j": j, "total": value}
                        for (i, j), value in np.ndenumerate(sums)
                    ]
                )

    return (
        _filter_scorable(trips, network)
        .mapInArrow(
            sum_partition_gradients,
            "tensor string, layer_no bigint, n bigint, i bigint, j bigint, total double",
        )
        .groupBy(
            "tensor",
            *(F.col(name).cast("int").alias(name) for name in ("layer_no", "i", "j"))
        )
        .agg(F.expr("sum(total) / sum(n) AS gradient"))
    )


def recalibrated(trips: DataFrame, network: Network) -> Network | None:
    """Return a copy with batch norm statistics recomputed from `trips`, or None if fewer than two are scorable.

    A layer's inputs depend on the statistics of earlier layers, so each layer takes one pass.
    Activations are shifted by those of one real trip before summing, which gives a constant unit exactly
    zero variance and avoids catastrophic cancellation when the mean is large.
    """
    scorable = _filter_scorable(trips, network)
    first_trips = scorable.take(2)
    if len(first_trips) < 2:
        return None
    reference_trip = network.standardize(np.array(first_trips[:1], float).T)
    stored_batches = StoredMatrices(
        scorable, lambda batch: network.standardize(to_matrix(batch.columns))
    )

    calibrated = network.copy()
    tensors = calibrated.tensors()
    for layer, units in enumerate(network.layout.norm_widths):
        origin = ForwardPass(calibrated, reference_trip).norm_inputs[layer]
        sums = stored_batches.sum(partial(_shifted_moments, calibrated, layer, origin))
        n_rows, (total, sum_squares) = sums[0], sums[1:].reshape(2, units, 1)
        tensors["running_mean", layer][:] = origin + total / n_rows
        tensors["running_var", layer][:] = np.maximum(
            sum_squares - total**2 / n_rows, 0
        ) / (n_rows - 1)
    return calibrated


def _shifted_moments(
    network: Network, layer: int, origin: np.ndarray, batch: np.ndarray
) -> Iterator[np.ndarray]:
    for block in iter_blocks(batch):
        shifted = ForwardPass(network, block).norm_inputs[layer] - origin
        yield np.concatenate(
            [[shifted.shape[1]], shifted.sum(axis=1), np.square(shifted).sum(axis=1)]
        )


@dataclass(frozen=True)
class OutputStep:
    """A snapshot of a network during output layer fine-tuning, with its loss and RMSE."""

    network: Network
    smooth_l1: float
    rmse: float


def tune_output_layer(
    trips: DataFrame, network: Network, steps: int, lr: float, decay: float
) -> list[OutputStep]:
    """Fine-tune the output layer with full-batch gradient descent and return the history of steps.

    The hidden layers are frozen, so their outputs are computed once and reused in every step.
    The history starts with the unchanged network, and is empty if no trip is scorable.
    """

    def extract_features_and_fares(batch: pa.RecordBatch) -> np.ndarray:
        scaled = network.standardize(to_matrix(batch.columns))
        last_layer = len(network.layout.widths)
        hidden_outputs = np.hstack(
            [
                ForwardPass(network, block).output(last_layer)
                for block in iter_blocks(scaled)
            ]
        )
        return np.vstack([hidden_outputs, scaled[FARE_ROW]])

    stored_batches = StoredMatrices(
        _filter_scorable(trips, network), extract_features_and_fares
    )
    history, tuned = [], network.copy()
    weight = tuned.tensors()["out_weight", 0][:, 0]
    bias = tuned.tensors()["out_bias", 0][0]
    for _ in range(steps + 1):
        sums = stored_batches.sum(partial(_output_sums, weight, bias))
        if sums is None:
            break
        loss, mse, bias_grad, *weight_grad = sums[1:] / sums[0]
        history.append(OutputStep(tuned.copy(), float(loss), float(np.sqrt(mse))))
        weight[:] = (1 - lr * decay) * weight - lr * np.array(weight_grad)
        bias -= lr * bias_grad
    return history


def _output_sums(
    weight: np.ndarray, bias: np.ndarray, matrix: np.ndarray
) -> Iterator[np.ndarray]:
    hidden_outputs, fares = matrix[:-1], matrix[-1]
    errors = weight @ hidden_outputs + bias - fares
    losses, grads = smooth_l1(errors)
    yield np.concatenate(
        [
            [len(errors), losses.sum(), errors @ errors, grads.sum()],
            hidden_outputs @ grads,
        ]
    )
