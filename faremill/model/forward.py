"""Forward pass and backpropagation for a single batch."""

from collections.abc import Callable

import numpy as np

from faremill.model.network import (
    CATEGORY_ROWS,
    CONTINUOUS_ROWS,
    EMBEDDINGS,
    NORM_EPSILON,
    Network,
    TensorKey,
    lookup_embeddings,
)
from faremill.spec import CONTINUOUS

# Maps a layer's output shape to a boolean mask of the activations that dropout keeps.
DropoutMask = Callable[[tuple[int, int]], np.ndarray]


class ForwardPass:
    """The predicted `fares` for a standardised batch, with each layer's cached activations.

    Index 0 of `norm_inputs` and `statistics` is the input layer; the rest are the hidden layers.
    By default, batch norm uses the running statistics and dropout is disabled. Training enables
    `batch_statistics` and supplies a `dropout_mask`. Training batches are large, so only one activation
    matrix is cached per layer and the others are recomputed from it on demand.
    """

    def __init__(
        self,
        network: Network,
        batch: np.ndarray,
        batch_statistics: bool = False,
        dropout_mask: DropoutMask | None = None,
    ):
        self._network = network
        self._tensors = network.tensors()
        self._batch = batch
        self._batch_statistics = batch_statistics
        self._dropout_mask = dropout_mask
        self._kept: dict[int, np.ndarray] = {}
        self.norm_inputs: list[np.ndarray] = []
        self.statistics: list[tuple[np.ndarray, np.ndarray]] = []

        self._record(0, batch[CONTINUOUS_ROWS])
        last_layer = len(network.layout.widths)
        for layer in range(1, last_layer + 1):
            activations = self._tensors["weight", layer] @ self.output(layer - 1)
            activations += self._tensors["bias", layer]
            np.maximum(activations, 0, out=activations)
            self._record(layer, activations)
        self.fares = (
            self._tensors["out_weight", 0][:, 0] @ self.output(last_layer)
            + self._tensors["out_bias", 0][0]
        )

    def output(self, layer: int) -> np.ndarray:
        """Return a layer's output. For layer 0, this is the embeddings followed by the normalised features."""
        activations, (_, variance) = self._centred(layer), self.statistics[layer]
        activations *= self._tensors["gamma", layer] / np.sqrt(variance + NORM_EPSILON)
        activations += self._tensors["beta", layer]
        if layer > 0:
            return self._drop(layer, activations)
        return np.vstack(
            [
                self._drop(0, np.vstack(lookup_embeddings(self._batch, self._tensors))),
                activations,
            ]
        )

    def _record(self, layer: int, activations: np.ndarray) -> None:
        if self._batch_statistics:
            mean = _row_sums(activations) / activations.shape[1]
            centred = activations - mean
            variance = _row_dots(centred, centred) / activations.shape[1]
        else:
            mean = self._tensors["running_mean", layer]
            variance = self._tensors["running_var", layer]
        self.norm_inputs.append(activations)
        self.statistics.append((mean, variance))

    def _centred(self, layer: int) -> np.ndarray:
        mean, _ = self.statistics[layer]
        return self.norm_inputs[layer] - mean

    def _drop(self, layer: int, values: np.ndarray) -> np.ndarray:
        if self._dropout_mask:
            if layer not in self._kept:
                self._kept[layer] = self._dropout_mask(values.shape)
            values *= self._kept[layer]
            values *= values.dtype.type(1 / (1 - self._network.dropout))
        return values

    def gradient(self, output_grad: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient of each predicted fare to all trainable parameters."""
        layout = self._network.layout
        gradient = np.zeros(layout.trainable_size, output_grad.dtype)
        param_grads = layout.views(gradient)
        param_grads["out_weight", 0][:, 0] = (
            self.output(len(layout.widths)) @ output_grad
        )
        param_grads["out_bias", 0][:] = output_grad.sum()

        # `grad` is the gradient with respect to the activations at the current point of the backward pass.
        grad = self._tensors["out_weight", 0] * output_grad
        for layer in range(len(layout.widths), 0, -1):
            self._drop(layer, grad)
            self._back_through_norm(layer, grad, param_grads)
            grad *= self.norm_inputs[layer] > 0
            param_grads["weight", layer][:] = grad @ self.output(layer - 1).T
            param_grads["bias", layer][:] = _row_sums(grad)
            grad = self._tensors["weight", layer].T @ grad

        embedding_grad, continuous_grad = np.vsplit(grad, [len(grad) - len(CONTINUOUS)])
        self._back_through_norm(0, continuous_grad, param_grads)
        self._drop(0, embedding_grad)
        for name, category_ids, (cardinality, width) in zip(
            EMBEDDINGS, self._batch[CATEGORY_ROWS], layout.embeddings
        ):
            one_hot = (
                np.arange(cardinality, dtype=category_ids.dtype)[:, None]
                == category_ids
            )
            param_grads[name, 0][:] = (
                one_hot.astype(grad.dtype) @ embedding_grad[:width].T
            )
            embedding_grad = embedding_grad[width:]
        return gradient

    def _back_through_norm(
        self, layer: int, grad: np.ndarray, param_grads: dict[TensorKey, np.ndarray]
    ) -> None:
        centred, (_, variance) = self._centred(layer), self.statistics[layer]
        stddev = np.sqrt(variance + NORM_EPSILON)
        param_grads["gamma", layer][:] = _row_dots(grad, centred) / stddev
        param_grads["beta", layer][:] = _row_sums(grad)
        if self._batch_statistics:
            # Account for each trip's contribution to the batch mean and variance.
            batch_size = grad.shape[1]
            grad -= param_grads["beta", layer] / batch_size
            centred *= param_grads["gamma", layer] / (stddev * batch_size)
            grad -= centred
        grad *= self._tensors["gamma", layer] / stddev


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones((values.shape[1], 1), values.dtype)


def _row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right)[:, None]
