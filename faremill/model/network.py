"""The fare network: categorical embeddings and normalised features that feed a few dense layers.

A batch is a matrix with one column per trip. Its rows are the features in the order of
`spec.FEATURES`, followed by the fare if the batch is labelled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from faremill.spec import (
    CATEGORICAL,
    CATEGORY_COUNTS,
    CONTINUOUS,
    FEATURES,
    MAX_EMBEDDING_WIDTH,
    MIN_STDDEV,
)

CATEGORY_ROWS = slice(0, len(CATEGORICAL))
CONTINUOUS_ROWS = slice(len(CATEGORICAL), len(FEATURES))
FARE_ROW = len(FEATURES)
EMBEDDINGS = tuple(f"{name}_embedding" for name in CATEGORICAL)
NORM_EPSILON = 1e-5
BLOCK_TRIPS = 1024

# (tensor name, layer number). Hidden layers are numbered from 1; all other tensors belong to layer 0.
TensorKey = tuple[str, int]


def embedding_width(categories: int) -> int:
    """Return the embedding dimension for a feature: about half its cardinality, up to a cap."""
    return min(MAX_EMBEDDING_WIDTH, math.ceil(categories / 2))


def smooth_l1(errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the element-wise smooth-L1 loss (quadratic below 1, linear above) and its gradient."""
    grads = np.clip(errors, -1, 1)
    return grads * (errors - grads / 2), grads


def iter_blocks(batch: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the batch in blocks of trips small enough to fit in the CPU cache."""
    for start in range(0, batch.shape[-1], BLOCK_TRIPS):
        yield batch[..., start : start + BLOCK_TRIPS]


class ParameterLayout:
    """The layout of all tensors in one flat vector: trainable parameters first, running statistics last.

    Flattening lets Spark sum, average and store networks like any other array.
    """

    def __init__(self, embeddings: Sequence[tuple[int, int]], widths: Sequence[int]):
        self.embeddings = tuple(embeddings)
        self.widths = tuple(widths)
        self.norm_widths = (len(CONTINUOUS), *widths)

        trainable = {(name, 0): shape for name, shape in zip(EMBEDDINGS, embeddings)}
        running_stats = {}
        input_dim = sum(width for _, width in embeddings) + len(CONTINUOUS)
        for layer, units in enumerate(self.norm_widths):
            if layer > 0:
                trainable |= {
                    ("weight", layer): (units, input_dim),
                    ("bias", layer): (units, 1),
                }
                input_dim = units
            trainable |= {("gamma", layer): (units, 1), ("beta", layer): (units, 1)}
            running_stats |= {
                ("running_mean", layer): (units, 1),
                ("running_var", layer): (units, 1),
            }
        trainable |= {("out_weight", 0): (input_dim, 1), ("out_bias", 0): (1, 1)}

        self.trainable: dict[TensorKey, tuple[int, int]] = trainable
        self._shapes = trainable | running_stats
        self.trainable_size = sum(math.prod(shape) for shape in trainable.values())
        self.size = sum(math.prod(shape) for shape in self._shapes.values())

    def views(self, vector: np.ndarray) -> dict[TensorKey, np.ndarray]:
        """Return a writable view into the vector for each tensor, omitting those that extend past its end."""
        views, start = {}, 0
        for key, shape in self._shapes.items():
            stop = start + math.prod(shape)
            if stop > len(vector):
                break
            views[key], start = vector[start:stop].reshape(shape), stop
        return views


@dataclass(frozen=True, eq=False)
class Network:
    """A network's parameters, with the feature scaling and dropout rate used in training."""

    layout: ParameterLayout
    parameters: np.ndarray
    feature_mean: tuple[float, ...]
    feature_stddev: tuple[float, ...]
    dropout: float

    def tensors(self) -> dict[TensorKey, np.ndarray]:
        """Return views of the parameters, keyed by tensor. Writing to them mutates this network."""
        return self.layout.views(self.parameters)

    def copy(self) -> "Network":
        """Return a copy with its own parameter vector."""
        return replace(self, parameters=self.parameters.copy())

    def covering_all_categories(self) -> "Network":
        """Return a copy that uses the mean embedding for every category without an embedding of its own."""
        shapes = [
            (CATEGORY_COUNTS[name], width)
            for name, (_, width) in zip(CATEGORICAL, self.layout.embeddings)
        ]
        layout = ParameterLayout(shapes, self.layout.widths)
        expanded = replace(self, layout=layout, parameters=np.zeros(layout.size))
        for source, target in zip(self.tensors().values(), expanded.tensors().values()):
            target[: len(source)] = source
            target[len(source) :] = source.mean(axis=0)
        return expanded

    def standardize(self, batch: np.ndarray) -> np.ndarray:
        """Return a copy of a raw batch with its continuous features scaled by this network's mean and stddev."""
        scaled = batch.copy()
        scaled[CONTINUOUS_ROWS] -= np.array(self.feature_mean)[:, None]
        scaled[CONTINUOUS_ROWS] /= np.maximum(self.feature_stddev, MIN_STDDEV)[:, None]
        return scaled

    def scorable(self, batch: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the trips whose features are finite and whose categories all have embeddings."""
        cardinalities = np.array(
            [[cardinality] for cardinality, _ in self.layout.embeddings]
        )
        return np.isfinite(batch[:FARE_ROW]).all(axis=0) & (
            batch[CATEGORY_ROWS] < cardinalities
        ).all(axis=0)

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Predict fares for a raw batch with dropout disabled. Trips that are not scorable get NaN."""
        tensors = self.tensors()
        scaled = self.standardize(batch)
        *hidden_layers, (out_weight, out_bias) = self._dense_layers()
        fares = np.full(batch.shape[1], np.nan)
        for trip_indices in iter_blocks(np.flatnonzero(self.scorable(batch))):
            # Pad to a fixed block size so a prediction is bitwise identical regardless of the other trips.
            block = scaled.take(np.resize(trip_indices, BLOCK_TRIPS), axis=1)
            activations = np.vstack(
                [*lookup_embeddings(block, tensors), block[CONTINUOUS_ROWS]]
            )
            for weight, bias in hidden_layers:
                activations = weight @ activations
                activations += bias
                np.maximum(activations, 0, out=activations)
            activations *= out_weight.T
            fares[trip_indices] = (
                activations.sum(axis=0)[: len(trip_indices)] + out_bias.item()
            )
        return fares

    def _dense_layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (weight, bias) for the hidden and output layers, each with the preceding batch norm folded in."""
        tensors = self.tensors()
        layers = [
            (tensors["weight", i], tensors["bias", i])
            for i in range(1, len(self.layout.norm_widths))
        ]
        layers.append((tensors["out_weight", 0].T, tensors["out_bias", 0]))
        folded = []
        for norm_layer, (weight, bias) in enumerate(layers):
            scale = tensors["gamma", norm_layer] / np.sqrt(
                tensors["running_var", norm_layer] + NORM_EPSILON
            )
            shift = (
                tensors["beta", norm_layer]
                - tensors["running_mean", norm_layer] * scale
            )
            # The embeddings, which come first in the first layer's input, are not normalised.
            embedding_weight, norm_weight = np.hsplit(
                weight, [weight.shape[1] - len(scale)]
            )
            folded.append(
                (
                    np.hstack([embedding_weight, norm_weight * scale.T]),
                    bias + norm_weight @ shift,
                )
            )
        return folded


def lookup_embeddings(
    batch: np.ndarray, tensors: dict[TensorKey, np.ndarray]
) -> list[np.ndarray]:
    """Return a matrix of embeddings for each categorical feature, with one column per trip."""
    categories = batch[CATEGORY_ROWS].astype(np.intp)
    return [
        tensors[name, 0].T.take(category_ids, axis=1)
        for name, category_ids in zip(EMBEDDINGS, categories)
    ]
