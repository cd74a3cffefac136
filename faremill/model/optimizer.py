"""Mini-batch training on the rows of a single task.

The optimiser is Adam (Kingma and Ba, 2014) with decoupled weight decay (Loshchilov and Hutter, 2017)
and a one-cycle schedule for the learning rate and momentum (Smith and Topin, 2017).
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

from faremill.model.forward import DropoutMask, ForwardPass
from faremill.model.network import (
    EMBEDDINGS,
    FARE_ROW,
    ParameterLayout,
    Network,
    smooth_l1,
)
from faremill.spec import INITIAL_LR_FACTOR, FINAL_LR_FACTOR, WARM_UP_FRACTION

# Decay rates of the exponential moving averages. Momentum (Adam's beta1) takes its first value at the
# start and end of training, and its second at the peak learning rate.
MOMENTUMS = (0.95, 0.85)
ADAM_BETA2 = 0.99
NORM_DECAY = 0.9
ADAM_EPSILON = 1e-5
# Biases and batch norm parameters are exempt from weight decay.
DECAYED_TENSORS = (*EMBEDDINGS, "weight", "out_weight")


@dataclass(frozen=True)
class Schedule:
    """The one-cycle schedule, weight decay and batch size of a training run."""

    peak_rate: float
    weight_decay: float
    batch_size: int

    def rate(self, progress: float) -> float:
        """Return the learning rate at the given fraction of training, with cosine warm-up and annealing."""
        return self.peak_rate * _one_cycle(
            progress, INITIAL_LR_FACTOR, 1.0, FINAL_LR_FACTOR
        )

    def momentum(self, progress: float) -> float:
        """Return the momentum at the given fraction of training. It cycles inversely to the learning rate."""
        return _one_cycle(progress, *MOMENTUMS, MOMENTUMS[0])


def _one_cycle(progress: float, initial: float, peak: float, final: float) -> float:
    if progress < WARM_UP_FRACTION:
        start = initial
        end = peak
        phase_progress = progress / WARM_UP_FRACTION
    else:
        start = peak
        end = final
        phase_progress = (progress - WARM_UP_FRACTION) / (1 - WARM_UP_FRACTION)
    return start + (end - start) * (1 - math.cos(math.pi * phase_progress)) / 2


def initial_parameters(
    layout: ParameterLayout, mean_fare: float, seed: int
) -> np.ndarray:
    """Randomly initialise the parameters so that the network starts by predicting roughly the mean fare."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(layout.size)
    for (name, _), tensor in layout.views(parameters).items():
        if name in ("gamma", "running_var"):
            tensor[:] = 1
        elif name in EMBEDDINGS:
            tensor[:] = rng.normal(0, 0.1, tensor.shape)
        elif name == "weight":
            tensor[:] = rng.uniform(-1, 1, tensor.shape) / math.sqrt(tensor.shape[1])
        elif name == "out_weight":
            tensor[:] = rng.normal(0, 2, tensor.shape) / math.sqrt(len(tensor))
        elif name == "out_bias":
            tensor[:] = mean_fare
    return parameters


def shuffled_batches(
    n_rows: int, batch_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split shuffled row indices into batches.

    A single leftover row is added to the last batch, since batch statistics need more than one row.
    """
    indices = np.arange(n_rows, dtype=np.min_scalar_type(n_rows))
    rng.shuffle(indices)
    return np.split(indices, range(batch_size, n_rows - 1, batch_size))


class Optimizer:
    """An AdamW optimiser that trains a network in single precision.

    The whole `state` is one flat vector so that it can be averaged and stored. It holds the network's parameters,
    Adam's first and second moments, the first moment's bias correction, and the step count.
    """

    def __init__(self, network: Network, state: np.ndarray | None = None):
        size = network.layout.size
        trainable_size = network.layout.trainable_size
        if state is None:
            state = np.concatenate(
                [network.parameters, np.zeros(2 * trainable_size + 2)]
            )
        self.state = state.astype(np.float32)
        (
            parameters,
            self._gradient_mean,
            self._square_mean,
            self._gathered,
            self._steps,
        ) = np.split(self.state, [size, size + trainable_size, -2, -1])
        self._network = replace(network, parameters=parameters)
        self._weights = parameters[:trainable_size]
        self._is_decayed = np.zeros(trainable_size, np.float32)
        for (name, _), tensor in network.layout.views(self._is_decayed).items():
            tensor[:] = name in DECAYED_TENSORS

    def network(self) -> Network:
        """Return a double-precision copy of the current network."""
        return replace(
            self._network, parameters=self._network.parameters.astype(np.float64)
        )

    @property
    def steps(self) -> int:
        """The number of sequential steps taken, or the mean step count for an averaged state."""
        return round(self._steps.item())

    def train_on(
        self,
        trips: np.ndarray,
        schedule: Schedule,
        progress_range: tuple[float, float],
        rng: np.random.Generator,
    ) -> float:
        """Train for one shuffled pass over standardised trips and return the total loss."""
        batches = shuffled_batches(trips.shape[1], schedule.batch_size, rng)
        # Unlike `take`, indexing avoids copying the whole matrix first when it is column-major.
        return self.train_on_batches(
            (trips[:, idx] for idx in batches),
            len(batches),
            schedule,
            progress_range,
            rng,
        )

    def train_on_batches(
        self,
        batches: Iterable[np.ndarray],
        n_batches: int,
        schedule: Schedule,
        progress_range: tuple[float, float],
        rng: np.random.Generator,
    ) -> float:
        """Take one step on each of `n_batches` streamed batches and return the loss summed over their trips.

        `progress_range` is the interval of the training run, within 0..1, that these steps cover. A partial
        last batch is down-weighted in proportion to its size.
        """
        dropout_mask = _make_dropout_mask(self._network.dropout, rng)
        total_loss, first_batch_size = 0.0, 0
        for batch, progress in zip(
            batches,
            np.linspace(*progress_range, n_batches, endpoint=False).tolist(),
            strict=True,
        ):
            first_batch_size = first_batch_size or max(batch.shape[1], 1)
            batch_weight = batch.shape[1] / first_batch_size
            total_loss += self._step(
                np.ascontiguousarray(batch),
                batch_weight,
                schedule,
                progress,
                dropout_mask,
            )
        return total_loss

    def _step(
        self,
        batch: np.ndarray,
        batch_weight: float,
        schedule: Schedule,
        progress: float,
        dropout_mask: DropoutMask,
    ) -> float:
        n_trips = batch.shape[1]
        forward = ForwardPass(
            self._network, batch, batch_statistics=True, dropout_mask=dropout_mask
        )
        losses, output_grad = smooth_l1(forward.fares - batch[FARE_ROW])
        gradient = forward.gradient(output_grad * (batch_weight / n_trips))

        self._steps += 1
        one_minus_beta1 = 1 - schedule.momentum(progress)
        self._gathered += one_minus_beta1 * (1 - self._gathered)
        self._gradient_mean += one_minus_beta1 * (gradient - self._gradient_mean)
        self._square_mean += (1 - ADAM_BETA2) * (
            gradient * gradient - self._square_mean
        )
        corrected_mean = self._gradient_mean / self._gathered
        denominator = (
            np.sqrt(self._square_mean / (1 - ADAM_BETA2**self._steps)) + ADAM_EPSILON
        )
        decay = schedule.weight_decay * self._is_decayed * self._weights
        self._weights -= schedule.rate(progress) * (
            corrected_mean / denominator + decay
        )

        if n_trips > 1:
            tensors = self._network.tensors()
            for layer, (mean, variance) in enumerate(forward.statistics):
                for name, batch_stat in (
                    ("running_mean", mean),
                    ("running_var", variance * n_trips / (n_trips - 1)),
                ):
                    tensors[name, layer] += (
                        batch_weight
                        * (1 - NORM_DECAY)
                        * (batch_stat - tensors[name, layer])
                    )
        return float(losses.sum())


def _make_dropout_mask(dropout: float, rng: np.random.Generator) -> DropoutMask:
    """Build a mask function using 16 random bits per value, which is precise enough and 4x as fast as floats."""

    def sample_mask(shape: tuple[int, int]) -> np.ndarray:
        size = math.prod(shape)
        bits = rng.bit_generator.random_raw(math.ceil(size / 4)).view(np.uint16)
        return bits[:size].reshape(shape) >= int(dropout * 2**16)

    return sample_mask
