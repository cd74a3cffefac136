"""Search space for the seven network hyperparameters, and quantities derived from them."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from faremill.functions.draws import seeded_hash, uniform
from faremill.model.network import embedding_width
from faremill.spec import CATEGORY_COUNTS, CONTINUOUS


@dataclass(frozen=True)
class Interval:
    """The range of a numeric hyperparameter. Searches operate on values normalized to [0, 1]."""

    low: float
    high: float
    log_scale: bool = True
    whole: bool = False

    def to_unit(self, value: Column) -> Column:
        """Normalize a value in this range to [0, 1]."""
        if self.log_scale:
            return (F.log(value) - math.log(self.low)) / math.log(self.high / self.low)
        return (value - self.low) / (self.high - self.low)

    def from_unit(self, unit_value: Column) -> Column:
        """Map a value in [0, 1] back to this range, clamping so that rounding cannot push it out of bounds."""
        if self.log_scale:
            value = F.exp(unit_value * math.log(self.high / self.low)) * self.low
        else:
            value = unit_value * (self.high - self.low) + self.low
        value = F.least(value, F.lit(self.high))
        return F.rint(value).cast("int") if self.whole else value


# The search space: learning rate, weight decay, dropout, layer widths and number of layers.
INTERVALS = {
    "lr": Interval(1e-4, 1e-1),
    "wd": Interval(1e-4, 3e-1),
    "dp": Interval(1e-3, 0.5, log_scale=False),
    "layer_1": Interval(8, 64, whole=True),
    "layer_2": Interval(8, 64, whole=True),
    "layer_3": Interval(8, 64, whole=True),
}
MAX_LAYERS = 3
HYPERPARAMETERS = ("lr", "wd", "dp", "n_layers", "layer_1", "layer_2", "layer_3")


def hyperparameter_from_unit(name: str, unit_value: Column) -> Column:
    """Map a value in [0, 1) to a hyperparameter value. Uniform input yields the hyperparameter's prior distribution."""
    if name == "n_layers":
        return (F.floor(unit_value * MAX_LAYERS) + 1).cast("int")
    return INTERVALS[name].from_unit(unit_value)


def sample_hyperparameters(seed: int, *key_cols: str) -> dict[str, Column]:
    """Sample each hyperparameter independently, based only on the seed and the key columns."""
    return {
        name: hyperparameter_from_unit(
            name, uniform(seeded_hash(f"{seed}:{name}", *key_cols))
        )
        for name in HYPERPARAMETERS
    }


def layer_widths() -> Column:
    """Return a trial's hidden layer widths: the first `n_layers` of its three width hyperparameters."""
    return F.expr(
        "slice(array(int(rint(layer_1)), int(rint(layer_2)), int(rint(layer_3))), 1, n_layers)"
    )


def parameter_count(widths_col: str) -> Column:
    """Count the trainable parameters of a network with the given hidden widths and an embedding for every category."""
    embedding_params = sum(
        cardinality * embedding_width(cardinality)
        for cardinality in CATEGORY_COUNTS.values()
    )
    input_dim = sum(map(embedding_width, CATEGORY_COUNTS.values())) + len(CONTINUOUS)
    # In addition to its weights, each hidden unit has a bias and a normalization scale and shift.
    layer_params = f"transform({widths_col}, (width, i) -> (coalesce(get({widths_col}, i - 1), {input_dim}) + 3L) * width)"
    hidden_params = f"aggregate({layer_params}, 0L, (total, layer) -> total + layer)"
    return F.expr(
        f"{embedding_params + 2 * len(CONTINUOUS)} + {hidden_params} + element_at({widths_col}, -1) + 1"
    )
