"""The one-cycle learning rate schedule as a column expression, for planning runs without training."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from faremill.spec import INITIAL_LR_FACTOR, FINAL_LR_FACTOR, WARM_UP_FRACTION


def one_cycle_rate(peak_lr: Column, progress: Column) -> Column:
    """Return the learning rate at `progress`, the fraction of training steps completed."""
    warm_up_factor = _cosine_anneal(INITIAL_LR_FACTOR, 1.0, progress / WARM_UP_FRACTION)
    decay_factor = _cosine_anneal(
        1.0, FINAL_LR_FACTOR, (progress - WARM_UP_FRACTION) / (1 - WARM_UP_FRACTION)
    )
    return peak_lr * F.when(progress < WARM_UP_FRACTION, warm_up_factor).otherwise(
        decay_factor
    )


def _cosine_anneal(start: float, end: float, progress: Column) -> Column:
    return start + (end - start) * (1 - F.cos(progress * math.pi)) / 2
