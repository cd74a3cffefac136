"""Train/validation splitting and sampling.

Assignments depend only on row values, so the splits are disjoint and a task that is
retried after a failure produces the same result.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.functions.clock import epoch_micros
from faremill.functions.draws import in_hash_sample, seeded_hash, uniform
from faremill.operators.joins import join_lookup
from faremill.operators.ordering import repeat_rows, with_random_position, with_row_key
from faremill.operators.quantiles import Quantile, exact_quantiles
from faremill.spec import PICKUP_TIME, SEED, TRAIN_FRACTION, TUNING_FIT_FRACTION

SplitKind = Literal["random", "chronological", "keyed"]

# Initial search range for an exact cutoff: 2005 to 2035, in epoch microseconds. Only affects performance.
_TYPICAL_TIME_RANGE_MICROS = (1.1e15, 2.05e15)
# Expected rows per selected trip in the candidate pass of `sample_approx_rows`. The pass finds fewer than the two
# it needs for one in a hundred million trips with more than this many duplicates, and never misses other trips.
GLIMPSES = 22


def with_split(
    trips: DataFrame,
    kind: SplitKind = "keyed",
    train_fraction: float = TRAIN_FRACTION,
    rank_error: float = 0.0,
) -> DataFrame:
    """Add a `split` column of 'train' or 'valid'. `rank_error` applies to the chronological cutoff."""
    if not 0 < train_fraction <= 1:
        raise ValueError(
            f"The train fraction must lie above 0 and up to 1, not at {train_fraction}."
        )
    match kind:
        case "keyed":
            return trips.withColumn("split", keyed_split_label(train_fraction))
        case "chronological":
            return trips.withColumn(
                "split", chronological_split_label(trips, train_fraction, rank_error)
            )
        case "random":
            return with_row_key(trips).withColumn(
                "split", random_split_label(train_fraction)
            )
    raise ValueError(f"Unknown kind of split: {kind!r}.")


def keyed_split_label(train_fraction: float = TRAIN_FRACTION) -> Column:
    """Assign the split by trip_id hash, consistently across duplicates, runs and engines. Null IDs go to 'train'."""
    return _split_label(~in_hash_sample("trip_id", train_fraction))


def random_split_label(
    train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign each row to a split independently at random. Requires a `row_key` column."""
    return _split_label(
        uniform(seeded_hash(f"{seed}:split", "row_key")) >= train_fraction
    )


def chronological_split_label(
    trips: DataFrame, train_fraction: float = TRAIN_FRACTION, rank_error: float = 0.0
) -> Column:
    """Assign the split by pickup time. Trips at or after the `train_fraction` quantile go to 'valid'."""
    if rank_error:
        cutoffs = _pickup_times(trips).approxQuantile(
            "time", [train_fraction], rank_error
        )
    else:
        cutoffs = [
            quantile.value
            for quantile in pickup_time_quantiles(trips, [train_fraction])
        ]
    return _split_label(
        epoch_micros(PICKUP_TIME) >= F.lit(cutoffs[0] if cutoffs else None)
    )


def pickup_time_quantiles(
    trips: DataFrame, probabilities: Sequence[float]
) -> list[Quantile]:
    """Return exact pickup time quantiles in epoch microseconds, or an empty list if there are no trips."""
    return exact_quantiles(
        _pickup_times(trips), {"time": _TYPICAL_TIME_RANGE_MICROS}, probabilities
    ).get("time", [])


def _pickup_times(trips: DataFrame) -> DataFrame:
    return trips.select(epoch_micros(PICKUP_TIME).alias("time"))


def _split_label(is_validation: Column) -> Column:
    return F.when(is_validation, "valid").otherwise("train")


def sample_approx_rows(
    trips: DataFrame, target_rows: float, total_rows: int, seed: int = SEED
) -> DataFrame:
    """Return a Bernoulli sample of approximately `target_rows` out of `total_rows` trips.

    Rows with a `row_key` are filtered directly. Without one, duplicates can only be distinguished by counting them,
    which for all trips would require a full shuffle. Instead, each trip_id draws the index of its first sampled
    duplicate, and only trips that may have that many rows are counted. A candidate pass finds them by sampling at a
    rate inversely proportional to that index. Its output grows with sample size, only logarithmically with table size.
    """
    if total_rows <= target_rows:
        return trips
    fraction = target_rows / total_rows
    if "row_key" in trips.columns:
        return trips.filter(
            uniform(seeded_hash(f"{seed}:sample", "row_key")) < fraction
        )

    first_index = F.ceil(
        F.log(uniform(seeded_hash(f"{seed}:first copy", "trip_id")))
        / math.log1p(-fraction)
    )
    probe_counts_df = (
        trips.select("trip_id")
        .filter(F.rand(seed) * first_index < GLIMPSES)
        .groupBy("trip_id")
        .count()
    )
    candidates_df = probe_counts_df.filter(
        F.col("count") >= F.least(first_index, F.lit(2))
    ).drop("count")
    matched_df = join_lookup(
        trips,
        candidates_df,
        ["trip_id"],
        salt_by=F.monotonically_increasing_id(),
        row_bytes=32,
    )
    draw_counts_df = matched_df.groupBy(*trips.columns).agg(
        (F.count("*") - first_index + 1).alias("draws")
    )
    is_sampled = (F.col("draw_no") == 0) | (
        uniform(seeded_hash(f"{seed}:sample", "trip_id", "draw_no")) < fraction
    )
    return (
        repeat_rows(draw_counts_df, "draws", "draw_no")
        .filter(is_sampled)
        .select(*trips.columns)
    )


def holdout_split(
    keyed_df: DataFrame, fit_fraction: float = TUNING_FIT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Randomly label exactly floor(fit_fraction * n) rows 'fit' and the rest 'holdout'. Requires a `row_key`."""
    split_label = F.expr(
        f"IF(position < floor({fit_fraction}BD * n_rows), 'fit', 'holdout')"
    )
    return (
        with_random_position(keyed_df, seed)
        .withColumn("split", split_label)
        .drop("n_rows")
    )
