"""Model inspection by scoring perturbed versions of every trip.

Perturbed rows exist only within a task's current batch; tasks emit only aggregates or one row per trip.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.functions.draws import seeded_hash
from faremill.model.forward import DropoutMask, ForwardPass
from faremill.model.network import FARE_ROW, Network, iter_blocks
from faremill.operators.ordering import with_row_key
from faremill.operators.scoring import can_score
from faremill.operators.vectors import to_matrix
from faremill.session import shuffle_partitions
from faremill.spec import CATEGORY_COUNTS, FEATURES, SEED, TARGET

# Values are permuted within random groups of about this many trips.
PERMUTATION_GROUP_ROWS = 8192

# The step and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_STEP = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def feature_importance(
    trips: DataFrame, network: Network, seed: int = SEED
) -> DataFrame:
    """Compute permutation importance: the RMSE increase when each feature is permuted over the scorable trips.

    Trips are assigned to random groups and permuted within them. Each value is used once and is equally
    likely to be assigned to any trip. All nine features share the same grouping.
    """
    scorable = trips.filter(can_score(network)).select(*FEATURES, TARGET)
    num_groups = max(1, math.ceil(scorable.count() / PERMUTATION_GROUP_ROWS))

    def compute_sse(batch: np.ndarray) -> float:
        return np.square(network.predict(batch) - batch[FARE_ROW]).sum()

    def score_permutations(group_key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        batch = to_matrix(group.sort_by("row_key").select([*FEATURES, TARGET]).columns)
        rng = np.random.default_rng([seed, group_key[0].as_py()])
        base_sse, sums = compute_sse(batch), []
        for feature_index, feature in enumerate(FEATURES):
            permuted = batch.copy()
            rng.shuffle(permuted[feature_index])
            sums.append(
                {
                    "feature": feature,
                    "n": group.num_rows,
                    "base": base_sse,
                    "permuted": compute_sse(permuted),
                }
            )
        return pa.Table.from_pylist(sums)

    return (
        with_row_key(scorable)
        .withColumn("group_no", F.pmod("row_key", F.lit(num_groups)))
        .repartition(shuffle_partitions(trips.sparkSession), "group_no")
        .groupBy("group_no")
        .applyInArrow(
            score_permutations, "feature string, n bigint, base double, permuted double"
        )
        .groupBy("feature")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sqrt(sum(base) / sum(n)) AS base_rmse"),
            F.expr("sqrt(sum(permuted) / sum(n)) AS permuted_rmse"),
        )
        .selectExpr("*", "permuted_rmse - base_rmse AS importance")
    )


def partial_dependence_on_hour(trips: DataFrame, network: Network) -> DataFrame:
    """Compute the count, mean and range of the predictions with every trip's pickup set to each hour of the day."""
    num_hours = CATEGORY_COUNTS["hour"]

    def compute_hourly_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch.columns)
            for hour in range(num_hours):
                features[FEATURES.index("hour")] = hour
                features[FEATURES.index("am_pm")] = hour >= 12
                fares = network.predict(features)
                fares = fares[~np.isnan(fares)]
                if len(fares):
                    stats = {
                        "id": hour,
                        "n": len(fares),
                        "total": fares.sum(),
                        "low": fares.min(),
                        "high": fares.max(),
                    }
                    yield pa.RecordBatch.from_pylist([stats])

    all_hours = trips.sparkSession.range(0, num_hours, numPartitions=1)
    return (
        trips.select(*FEATURES)
        .mapInArrow(
            compute_hourly_stats,
            "id bigint, n bigint, total double, low double, high double",
        )
        .unionByName(all_hours, allowMissingColumns=True)
        .groupBy(F.expr("int(id) AS hour"))
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr("sum(total) / sum(n) AS mean_prediction"),
            F.expr("min(low) AS min_prediction"),
            F.expr("max(high) AS max_prediction"),
        )
    )


def estimate_dropout_uncertainty(
    trips: DataFrame, network: Network, passes: int, seed: int = SEED
) -> DataFrame:
    """Return each scorable trip's prediction, with the mean and standard deviation of Monte Carlo dropout passes."""

    def sample_fares(block: np.ndarray, keys: np.ndarray) -> np.ndarray:
        dropout_mask = _keyed_mask(keys, network.dropout)
        return np.array(
            [
                ForwardPass(network, block, dropout_mask=dropout_mask).fares
                for _ in range(passes)
            ]
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch.select(FEATURES).columns)
            fares = np.hstack(
                list(
                    map(
                        sample_fares,
                        iter_blocks(network.standardize(features)),
                        iter_blocks(batch["key"].to_numpy()),
                    )
                )
            )
            yield pa.record_batch(
                {
                    "trip_id": batch["trip_id"],
                    "predicted_fare": network.predict(features),
                    "mean_fare": fares.mean(axis=0),
                    "stddev_fare": fares.std(axis=0, ddof=1),
                }
            )

    keyed = trips.filter(can_score(network)).select(
        "trip_id", seeded_hash(seed, "trip_id").alias("key"), *FEATURES
    )
    return keyed.mapInArrow(
        score_batches,
        "trip_id bigint, predicted_fare double, mean_fare double, stddev_fare double",
    )


def _keyed_mask(keys: np.ndarray, dropout_rate: float) -> DropoutMask:
    """Build a dropout mask function with a separate random stream per trip, so results do not depend on batching."""
    draw_counter = count(1)

    def generate_mask(shape: tuple[int, int]) -> np.ndarray:
        num_units = shape[0]
        num_draws = math.ceil(num_units / 4)
        bits = (
            keys.view(np.uint64)[:, None]
            + np.fromiter(draw_counter, np.uint64, num_draws) * _SPLITMIX_STEP
        )
        bits = (bits ^ bits >> 30) * _SPLITMIX_MULTIPLIERS[0]
        bits = (bits ^ bits >> 27) * _SPLITMIX_MULTIPLIERS[1]
        bits ^= bits >> 31
        # Each 64-bit draw covers four units, using 16 bits per unit.
        return np.ascontiguousarray(bits.view(np.uint16)[:, :num_units].T) >= int(
            dropout_rate * 2**16
        )

    return generate_mask
