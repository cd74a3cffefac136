"""Robust linear regression of each fleet's base fare and rate per kilometre, using the training loss.

The solver in `model.robust_line` needs only sums over a fleet's trips. Fleets that fit in one task are solved
there, many at once. A larger fleet is split into blocks, and each pass over them is a Spark job.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from faremill.model.robust_line import optimize_lines, line_sums, fit_lines
from faremill.operators.joins import join_sized_lookup
from faremill.operators.vectors import (
    pack_matrix,
    store_blocks,
    to_matrix,
    unpack_matrix,
)
from faremill.sources.storage import materialize
from faremill.spec import TARGET

MIN_FLEET_ROWS = 30
# Maximum trips of one fleet that a task holds at a time, and approximate number of large fleets fitted together.
BLOCK_ROWS = 250_000
LARGE_FLEETS_AT_ONCE = 20_000
# The solver is fastest on about this many trips at a time, so small fleets are hashed into bundles of this size.
BUNDLE_ROWS = 8192

_FLEET_BYTES = 64
_LINE_SCHEMA = "fleet_id bigint, intercept double, slope double, loss double"


def fit_fleet_regressions(trips: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return n_rows, base_fare, rate_per_km and smooth_l1 for each fleet with enough trips and varying distances.

    Each fleet's distances are centred and scaled to a span of 1, and the solver is initialised with the
    least-squares fit.
    """
    fleet_trips = trips.filter("fleet_id IS NOT NULL").select(
        "fleet_id", "distance_km", TARGET
    )
    points = materialize(
        fleet_trips.withColumn("serial", F.monotonically_increasing_id())
    )
    fleets = materialize(_fleet_summaries(points))
    ((fleet_count, large_fleet_count, small_fleet_rows),) = fleets.selectExpr(
        "count(*)",
        f"count_if(n_rows > {block_rows})",
        f"zeroifnull(sum(IF(n_rows > {block_rows}, 0, n_rows)))",
    ).collect()
    scaled = join_sized_lookup(
        points, fleets, fleet_count * _FLEET_BYTES, ["fleet_id"], salt_by="serial"
    ).selectExpr(
        "fleet_id",
        "n_rows",
        "serial",
        "(distance_km - centre) / span AS x",
        f"{TARGET} AS y",
    )

    bundle_no = (
        f"pmod(xxhash64(fleet_id), {small_fleet_rows // BUNDLE_ROWS + 1}) AS bundle_no"
    )
    small_fleet_points = scaled.filter(f"n_rows <= {block_rows}").selectExpr(
        bundle_no, "fleet_id", "x", "y"
    )
    coefficients = small_fleet_points.groupBy("bundle_no").applyInArrow(
        _fit_fleet_bundle, _LINE_SCHEMA
    )
    if large_fleet_count:
        is_large = f"n_rows > {block_rows}"
        num_buckets = math.ceil(large_fleet_count / LARGE_FLEETS_AT_ONCE)
        for fitted in _fit_large_fleets(
            scaled.filter(is_large), fleets.filter(is_large), block_rows, num_buckets
        ):
            coefficients = coefficients.unionByName(fitted)
    return fleets.join(coefficients, "fleet_id").selectExpr(
        "fleet_id",
        "n_rows",
        "intercept - slope * centre / span AS base_fare",
        "slope / span AS rate_per_km",
        "loss / n_rows AS smooth_l1",
    )


def _fleet_summaries(points: DataFrame) -> DataFrame:
    summaries = points.groupBy("fleet_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("avg(distance_km) AS centre"),
        F.expr("max(distance_km) - min(distance_km) AS span"),
        F.expr(f"avg({TARGET}) AS mean_fare"),
        F.expr(
            f"coalesce(try_divide(covar_pop(distance_km, {TARGET}), var_pop(distance_km)), 0) AS plain_rate"
        ),
    )
    return summaries.filter(f"n_rows >= {MIN_FLEET_ROWS} AND span > 0")


def _fit_fleet_bundle(bundle: pa.Table) -> pa.Table:
    points = bundle.sort_by("fleet_id")
    fleet_ids, sizes = np.unique(points["fleet_id"].to_numpy(), return_counts=True)
    return _build_coefficient_table(
        fleet_ids, *fit_lines(*to_matrix([points["x"], points["y"]]), sizes)
    )


def _fit_large_fleets(
    points: DataFrame, fleets: DataFrame, block_rows: int, num_buckets: int
) -> Iterator[DataFrame]:
    """Yield the fitted coefficients for each hash bucket of fleets. Fitting a bucket reads only its own blocks."""
    bucket = F.pmod(F.xxhash64("fleet_id"), F.lit(num_buckets))
    block_no = f"pmod(xxhash64(serial), n_rows div {block_rows} + 1) AS block_no"
    by_block = points.selectExpr("fleet_id", block_no, "x", "y").groupBy(
        "fleet_id", "block_no"
    )
    packed = by_block.applyInArrow(
        _pack_block, "fleet_id bigint, points binary"
    ).withColumn("portion", bucket)
    blocks = store_blocks(packed, by="portion")
    for bucket_id in range(num_buckets):
        if bucket_fleets := fleets.filter(bucket == bucket_id).collect():
            yield materialize(
                _fit_distributed(
                    blocks.filter(F.col("portion") == bucket_id), bucket_fleets
                )
            )


def _pack_block(key: tuple[pa.Scalar, pa.Scalar], points: pa.Table) -> pa.Table:
    return pa.table(
        {
            "fleet_id": [key[0].as_py()],
            "points": pack_matrix(to_matrix([points["x"], points["y"]])),
        }
    )


def _fit_distributed(blocks: DataFrame, fleets: Sequence[Row]) -> DataFrame:
    fleet_ids = [fleet.fleet_id for fleet in fleets]

    def compute_sums(groups: np.ndarray, lines: np.ndarray) -> np.ndarray:
        index_by_fleet = {fleet_ids[group]: index for index, group in enumerate(groups)}
        partial_sums = blocks.mapInArrow(
            partial(_block_sums, index_by_fleet, lines), "place bigint, total double"
        )
        sums = (
            partial_sums.groupBy("place")
            .agg(F.sum("total").alias("total"))
            .toArrow()
            .sort_by("place")
        )
        return sums["total"].to_numpy().reshape(*lines.shape[:2], -1).copy()

    initial_lines = np.array(
        [[fleet.mean_fare, fleet.plain_rate * fleet.span] for fleet in fleets]
    )
    return blocks.sparkSession.createDataFrame(
        _build_coefficient_table(
            fleet_ids, *optimize_lines(compute_sums, initial_lines)
        )
    )


def _block_sums(
    places: Mapping[int, int], lines: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's `line_sums`, keyed by their indices in the flattened array of all fleets' sums."""
    for batch in batches:
        for fleet_id, points in zip(batch["fleet_id"].to_pylist(), batch["points"]):
            if fleet_id in places:
                index, matrix = places[fleet_id], unpack_matrix(points, 2, np.float64)
                chunks = np.array_split(
                    matrix, matrix.shape[1] // BUNDLE_ROWS + 1, axis=1
                )
                sums = sum(
                    line_sums(x, y, np.array([len(x)]), lines[[index]])
                    for x, y in chunks
                ).ravel()
                yield pa.record_batch(
                    {"place": index * len(sums) + np.arange(len(sums)), "total": sums}
                )


def _build_coefficient_table(
    fleet_ids: Sequence[int], lines: np.ndarray, losses: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "fleet_id": fleet_ids,
            "intercept": lines[:, 0],
            "slope": lines[:, 1],
            "loss": losses,
        }
    )
