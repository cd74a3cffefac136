"""Find all pairs of 64-bit fingerprints within a Hamming distance, using a grid range join on segment popcounts.

Each fingerprint maps to a point with one axis per two-bit segment, whose coordinate is that segment's popcount.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints.

A single 32-dimensional grid would have thousands of neighbouring cells to probe, so the axes are partitioned into
groups. Points within distance d differ in at most d groups, so they share a cell in at least one of the grids
that exclude d groups. Within a cell, pairs whose coordinate sums are in range are filtered by Manhattan distance,
then verified by exact Hamming distance.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from faremill.llm.components import (
    CONTRACTION_BATCH_SIZE,
    LINK_SCHEMA,
    contract_to_stars,
)
from faremill.llm.corpus import join_staged, stage_to_parquet
from faremill.llm.tasks import Columns, map_batches, slice_batch

AXES = 32
# Larger cells are split into tiles of roughly this many points, and each task compares two tiles at a time.
TILE_POINTS = 1024
_LOW_BITS = 0x5555555555555555
# Cost model: the probability that two random segments have equal popcounts, and a shuffled row's cost in comparisons.
_AXIS_AGREEMENT = 3 / 8
_COMPARISONS_PER_ROW = 200
_POINTS_PER_BATCH = 2**16


def segment_counts(fingerprint: Column) -> Column:
    """Map a fingerprint to its point by replacing each segment with its popcount in unary (00, 01 or 11).

    With this encoding, the Manhattan distance between two points is the number of bits in which they differ.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return a signed bitmask of each grid's axes. Larger inputs use more and finer grids, with the same join result."""
    if not 0 <= max_distance < AXES:
        raise ValueError(f"The distance must lie between 0 and {AXES - 1}.")

    def estimate_cost(num_groups: int) -> float:
        points_per_cell = num_points * _AXIS_AGREEMENT ** (
            AXES * (num_groups - max_distance) / num_groups
        )
        return math.comb(num_groups, max_distance) * (
            _COMPARISONS_PER_ROW + points_per_cell / 2
        )

    num_groups = min(range(max_distance + 1, AXES + 1), key=estimate_cost)
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(AXES)
            if axis % num_groups not in excluded_groups
        )
        for excluded_groups in combinations(range(num_groups), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Return (`node`, `parent`) links spanning the connected components of distinct `fingerprint` values.

    Every pair within `max_distance` is found, but a task emits only one link per fingerprint that it connects.
    """
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in grid_masks(fingerprints.count(), max_distance)
        )
    )
    points_df = fingerprints.select(
        "fingerprint", segment_counts(F.col("fingerprint")).alias("point")
    )
    grid_points_df = points_df.select("*", F.posexplode(masks).alias("grid", "mask"))
    grid_points_df = grid_points_df.selectExpr(
        "fingerprint", "grid", "point & mask AS cell"
    )

    tile_counts_df = grid_points_df.groupBy("grid", "cell").agg(
        F.ceil(F.count("*") / tile_points).cast("int").alias("tiles")
    )
    skewed_cells_df = stage_to_parquet(
        tile_counts_df.filter("tiles > 1"), "crowded-cells"
    )
    tiled_df = (
        join_staged(
            grid_points_df, skewed_cells_df, ["grid", "cell"], "fingerprint", "left"
        )
        .fillna({"tiles": 1})
        .selectExpr(
            "*",
            "pmod(hash(fingerprint), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS other",
        )
    )
    member = F.struct(
        "fingerprint", segment_counts(F.col("fingerprint")).alias("point")
    )
    group_keys = ["grid", "cell", "first", "second"]
    tile_pairs_df = tiled_df.selectExpr(
        "fingerprint",
        "grid",
        "cell",
        "least(tile, other) first",
        "greatest(tile, other) second",
    )
    cells_df = (
        tile_pairs_df.repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(F.collect_list(member).alias("members"))
    )

    def generate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_batch(
                batch, batch["members"].value_lengths().to_numpy(), _POINTS_PER_BATCH
            ):
                yield _links_within_cells(chunk["members"], max_distance)

    return map_batches(
        cells_df.filter("size(members) > 1").select("members"),
        generate_links,
        LINK_SCHEMA,
    )


def _links_within_cells(cells: pa.ListArray, max_distance: int) -> np.ndarray:
    """Link matches in each cell by sweeping sorted coordinate sums, which differ by at most `max_distance` for a match."""
    fingerprints, points = (
        column.to_numpy().view(np.uint64) for column in cells.flatten().flatten()
    )
    sort_keys = offsets_to_row_indices(
        lengths_to_offsets(cells.value_lengths().to_numpy())
    ) * 4 * AXES + np.bitwise_count(points)
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    points = points[order]
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)

    links = np.empty((2, 0), np.int64)
    active_indices = np.arange(len(points))
    for gap in range(1, len(points)):
        active_indices = active_indices[
            sort_keys[active_indices + gap] - sort_keys[active_indices] <= max_distance
        ]
        if not len(active_indices):
            break
        candidates = active_indices[
            np.bitwise_count(points[active_indices] ^ points[active_indices + gap])
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + gap])
            <= max_distance
        ]
        links = np.hstack(
            [links, fingerprints[[matches, matches + gap]].view(np.int64)]
        )
        if links.shape[1] > CONTRACTION_BATCH_SIZE:
            links = contract_to_stars(links)
    return contract_to_stars(links)
