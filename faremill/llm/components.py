"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faremill.llm.corpus import join_staged, stage_to_parquet
from faremill.llm.tasks import Columns, map_batches

LINK_SCHEMA = "node long, parent long"
CONTRACTION_BATCH_SIZE = 2**20


def find_connected_components(
    edges: DataFrame, links_at_once: int = CONTRACTION_BATCH_SIZE
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each iteration contracts every partition's edges into stars, then repoints each edge to its grandparent
    (pointer jumping), which at least halves path lengths. Edges are partitioned by `node` rather than `parent`,
    so the root of a very large component does not cause skew.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        stars = stage_to_parquet(
            map_batches(
                partitioned,
                lambda batches: _contract_partition(batches, links_at_once),
                LINK_SCHEMA,
            ),
            "stars",
        )
        parents = stars.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("last")
        )
        parents = stage_to_parquet(parents, "parents")
        grandparents = join_staged(
            stars,
            parents.selectExpr("node AS parent", "root"),
            ["parent"],
            "node",
            "left",
        )
        if (
            parents.filter("root != last").isEmpty()
            and grandparents.filter("root IS NOT NULL").isEmpty()
        ):
            return parents.drop("last")
        edges = grandparents.select(
            "node", F.coalesce("root", "parent").alias("parent")
        )


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _contract_partition(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[Columns]:
    buffer = [np.empty((2, 0), np.int64)]
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) >= links_at_once:
            yield contract_to_stars(np.hstack(buffer))
            # Carry over the last edge: its node may have more parents in the next batch, which must stay connected.
            buffer = [buffer[-1][:, -1:]]
    yield contract_to_stars(np.hstack(buffer))
