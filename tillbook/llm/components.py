"""In-memory and distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least

from tillbook.llm.batches import ColumnArrays, map_batches, rebatch_by_group
from tillbook.sources.workspace import ScratchDir

EDGES_PER_BATCH = 500_000


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to the components in ``roots`` and return each node's new root (lowest node)."""
    while (unconnected := roots[src] != roots[dst]).any():
        src = roots[src[unconnected]]
        dst = roots[dst[unconnected]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the lowest ID in its component.

    Root nodes are omitted. Each iteration contracts the edges within each task into stars, then
    points each node at its root's root (pointer jumping). Edges are partitioned by their higher
    endpoint, so a huge component does not skew the partition that contains its root.
    """
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    stars = scratch.stage(_contract_edges(edges.select(endpoints)))
    while True:
        parents = stars.filter("home").select("node", "root").toDF("root", "next")
        joined = stars.join(parents, "root", "left")
        if (
            stars.filter("not home").isEmpty()
            and joined.filter("next is not null").isEmpty()
        ):
            return stars.select("node", "root")
        updated_edges = joined.select("node", coalesce("next", "root").alias("root"))
        stars = scratch.stage(_contract_edges(updated_edges), instead_of=stars)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges into stars, preserving connectivity.

    At most one row per node comes from the node's own partition; it is flagged as ``home``.
    """
    partitioned = (
        edges.filter("node != root").repartition("node").sortWithinPartitions("node")
    )
    return map_batches(
        partitioned, _build_star_edges, "node long, root long, home boolean"
    )


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    for batch in rebatch_by_group(batches, "node", min_rows=EDGES_PER_BATCH):
        endpoints = np.concatenate([batch["node"].to_numpy(), batch["root"].to_numpy()])
        node_ids, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(node_indices, 2)
        roots = merge_components(np.arange(len(node_ids)), src, dst)
        non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield {
            "node": node_ids[non_roots],
            "root": node_ids[roots[non_roots]],
            "home": np.isin(non_roots, src),
        }
