"""Connected components of a document graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtally.llm.tasks import Batches
from gridtally.operators.components import connected_components
from gridtally.sources.workspace import materialize

# Approximate number of edges a task holds in memory at a time.
_BLOCK_LINKS = 1 << 20


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a 2 x N edge array to one edge from each node to its component's smallest node."""
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each integer ``node`` to ``root``, the smallest ID in its component. Roots are omitted.

    Each task first contracts blocks of edges to stars locally, so the global passes only need to
    resolve paths that cross blocks.
    """

    def contract_partition(batches: Batches) -> Batches:
        block: list[np.ndarray] = []
        for batch in batches:
            block.append(
                np.array([column.to_numpy() for column in batch.columns], np.int64)
            )
            if sum(chunk.shape[1] for chunk in block) >= _BLOCK_LINKS:
                yield _contract_to_stars(np.hstack(block))
                block = []
        if block:
            yield _contract_to_stars(np.hstack(block))

    edges = materialize(edges, "links")
    blocks = edges.coalesce(1 + edges.count() // _BLOCK_LINKS)
    return connected_components(
        blocks.mapInArrow(contract_partition, "node long, root long")
    )
