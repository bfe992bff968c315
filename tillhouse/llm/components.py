"""Connected components of an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.sources.folders import materialise, materialise_result

# A task needs about 100 MB and one second to process this many edges.
LINKS_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the materialised edges ``(a, b)`` with its ``component``, and materialise the result.

    A component is identified by one of its nodes. Each partition first contracts its edges to local roots, then
    roots that share a node are merged using joins.
    """
    return materialise_result(
        edges.sparkSession, lambda: _merge_components(edges), "components"
    )


def _merge_components(edges: DataFrame) -> DataFrame:
    contract_partition = partial(_contract_edges, at_once=LINKS_PER_TASK)
    local_roots = materialise(
        edges.mapInArrow(contract_partition, "node long, root long"), "roots"
    )
    min_roots = materialise(
        local_roots.groupBy("node").agg(F.min("root").alias("least")), "nodes"
    )
    root_edges = (
        local_roots.join(min_roots, "node")
        .filter("root != least")
        .selectExpr("root AS a", "least AS b")
    )
    root_components = connected_components(root_edges).withColumnRenamed(
        "node", "least"
    )
    return lookup(min_roots, root_components, "least", "node").select(
        "node", F.coalesce("component", "least").alias("component")
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on chunks of about ``at_once`` edges to bound memory use regardless of partition size."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= at_once:
            yield _union_find(buffer)
            buffer, num_edges = [], 0
    yield _union_find(buffer)


def _union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Find each node's root by repeatedly attaching roots to their smallest adjacent root and compressing paths."""
    endpoints = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *(np.stack([batch["a"], batch["b"]]) for batch in batches),
        ]
    )
    nodes, edges = np.unique(endpoints.ravel(), return_inverse=True)
    edges = edges.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
