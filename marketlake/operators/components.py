"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). In this module, every edge points
from a `node` to a smaller `parent`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from marketlake.operators.joins import lookup_join
from marketlake.storage.scratch import materialize


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, chunk_size: int = 1_000_000
) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component`, identified by its smallest node.

    The iteration count grows with the logarithm of the graph size rather than with its longest path. Neighbours
    are only aggregated with `min`, so even a node with a third of all edges is not a bottleneck. Before each
    iteration, every task merges components locally in chunks of about `chunk_size` edges, and leaves are pruned
    to inherit their parent's label at the end. The graph therefore keeps shrinking until it fits in one chunk.
    """
    edges = df.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    pruned_leaves = []
    while True:
        edges = materialize(edges.distinct(), "edges")
        num_chunks = max(1, math.ceil(edges.count() / chunk_size))
        edges = materialize(
            _merge_within_chunks(edges.coalesce(num_chunks), chunk_size), "components"
        )
        unconverged_nodes = _find_unconverged_nodes(edges)
        if num_chunks == 1 or unconverged_nodes.isEmpty():
            break
        edges = materialize(lookup_join(edges, unconverged_nodes, ["node"]), "leaves")
        pruned_leaves.append(edges.filter("unsettled IS NULL"))
        edges = _small_star(_large_star(edges.filter("unsettled")))

    for leaves in reversed(pruned_leaves):
        labels = edges.selectExpr("node AS parent", "parent AS root")
        labelled = lookup_join(leaves, labels, ["parent"]).selectExpr(
            "node", "coalesce(root, parent) AS parent"
        )
        edges = materialize(edges.unionByName(labelled), "labels")
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    return lookup_join(edges, min_parents, ["parent"]).selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return lookup_join(edges, min_parents, ["node"]).selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and another edge. If there are none, every parent is a component root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
    )


def _merge_within_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Reduce each chunk of edges to one star per local component, like a map-side combiner."""

    def build_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "parent") for batch in chunk]
        )
        node_ids = pc.unique(endpoints).sort()
        src, dst = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
        root = np.arange(len(node_ids))
        while (roots_differ := root[src] != root[dst]).any():
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(node_ids)))
        return pa.record_batch(
            {"node": node_ids.take(children), "parent": node_ids.take(root[children])}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield build_stars(chunk)
                chunk = []
        if chunk:
            yield build_stars(chunk)

    return edges.mapInArrow(merge_partition, edges.schema.toNullable())
