"""Distributed traversal of linked lists of arbitrary length."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import union_all
from marketlake.storage.scratch import materialize

_STRIDE = 4


def reachable_nodes(
    edges: DataFrame, start_nodes: DataFrame, longest: int
) -> DataFrame:
    """Return the distinct `node`s reachable from `start_nodes` via `edges`, including the start nodes.

    `edges` has at most one `successor` per `node`; paths may merge or contain cycles. `longest` is an upper bound
    on the number of nodes in a single path.

    Uses pointer jumping: each iteration quadruples the span of every edge and the traversed length of every
    path. A chain of a million nodes takes ten iterations, each distributed across the cluster.
    """
    # Rows with an `origin` are edges from `origin` to `node`; rows with a null `origin` mark `node` as visited.
    state = union_all(
        [
            edges.dropna().selectExpr("node AS origin", "successor AS node"),
            start_nodes.select("node"),
        ]
    )
    traversed_length = 1
    while traversed_length < longest:
        state = materialize(_extend_paths(state), "chain-walk")
        traversed_length *= _STRIDE
    return state.filter("origin IS NULL").select("node").distinct()


def _extend_paths(state: DataFrame) -> DataFrame:
    edges = state.filter("origin IS NOT NULL")
    hop_cols = ["node"]
    for hop in range(1, _STRIDE):
        state = state.join(
            edges.selectExpr(f"origin AS {hop_cols[-1]}", f"node AS stop_{hop}"),
            hop_cols[-1],
            "left",
        )
        # Drop edges that extend past the end of their chain, since later iterations cannot use them.
        state = state.filter(f"origin IS NULL OR stop_{hop} IS NOT NULL")
        hop_cols.append(f"stop_{hop}")
    next_nodes_expr = (
        f"if(origin IS NULL, array({', '.join(hop_cols)}), array({hop_cols[-1]}))"
    )
    return (
        state.selectExpr("origin", f"explode({next_nodes_expr}) AS node")
        .filter("node IS NOT NULL")
        .distinct()
    )
