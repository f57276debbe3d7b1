"""Iterative graph algorithms that need only a logarithmic number of iterations.

Each iteration is checkpointed to the shared directory, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.frames import explode_structs, make_struct
from tieout.operators.skew import lookup_join
from tieout.sources.scratch import materialize_with_count

_ORDERED_PASSES = 2


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the end of its chain, given one ``target`` link per node.

    Returns ``node``, the ``last`` node reached and the number of ``hops``; the latter two are null if
    the chain never terminates. Uses pointer jumping, which doubles the distance covered per iteration.
    Once an iteration resolves no new nodes, all remaining nodes are in a cycle or lead into one.
    """
    state, node_count = materialize_with_count(
        links.selectExpr("node", "target", "1L AS hops", "false AS ended"), "links"
    )
    prev_active_count = None
    while True:
        successors = state.selectExpr(
            "node AS via", "struct(target, hops, ended) AS ahead"
        )
        active = state.filter("NOT ended").withColumnRenamed("target", "via")
        advanced = lookup_join(
            active, successors, ["via"], "left", size=node_count
        ).selectExpr(
            "node",
            "coalesce(ahead.target, via) AS target",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.ended, true) AS ended",
        )
        state, active_count = materialize_with_count(
            state.filter("ended").unionByName(advanced), "links", "NOT ended"
        )
        if active_count in (0, prev_active_count):
            return state.selectExpr(
                "node",
                "IF(ended, target, NULL) AS last",
                "IF(ended, hops, NULL) AS hops",
            )
        prev_active_count = active_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(u, v)`` with a representative of its ``component``.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours, then
    contracts nodes that share a label. Reseeding the hash each time shrinks the graph by a constant
    factor on average, for any topology (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The first iterations rank by node id instead, which contracts a star centred on
    its minimum node in one step. The labels are then composed from the last iteration back to the first.
    """
    label_history = []
    edge_count = None
    while edge_count != 0:
        labels, node_count = materialize_with_count(
            _label_by_min_neighbour(edges, seed=len(label_history)), "labels"
        )
        label_history.append((labels, node_count))
        for endpoint in ("u", "v"):
            labelled = lookup_join(
                edges, labels.toDF(endpoint, "label"), [endpoint], size=node_count
            )
            edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
        contracted = (
            edges.filter("u <> v")
            .selectExpr("least(u, v) AS u", "greatest(u, v) AS v")
            .distinct()
        )
        edges, edge_count = materialize_with_count(contracted, "edges")
    components, lookup_size = label_history.pop()
    for labels, node_count in reversed(label_history):
        composed = lookup_join(
            labels,
            components.toDF("component", "merged"),
            ["component"],
            "left",
            size=lookup_size,
        )
        components = composed.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
        lookup_size = node_count
    return components


def explode_edge_directions() -> Column:
    """Explode an edge ``(u, v)`` into one ``(node, neighbour)`` row per direction."""
    u, v = F.col("u"), F.col("v")
    return explode_structs(
        [make_struct(node=u, neighbour=v), make_struct(node=v, neighbour=u)]
    )


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def rank_sql(node: str) -> str:
        return node if seed < _ORDERED_PASSES else f"xxhash64({seed}, {node})"

    min_neighbour = F.expr(f"min_by(neighbour, {rank_sql('neighbour')}) AS best")
    per_node = (
        edges.select(explode_edge_directions()).groupBy("node").agg(min_neighbour)
    )
    return per_node.selectExpr(
        "node", f"IF({rank_sql('best')} < {rank_sql('node')}, best, node) AS component"
    )
