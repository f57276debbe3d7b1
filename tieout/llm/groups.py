"""Building duplicate groups from similarity links between distinct contents.

Exact duplicates are collapsed before any search, so any number of copies becomes a single node. A node
table has a ``node`` id, the content ``digest``, the number of ``copies`` and their minimum id, ``first_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.graph import connected_components
from tieout.operators.skew import size_aware_join
from tieout.sources.scratch import materialize


def collapse_exact_duplicates(
    df: DataFrame, id_column: str, content_columns: Sequence[str]
) -> DataFrame:
    """Return one node per ``digest``, keeping ``content_columns``.

    Materialize the result, since node ids may change if it is recomputed.
    """
    deduplicated = df.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(id_column).alias("first_id"),
        *[F.first(name).alias(name) for name in content_columns],
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def find_duplicate_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the nodes with duplicates or ``links`` ``(u, v)``, with their group's minimum id as ``component_id``.

    ``leads`` is true for exactly one node per group, which has that id. Null ids sort last.
    """
    labelled_nodes = nodes.select("node", "digest", "copies", "first_id").join(
        connected_components(links), "node", "left"
    )
    duplicate_nodes = labelled_nodes.filter("component IS NOT NULL OR copies > 1")
    members = materialize(
        duplicate_nodes.withColumn("component", F.coalesce("component", "node")),
        "members",
    )
    sort_key = F.expr("struct(first_id IS NULL AS unnamed, first_id, digest)")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return size_aware_join(members, representatives, ["component"]).selectExpr(
        "node",
        "digest",
        "copies",
        "leader.first_id AS component_id",
        "digest = leader.digest AS leads",
    )


def local_connected_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum index in its component, given edges ``(left, right)``. Runs within a task."""
    roots = np.arange(node_count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
