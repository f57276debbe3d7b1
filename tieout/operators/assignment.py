"""Distributed one-to-one matching of ranked candidate pairs, equivalent to sequential greedy matching."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.frames import union_all
from tieout.operators.graph import connected_components
from tieout.operators.ordered import with_running_aggregates
from tieout.operators.skew import lookup_join, size_aware_join
from tieout.sources.scratch import materialize, materialize_with_count

ID_COLUMNS = ("id_a", "id_b")

# Maximum number of candidates from one connected component that a task processes at a time.
MAX_CANDIDATES_PER_TASK = 1_000_000


def greedy_matching(
    candidates: DataFrame,
    rank: Sequence[str],
    task_limit: int = MAX_CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return the candidates that share neither ``id_a`` nor ``id_b`` with a better-ranked accepted candidate.

    Each iteration accepts guaranteed matches and removes the candidates that conflict with them. Normally
    it accepts mutual best pairs, but this makes little progress on long chains of conflicts. In that case
    the candidates are split into connected components, which are processed in parallel, each in rank
    order. A component larger than ``task_limit`` contributes only its top candidates, and the remainder
    is deferred to the next iteration, so no candidate is skipped. The ``rank`` columns must order the
    candidates without ties.
    """
    remaining, count = materialize_with_count(candidates, "candidates")
    accepted = [remaining.where("false")]
    stalled = False
    while count:
        if stalled:
            matches = _walk_groups(
                _top_candidates_per_component(remaining, count, rank, task_limit), rank
            )
        else:
            matches = _find_mutual_best_pairs(remaining, rank)
        accepted.append(materialize(matches.select(candidates.columns), "accepted"))
        for id_col in ID_COLUMNS:
            remaining = size_aware_join(
                remaining, accepted[-1].select(id_col), [id_col], "left_anti"
            )
        remaining, remaining_count = materialize_with_count(remaining, "candidates")
        count, stalled = remaining_count, 2 * remaining_count > count
    return union_all(accepted).select(candidates.columns)


def find_mutual_best_groups(
    candidates: DataFrame, cost_columns: Sequence[str]
) -> DataFrame:
    """Return the ``side``, ``id`` and group key (``crowd``) of each member of a mutual best group.

    In such a group, each member's best matches are exactly the members on the other side. Unlike a rank,
    ``cost_columns`` may tie. Members on one side share the same best matches, so these identify the group,
    and counts verify that it is a complete bipartite graph with no best matches outside it.
    """
    edges = materialize(
        candidates.select(*ID_COLUMNS, F.struct(*cost_columns).alias("merit")),
        "candidates",
    )
    best = {}
    for id_col, other_col in (ID_COLUMNS, ID_COLUMNS[::-1]):
        tie_aggs = [
            F.count("*").alias(f"ties_of_{id_col}"),
            F.min(other_col).alias(f"first_{other_col}"),
        ]
        ties = edges.groupBy(id_col, "merit").agg(*tie_aggs)
        best[id_col] = (
            ties.groupBy(id_col)
            .agg(F.min(F.struct(*ties.columns[1:])).alias("best"))
            .select(id_col, "best.*")
        )
    for id_col in ID_COLUMNS:
        edges = size_aware_join(edges, best[id_col], [id_col, "merit"])
    mutual_edges = edges.withColumn(
        "crowd",
        F.to_json(F.struct("first_id_a", "first_id_b", "ties_of_id_a", "ties_of_id_b")),
    )
    group_sizes = mutual_edges.groupBy("crowd", "ties_of_id_a", "ties_of_id_b").agg(
        F.count("*").alias("links"),
        *[F.count_distinct(id_col).alias(id_col) for id_col in ID_COLUMNS],
    )
    complete = group_sizes.where(
        "id_a = ties_of_id_b AND id_b = ties_of_id_a AND links = id_a * id_b"
    ).select("crowd")
    members = mutual_edges.selectExpr(
        "crowd", "explode(map('a', id_a, 'b', id_b)) AS (side, id)"
    ).distinct()
    return members.join(complete, "crowd")


def _find_mutual_best_pairs(candidates: DataFrame, rank: Sequence[str]) -> DataFrame:
    sort_struct = F.struct(
        *rank, *[name for name in candidates.columns if name not in rank]
    )
    endpoints = candidates.select(
        sort_struct.alias("candidate"),
        F.posexplode(F.array(*ID_COLUMNS)).alias("side", "id"),
    )
    best_per_endpoint = endpoints.groupBy("side", "id").agg(
        F.min("candidate").alias("candidate")
    )
    return (
        best_per_endpoint.groupBy("candidate")
        .count()
        .where("count = 2")
        .select("candidate.*")
    )


def _top_candidates_per_component(
    candidates: DataFrame, size: int, rank: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` candidates in each connected ``component``.

    Lower-ranked candidates cannot affect whether these are matched. ``size`` is the input row count.
    Endpoints are hashed to numeric node ids; a collision would only merge two components into one task.
    """
    edges = candidates.withColumns(
        {
            node: F.xxhash64(F.lit(id_col), id_col)
            for node, id_col in zip("uv", ID_COLUMNS)
        }
    )
    components = connected_components(edges.select("u", "v")).withColumnRenamed(
        "node", "u"
    )
    grouped = lookup_join(edges, components, ["u"], size=2 * size).withColumn(
        "place", F.lit(1)
    )
    ranked = with_running_aggregates(grouped, ["component"], rank, sums=["place"])
    return ranked.where(F.col("running_place") <= limit).select(
        *candidates.columns, "component"
    )


def _walk_groups(grouped: DataFrame, rank: Sequence[str]) -> DataFrame:
    def match_component(component: pd.DataFrame) -> pd.DataFrame:
        ranked = component.sort_values(list(rank))
        matched_a = set()
        matched_b = set()
        accepted_indices = []
        for index, a, b in zip(ranked.index, ranked["id_a"], ranked["id_b"]):
            if a not in matched_a and b not in matched_b:
                matched_a.add(a)
                matched_b.add(b)
                accepted_indices.append(index)
        return ranked.loc[accepted_indices]

    return grouped.groupBy("component").applyInPandas(match_component, grouped.schema)
