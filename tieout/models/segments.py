"""K-means segmentation of clients by their distribution of break types."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.draws import uniform
from tieout.sources.scratch import materialize

PROFILE_KINDS = ("date", "amount", "client", "card", "merchant")
SHARES = [f"{kind}_share" for kind in PROFILE_KINDS]

Centres = list[list[float]]


def break_profiles(reconciled: DataFrame, min_breaks: int = 3) -> DataFrame:
    """Return the share of each break type for clients with at least ``min_breaks`` single-field breaks."""
    statuses = [f"{kind.upper()}_BREAK" for kind in PROFILE_KINDS]
    breaks = reconciled.filter(
        F.col("client_id_a").isNotNull() & F.col("status").isin(statuses)
    )
    shares = [
        F.expr(f"count_if(status = '{status}') / count(*) AS {name}")
        for status, name in zip(statuses, SHARES)
    ]
    profiles = breaks.groupBy(F.col("client_id_a").alias("client_id")).agg(
        F.count("*").alias("breaks"), *shares
    )
    return profiles.filter(F.col("breaks") >= min_breaks)


def client_segments(
    reconciled: DataFrame, num_segments: int = 4, seed: int = 42
) -> DataFrame:
    """Return ``break_profiles`` with a k-means ``segment`` and the ``distance`` to its centroid.

    Segments are numbered from 1 in order of their smallest client id.
    """
    profiles = materialize(break_profiles(reconciled), "break-profiles")
    assigned = _assign_clusters(
        profiles, SHARES, [best_centres(profiles, SHARES, num_segments, seed)]
    )
    clusters = (
        assigned.groupBy("cluster")
        .agg(F.min("client_id").alias("least"), _mean(SHARES))
        .collect()
    )
    segments_by_cluster = {
        row.cluster: {"segment": segment_id, "mean": row.mean}
        for segment_id, row in enumerate(
            sorted(clusters, key=lambda row: row.least), start=1
        )
    }
    segment_lookup = _json_literal(
        segments_by_cluster, "map<string, struct<segment: int, mean: array<double>>>"
    )
    return assigned.withColumn(
        "own", segment_lookup[F.col("cluster").cast("string")]
    ).selectExpr(
        *profiles.columns,
        "own.segment",
        f"sqrt({_squared_distance_sql(SHARES, 'own.mean')}) AS distance",
    )


def best_centres(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int,
    num_runs: int = 48,
    max_iterations: int = 30,
) -> Centres:
    """Return the ``k`` centroids of the lowest-cost k-means run, or fewer if there are fewer distinct points.

    A single run often converges to a poor local optimum, and MLlib would need a series of jobs per run.
    Here all runs share one aggregation per iteration, and only per-cluster results are collected.
    """
    runs = _init_kmeans_plus_plus(points, features, k, seed, num_runs)
    best_run, best_cost = runs[0], float("inf")
    for _ in range(max_iterations if best_run else 0):
        clusters = (
            _assign_clusters(points, features, runs)
            .groupBy("run", "cluster")
            .agg(_mean(features), _deterministic_sum("miss").alias("cost"))
        )
        by_run = [[] for _ in runs]
        for row in sorted(clusters.collect()):
            by_run[row.run].append(row)
        # Discard runs that have an empty cluster.
        costs = {
            run: sum(row.cost for row in rows)
            for run, rows in enumerate(by_run)
            if len(rows) == len(runs[run])
        }
        best_index = min(costs, key=costs.get, default=None)
        if best_index is None or costs[best_index] >= 0.999 * best_cost:
            break
        best_run = runs[best_index]
        best_cost = costs[best_index]
        runs = [[row.mean for row in by_run[run]] for run in costs]
    return best_run


def _init_kmeans_plus_plus(
    points: DataFrame, features: Sequence[str], k: int, seed: int, num_runs: int
) -> list[Centres]:
    """Seed each run with k-means++, sampling points weighted by squared distance to the nearest centroid."""
    runs = [[] for _ in range(num_runs)]
    for index in range(k):
        candidates = (
            _assign_clusters(points, features, runs)
            .withColumn("miss", F.expr("coalesce(miss, 1)"))
            .filter("miss > 0")
        )
        sampling_key = -F.log1p(
            -uniform(seed, f"centre {index}", "run", *points.columns)
        ) / F.col("miss")
        for run, centroid in (
            candidates.groupBy("run")
            .agg(F.min_by(F.array(*features), sampling_key))
            .collect()
        ):
            runs[run].append(centroid)
    return runs


def _assign_clusters(
    points: DataFrame, features: Sequence[str], runs: list[Centres]
) -> DataFrame:
    """Return one row per point and ``run``, with the nearest ``cluster`` and its squared distance (``miss``)."""
    per_run = points.select(
        "*",
        F.posexplode(_json_literal(runs, "array<array<array<double>>>")).alias(
            "run", "centres"
        ),
    )
    distances = per_run.withColumn(
        "misses",
        F.expr(f"transform(centres, c -> {_squared_distance_sql(features, 'c')})"),
    )
    return distances.selectExpr(
        *points.columns,
        "run",
        "array_min(misses) AS miss",
        "array_position(misses, array_min(misses)) AS cluster",
    )


def _squared_distance_sql(features: Sequence[str], centroid: str) -> str:
    return " + ".join(
        f"pow({name} - {centroid}[{axis}], 2)" for axis, name in enumerate(features)
    )


def _deterministic_sum(column: str) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.expr(f"double(sum(CAST({column} AS decimal(20,15))))")


def _mean(features: Sequence[str]) -> Column:
    return F.array(
        *[_deterministic_sum(name) / F.count("*") for name in features]
    ).alias("mean")


def _json_literal(value: list | dict, sql_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), sql_type)
