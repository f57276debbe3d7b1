"""Tiled pairwise comparison within buckets that may be too large for a single task.

An oversized bucket is hash-partitioned into parts, and each pair of parts forms one tile, so every pair
of members is compared exactly once. Members with the same ``label`` are already in the same cluster and
need no comparison. Tiles return results per member and never emit the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.tasks import Columns
from tieout.operators.skew import size_aware_join

TILE_KEYS = ("low_part", "high_part")


def assign_tiles(
    members: DataFrame,
    bucket_keys: Sequence[str],
    rows_per_part: int,
    label: str = "label",
) -> DataFrame:
    """Assign each ``node`` in a bucket to a ``part`` and replicate it to that part's tiles, keyed by ``TILE_KEYS``.

    A bucket with a single label has no tiles. In an oversized bucket, the most frequent label gets
    dedicated parts, which are never paired with each other. ``label`` is a SQL expression. It may be null
    for members whose label is unique, which allows them to be counted map-side before the shuffle.
    """
    label_counts = members.groupBy(*bucket_keys, F.expr(label).alias("label")).count()
    labelled_count = F.expr("IF(label IS NULL, 0, count)")
    bucket_stats = label_counts.groupBy(*bucket_keys).agg(
        F.sum("count").alias("size"),
        F.max(labelled_count).alias("most"),
        F.max_by("label", labelled_count).alias("commonest"),
    )
    bucket_layouts = bucket_stats.filter("size > greatest(most, 1)").selectExpr(
        *bucket_keys,
        f"IF(size > {rows_per_part}, commonest, NULL) AS commonest",
        f"ceil((size - most) / {rows_per_part}) AS parts",
        f"IF(size > {rows_per_part}, ceil(most / {rows_per_part}), 0) AS settled_parts",
    )
    has_dominant_label = f"{label} = commonest"
    part_expr = f"IF({has_dominant_label}, parts + pmod(xxhash64(node), settled_parts), pmod(xxhash64(node), parts))"
    partners_expr = (
        f"sequence(0, parts + IF({has_dominant_label}, 0, settled_parts) - 1)"
    )
    return (
        size_aware_join(members, bucket_layouts, bucket_keys)
        .selectExpr(
            *members.columns,
            f"{part_expr} AS part",
            f"explode({partners_expr}) AS partner",
        )
        .withColumns(
            {
                "low_part": F.least("part", "partner"),
                "high_part": F.greatest("part", "partner"),
            }
        )
        .drop("partner")
    )


def split_tile(tile: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two parts and a mask selecting each pair with different labels once."""
    left, right = (np.flatnonzero(tile["part"] == tile[key]) for key in TILE_KEYS)
    is_unique_pair = (left[:, None] < right) | (
        tile["low_part"][0] != tile["high_part"][0]
    )
    return (
        left,
        right,
        is_unique_pair & (tile["label"][left, None] != tile["label"][right]),
    )
