"""Near-duplicate embedding detection using a subspace pigeonhole join with no false negatives.

Each block of rotated coordinates is range-joined independently on a grid (see ``subspaces``). Full
vectors are fetched and verified only for the resulting candidates. A pair is verified in the first
block that generates it, so it is counted once without being materialized.

A dense cluster of near-duplicates would cause a skewed cell in every block. The vectors close to its
centre form a *core*, whose members are guaranteed to match each other. Links within a core are counted
directly, and its members are compared only with vectors outside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import bytes_to_matrix
from tieout.llm.groups import (
    find_duplicate_groups,
    local_connected_components,
    collapse_exact_duplicates,
)
from tieout.llm.subspaces import (
    SubspaceGrid,
    blocks_of,
    is_near_centre,
    rotate,
    unit_vectors,
)
from tieout.llm.tasks import Columns, map_batches, map_groups, prepare_session, take
from tieout.llm.tiles import TILE_KEYS, assign_tiles, split_tile
from tieout.operators.skew import size_aware_join
from tieout.sources.scratch import materialize

_CELL_KEYS = ("space", "block", "cell")
_MEMBER_SCHEMA = "space long, block int, cell long, node long, label long"
# Approximate sample size for estimating a dense cell's centre. The choice of centre does not affect the links.
_ROWS_PER_CENTRE = 64
_VALID_EMBEDDING_SQL = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    block_width: int = 8,
    cell_rows: int = 256,
    part_rows: int = 1_024,
) -> DataFrame:
    """Link ``embedding`` vectors that share a ``label`` and have a cosine similarity of at least ``min_cosine``.

    Similarity is computed in double precision. Returns one row per input row with ``vec_id``, ``n_links``
    (the number of linked rows), ``component_id`` (the minimum id in its connected component) and ``kept``
    (whether the row has that id).

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains a null
    or non-finite value. Vectors of different dimensions are never linked. Duplicate rows are linked to each
    other. ``component_id`` is null only if every id in the component is null.

    The grid targets ``cell_rows`` vectors per cell, and cells larger than ``part_rows`` are split into tiles.
    Neither these settings nor ``block_width`` affect the result.
    """
    search = _SimilaritySearch(min_cosine, block_width)
    digest = F.unhex(
        F.format_string(
            "%016x%016x",
            *[F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2)],
        )
    )
    rows = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        F.when(F.expr(_VALID_EMBEDDING_SQL), digest).alias("digest"),
    )
    nodes = _build_nodes(rows.filter(_VALID_EMBEDDING_SQL), cell_rows)

    core_links = _find_cores(nodes, search, part_rows)
    cell_members = _assign_cells(
        size_aware_join(
            nodes, core_links.selectExpr("u AS node", "v AS core"), ["node"], "left"
        ),
        search,
    )
    block_matches = map_groups(
        _tiles(cell_members, part_rows),
        [*_CELL_KEYS, *TILE_KEYS],
        search.range_join,
        _MEMBER_SCHEMA,
    )
    candidates = _tiles(materialize(block_matches.distinct(), "candidates"), part_rows)
    vectors = nodes.select(
        "node", "dimensions", "halvings", "copies", "coordinates", "embedding"
    )
    candidate_vectors = candidates.join(vectors, "node")
    verified_links = materialize(
        map_groups(
            candidate_vectors,
            [*_CELL_KEYS, *TILE_KEYS],
            search.verify,
            "u long, v long, links long",
        ),
        "links",
    )

    links = verified_links.union(core_links)
    degrees = links.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    groups = find_duplicate_groups(nodes, links.filter("u <> v").select("u", "v"))
    results_by_digest = groups.join(degrees, "node", "left").selectExpr(
        "digest", "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    return (
        size_aware_join(
            rows.select("vec_id", "digest"), results_by_digest, ["digest"], "left"
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _build_nodes(rows: DataFrame, cell_rows: int) -> DataFrame:
    """Deduplicate vectors, adding their rotated ``coordinates`` and a ``space`` id per label and dimension."""
    prepare_session(rows.sparkSession)
    with_dimensions = rows.withColumn("dimensions", F.size("embedding"))
    spaces = with_dimensions.groupBy("label", "dimensions").agg(
        F.expr(f"int(greatest(0, ceil(log2(count(*) / {cell_rows})))) AS halvings")
    )
    distinct_vectors = collapse_exact_duplicates(
        with_dimensions, "vec_id", ["label", "dimensions", "embedding"]
    )
    spaces_with_ids = spaces.withColumn("space", F.monotonically_increasing_id())
    nodes = size_aware_join(
        distinct_vectors, spaces_with_ids, ["label", "dimensions"]
    ).drop("label")
    return materialize(
        nodes.withColumn(
            "coordinates", F.arrow_udf(_compute_coordinates, "binary")("embedding")
        ),
        "vectors",
    )


def _compute_coordinates(embeddings: pa.Array) -> pa.Array:
    vectors = embeddings.to_numpy(zero_copy_only=False)
    lengths = embeddings.value_lengths().to_numpy()
    rotated = np.empty(len(vectors), object)
    for length in np.unique(lengths):
        rotated[lengths == length] = _matrix_to_bytes(
            rotate(np.stack(vectors[lengths == length]))
        )
    return pa.array(rotated, pa.binary())


def _matrix_to_bytes(matrix: np.ndarray) -> np.ndarray:
    return np.array([row.tobytes() for row in matrix], object)


def _assign_cells(nodes: DataFrame, search: _SimilaritySearch) -> DataFrame:
    """Assign nodes to grid cells. A node's ``label`` is its ``core``, or its node id if ``core`` is null."""
    label = F.coalesce("core", "node").alias("label")
    labelled_nodes = nodes.select(
        "space", "dimensions", "halvings", "node", label, "coordinates"
    )
    return map_batches(
        labelled_nodes,
        search.place,
        f"{_MEMBER_SCHEMA}, dimensions int, halvings int, coordinates binary",
    )


def _find_cores(
    nodes: DataFrame, search: _SimilaritySearch, part_rows: int
) -> DataFrame:
    """Return each core member ``u``, the core's minimum node ``v``, and the other members' row count as ``links``.

    Each vector is tested only against the centre of the densest cell it belongs to.
    """
    cell_members = _assign_cells(nodes.withColumn("core", F.lit(None)), search)
    cells = cell_members.groupBy(*_CELL_KEYS).agg(
        F.count("*").alias("size"), F.min("node").alias("crowd")
    )
    dense_cell_members = size_aware_join(
        cell_members, cells.filter(F.col("size") > part_rows), _CELL_KEYS
    )
    densest_cells = (
        dense_cell_members.groupBy("node")
        .agg(F.max(F.struct("size", "crowd")).alias("home"))
        .select("node", "home.*")
    )
    members = materialize(
        nodes.select("node", "dimensions", "copies", "coordinates").join(
            densest_cells, "node"
        ),
        "crowds",
    )
    sample = members.filter(
        F.pmod(F.xxhash64("coordinates"), "size") < _ROWS_PER_CENTRE
    )
    centres = map_groups(sample, ["crowd"], _median_centre, "crowd long, centre binary")
    near_centre = map_batches(
        size_aware_join(members, centres, ["crowd"]),
        search.central,
        "crowd long, u long, copies long",
    )
    cores = materialize(near_centre, "cores")
    totals = cores.groupBy("crowd").agg(
        F.min("u").alias("v"), F.sum("copies").alias("rows")
    )
    return size_aware_join(cores, totals, ["crowd"]).selectExpr(
        "u", "v", "rows - copies AS links"
    )


def _median_centre(crowd: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a cluster's centre with the coordinate-wise median, which is robust to outliers in its cell."""
    median = np.median(
        bytes_to_matrix(crowd["coordinates"], np.int16), axis=0, keepdims=True
    )
    return crowd["crowd"][:1], _matrix_to_bytes(median.astype(np.int16))


def _tiles(members: DataFrame, part_rows: int) -> DataFrame:
    return assign_tiles(members, _CELL_KEYS, part_rows, label="nullif(label, node)")


@dataclass(frozen=True)
class _SimilaritySearch:
    """The steps of the similarity search that run on executors."""

    min_cosine: float
    block_width: int

    def place(self, batches: Iterator[Columns]) -> Iterator[tuple]:
        """Assign each block of each vector to its grid cells."""
        for batch in batches:
            for dimensions, halvings in set(
                zip(batch["dimensions"], batch["halvings"])
            ):
                group = take(
                    batch,
                    (batch["dimensions"] == dimensions)
                    & (batch["halvings"] == halvings),
                )
                points = bytes_to_matrix(group["coordinates"], np.int16)
                for block_id, block in enumerate(self._blocks(group)):
                    row_indices, cells = block.cells(
                        points[:, block.columns].astype(float)
                    )
                    members = take(group, row_indices)
                    block_coordinates = _matrix_to_bytes(points[:, block.columns])[
                        row_indices
                    ]
                    member_columns = (
                        members["space"],
                        np.full(len(row_indices), block_id),
                        cells,
                        members["node"],
                        members["label"],
                    )
                    yield *member_columns, members["dimensions"], members[
                        "halvings"
                    ], block_coordinates

    def central(self, batches: Iterator[Columns]) -> Iterator[list[np.ndarray]]:
        """Yield the members of each cluster that are close enough to its centre to form the core."""
        for batch in batches:
            for dimensions in set(batch["dimensions"]):
                group = take(batch, batch["dimensions"] == dimensions)
                points, centres = (
                    bytes_to_matrix(group[name], np.int16)
                    for name in ("coordinates", "centre")
                )
                in_core = is_near_centre(points, centres, self.min_cosine)
                yield [group[name][in_core] for name in ("crowd", "node", "copies")]

    def range_join(self, tile: Columns) -> list[np.ndarray]:
        """Return the tile members that are within range of another member in this block."""
        left, right, pair_mask = split_tile(tile)
        points = bytes_to_matrix(tile["coordinates"], np.int16).astype(float)
        matches = pair_mask & self._blocks(tile)[tile["block"][0]].pairs_in(
            tile["cell"][0], points[left], points[right]
        )
        member_indices = np.union1d(
            left[matches.any(axis=1)], right[matches.any(axis=0)]
        )
        return [tile[name][member_indices] for name in (*_CELL_KEYS, "node", "label")]

    def verify(self, tile: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each linked node in a tile, the minimum node of its local component, and its linked row count."""
        tile = take(tile, np.argsort(tile["node"]))
        left, right, linked = split_tile(tile)
        points = bytes_to_matrix(tile["coordinates"], np.int16).astype(float)
        *previous_blocks, block = self._blocks(tile)[: tile["block"][0] + 1]
        linked &= block.pairs_in(
            tile["cell"][0], points[left, block.columns], points[right, block.columns]
        )
        for previous in previous_blocks:
            if linked.any():
                linked &= ~previous.close(
                    points[left, previous.columns], points[right, previous.columns]
                )
        if linked.any():
            normalised = unit_vectors(np.stack(tile["embedding"]))
            linked &= normalised[left] @ normalised[right].T >= self.min_cosine
        pair_indices = np.nonzero(linked)
        u = left[pair_indices[0]]
        v = right[pair_indices[1]]
        size = len(points)
        links = (
            np.bincount(u, tile["copies"][v], size)
            + np.bincount(v, tile["copies"][u], size)
        ).astype(np.int64)
        return (
            tile["node"][links > 0],
            tile["node"][local_connected_components(size, u, v)][links > 0],
            links[links > 0],
        )

    def _blocks(self, rows: Columns) -> tuple[SubspaceGrid, ...]:
        return blocks_of(
            int(rows["dimensions"][0]),
            self.block_width,
            self.min_cosine,
            int(rows["halvings"][0]),
        )
