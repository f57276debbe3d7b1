"""Subspace partitioning for vector similarity search: blocks of rotated coordinates, each with a grid.

Unit vectors with cosine similarity at least t are within a squared distance of 2 (1 - t). If that bound
is split across coordinate blocks in proportion to their width, at least one block stays within its own
bound. A random rotation is applied first so that all blocks are about equally selective.

Coordinates are quantised to integers so that every task makes exactly the same decision for a pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np

from tieout.llm.arrays import parent_indices, concat_ranges

_QUANTISATION_SCALE = 1 << 14


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, scaling by a power of two first to avoid overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Normalise and rotate vectors of the same dimension, then quantise them to integer coordinates."""
    return np.rint(
        _QUANTISATION_SCALE
        * unit_vectors(vectors)
        @ _random_rotation_matrix(vectors.shape[1])
    ).astype(np.int16)


def is_near_centre(
    points: np.ndarray, centres: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return whether each point is within half the match distance of its centre, allowing for rounding error.

    By the triangle inequality, any two such points with the same centre match.
    """
    radius = (
        _QUANTISATION_SCALE * math.sqrt(2 * (1 - min_cosine)) / 2
        - math.sqrt(points.shape[1]) / 2
        - 1
    )
    return np.linalg.norm(points.astype(float) - centres, axis=1) <= radius


@cache
def _random_rotation_matrix(dimensions: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(0).standard_normal((dimensions, dimensions))
    )
    return q * np.sign(r.diagonal())


@dataclass(frozen=True)
class SubspaceGrid:
    """A grid over the coordinates in ``columns``, with ``reach`` as the maximum pair distance in that subspace.

    A pair is assigned to the cell containing its midpoint, which is within half of ``reach`` of both points.
    ``edges`` holds the cell boundaries along each axis.
    """

    columns: slice
    reach: float
    edges: tuple[np.ndarray, ...]

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and cell ids for every cell that could contain the midpoint of a point's pair."""
        rows, cell_ids, sq_distances = (
            np.arange(len(points)),
            np.zeros(len(points), np.int64),
            np.zeros(len(points)),
        )
        radius = self.reach / 2 + 1
        for axis, edges in enumerate(self.edges):
            first_bin, last_bin = (
                np.searchsorted(edges, points[rows, axis] + offset, "right") - 1
                for offset in (-radius, radius)
            )
            parents = parent_indices(last_bin - first_bin + 1)
            bins = concat_ranges(first_bin, last_bin - first_bin + 1)
            values = points[rows[parents], axis]
            sq_distances = (
                sq_distances[parents]
                + (values - np.clip(values, edges[bins], edges[bins + 1])) ** 2
            )
            in_range = sq_distances <= radius**2
            rows, cell_ids, sq_distances = (
                rows[parents][in_range],
                (cell_ids[parents] * (len(edges) - 1) + bins)[in_range],
                sq_distances[in_range],
            )
        return rows, cell_ids

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the point pairs that are within this subspace's distance threshold."""
        sq_norm_sums = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
        return sq_norm_sums - 2 * left @ right.T <= self.reach**2

    def pairs_in(self, cell_id: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the point pairs that are within the threshold and have their midpoint in the cell."""
        pair_mask = self.close(left, right)
        bins = np.unravel_index(cell_id, [len(edges) - 1 for edges in self.edges])
        for axis, (edges, bin_index) in enumerate(zip(self.edges, bins)):
            if len(edges) > 2:
                pair_mask &= (
                    left[:, axis, None] >= 2 * edges[bin_index] - right[:, axis]
                )
                pair_mask &= (
                    left[:, axis, None] < 2 * edges[bin_index + 1] - right[:, axis]
                )
        return pair_mask


@cache
def blocks_of(
    dimensions: int, width: int, min_cosine: float, halvings: int
) -> tuple[SubspaceGrid, ...]:
    """Build a grid of up to ``2 ** halvings`` roughly equiprobable cells for each block of ``width`` coordinates.

    Bins are never much narrower than the distance threshold, which would replicate a point to too many cells.
    """
    distribution = NormalDist(0, _QUANTISATION_SCALE / math.sqrt(dimensions))
    grids = []
    for start in range(0, dimensions, width):
        num_axes = min(width, dimensions - start)
        rounding_margin = math.sqrt(num_axes) + 1
        max_distance = (
            _QUANTISATION_SCALE
            * math.sqrt(2 * (1 - min_cosine) * num_axes / dimensions)
            + rounding_margin
        )
        max_bins = max(1, int(1 / (distribution.pdf(0) * max_distance)))
        bins_per_axis = [
            min(max_bins, 2 ** len(range(axis, halvings, num_axes)))
            for axis in range(num_axes)
        ]
        edges = tuple(
            np.rint([-np.inf, *distribution.quantiles(num_bins), np.inf])
            for num_bins in bins_per_axis
        )
        grids.append(SubspaceGrid(slice(start, start + num_axes), max_distance, edges))
    return tuple(grids)
