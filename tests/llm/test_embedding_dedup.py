"""Tests for the pigeonhole similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm.brute_force import connected_components
from tests.llm.corpora import with_conflicting_columns
from tieout.llm import embedding_dedup
from tieout.llm.embedding_dedup import find_similar_vectors
from tieout.llm.groups import local_connected_components
from tieout.llm.subspaces import blocks_of, is_near_centre, rotate, unit_vectors
from tieout.operators.frames import literal_table


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    ("dimensions", "width", "halvings"),
    [(64, 8, 0), (64, 8, 30), (21, 4, 6), (3, 8, 9)],
)
def test_every_pair_at_threshold_shares_a_cell_in_some_block(
    dimensions, width, halvings
):
    rng = np.random.default_rng(0)
    vectors = unit_vectors(rng.standard_normal((150, dimensions)))
    left, right = (
        rotate(side).astype(float)
        for side in (vectors, make_vectors_at_cosine(rng, vectors, 0.98))
    )
    matched_rows = set()
    for block in blocks_of(dimensions, width, 0.98, halvings):
        left_block, right_block = left[:, block.columns], right[:, block.columns]
        shared_cells = set(zip(*block.cells(left_block))) & set(
            zip(*block.cells(right_block))
        )
        matches = sorted(
            row
            for row, cell in shared_cells
            if block.pairs_in(cell, left_block[[row]], right_block[[row]]).item()
        )
        assert (
            matches
            == np.flatnonzero(block.close(left_block, right_block).diagonal()).tolist()
        )
        matched_rows.update(matches)
    assert len(matched_rows) == len(vectors)


def test_degrees_and_components_are_exact_for_dense_cluster_chain_and_borderline_pairs(
    spark,
):
    rng = np.random.default_rng(1)
    base_vectors = unit_vectors(rng.standard_normal((150, 32)))
    chain = [base_vectors[:1]]
    for _ in range(40):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.981))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[1:2], 200, axis=0), 0.9895
    )
    borderline = [
        make_vectors_at_cosine(rng, base_vectors[50:], cosine)
        for cosine in (0.98 + 1e-9, 0.98 - 1e-9)
    ]
    vectors = rng.permutation(
        np.concatenate([base_vectors, *chain, cluster, cluster[:30], *borderline])
    )
    adjacency = (vectors @ vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)
    components = connected_components(len(vectors), zip(*np.nonzero(adjacency)))

    scaled = vectors * rng.choice([1, 2.0**600, 2.0**-600], (len(vectors), 1))
    rows = [(vec_id, vector.tolist(), "one") for vec_id, vector in enumerate(scaled)]
    embeddings_df = with_conflicting_columns(
        literal_table(spark, rows, "vec_id long, embedding array<double>, label string")
    )
    expected = [
        (i, int(degree), root, i == root)
        for i, (degree, root) in enumerate(zip(adjacency.sum(axis=1), components))
    ]
    assert_same_rows(
        find_similar_vectors(embeddings_df, cell_rows=40, part_rows=64), expected
    )


def test_vectors_just_below_similarity_threshold_are_never_both_near_centre():
    rng = np.random.default_rng(3)
    vectors = unit_vectors(rng.standard_normal((2_000, 16)))
    left, right = (
        rotate(side)
        for side in (vectors, make_vectors_at_cosine(rng, vectors, 0.98 - 1e-12))
    )
    midpoints = left // 2 + right // 2
    assert not (
        is_near_centre(left, midpoints, 0.98) & is_near_centre(right, midpoints, 0.98)
    ).any()


def test_near_duplicate_cluster_is_counted_exactly_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    tile_dfs = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    base_vectors = unit_vectors(rng.standard_normal((20, 16)))
    size = 2_000
    part_rows = 64
    core, border = (
        make_vectors_at_cosine(rng, base_vectors[[0] * count], cosine)
        for count, cosine in ((size, 0.997), (30, 0.983))
    )
    vectors = rng.permutation(np.concatenate([base_vectors, core, core[:50], border]))
    adjacency = (vectors @ vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)
    expected = zip(
        adjacency.sum(axis=1).tolist(),
        local_connected_components(len(vectors), *np.nonzero(adjacency)).tolist(),
    )

    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = find_similar_vectors(
        embeddings_df, cell_rows=len(rows), part_rows=part_rows
    ).drop("kept")
    assert_same_rows(result_df, [(vec_id, *row) for vec_id, row in enumerate(expected)])
    assert max(df.count() for df in tile_dfs) < 5 * size < size * size / part_rows


def test_local_connected_components_match_brute_force():
    left, right = np.random.default_rng(2).integers(0, 500, (2, 400))
    assert local_connected_components(
        500, left, right
    ).tolist() == connected_components(500, zip(left, right))
