"""Near-duplicate document detection using sketches, LSH banding and exact verification.

1. Compute a sketch for each distinct text (see ``sketches``) and hash each band to a bucket.
2. Verify each text that shares a bucket against its *pivot* (the ``home`` column), the most central
   text in its buckets. A cluster of close copies of any size needs only one comparison per member.
3. In buckets that still contain unconnected texts, compare sketches tile by tile to find candidates.
4. Verify the candidate pairs. Texts are grouped into blocks by pivot, so each text is shuffled once
   per candidate block rather than once per candidate or band.

Every edge is verified on the full shingle sets, and no step materializes all pairs in a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.arrays import bytes_to_matrix, lengths_to_offsets, concat_ranges
from tieout.llm.groups import find_duplicate_groups, collapse_exact_duplicates
from tieout.llm.rows import pack_rows, text_bytes, text_digest, unpack_rows
from tieout.llm.sketches import ShingleSets, SimilarityConfig, sketch
from tieout.llm.tasks import Columns, annotate, map_groups, take
from tieout.llm.tiles import TILE_KEYS, assign_tiles, split_tile
from tieout.operators.skew import size_aware_join, salted_join
from tieout.sources.scratch import materialize

PART_ROWS = 512
# When sizing blocks, a long text counts as one row per this many bytes.
_BYTES_PER_ROW = 4_096


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Find connected components of documents whose shingle sets meet the ``similarity`` threshold.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (the size of its shingle set), ``component_id`` (the smallest id in its component) and
    ``kept`` (whether the row has that id).

    A text that is null or has no words matches nothing. Duplicate rows match each other, and ``component_id``
    is null only if every id in the component is null. ``part_rows`` limits the work per task.
    """
    sketched = _compute_sketches(docs, similarity)
    groups = _find_near_duplicate_groups(docs, sketched, similarity, part_rows).select(
        "digest", "component_id"
    )
    return (
        size_aware_join(sketched.drop("sketch"), groups, ["digest"], "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by ``find_near_duplicates``.

    The row with the smallest id is kept. Ties are broken by a hash of the row's content.
    """
    groups = _find_near_duplicate_groups(
        docs, _compute_sketches(docs, similarity), similarity, part_rows
    ).select("digest", "component_id", "leads")
    joined = size_aware_join(
        pack_rows(docs, digest=text_digest()), groups, ["digest"], "left"
    )
    candidates = joined.where("leads AND row.doc_id <=> component_id").groupBy("digest")
    representatives = candidates.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unpack_rows(
        joined.where("leads IS NULL").select("row").union(representatives.select("row"))
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: Sequence[bytes]) -> tuple[np.ndarray, list[bytes]]:
        sets = ShingleSets(texts, similarity.shingle_words)
        return sets.sizes, [row.tobytes() for row in sketch(sets, similarity.bins)]

    texts = docs.select("doc_id", text_digest().alias("digest"), "text")
    return materialize(
        annotate(texts, sketch_batch, "n_shingles long, sketch binary").drop("text"),
        "sketches",
    )


def _find_near_duplicate_groups(
    docs: DataFrame, sketched: DataFrame, similarity: SimilarityConfig, part_rows: int
) -> DataFrame:
    nodes = materialize(
        collapse_exact_duplicates(
            sketched.where("n_shingles > 0"), "doc_id", ["n_shingles", "sketch"]
        ),
        "texts",
    )
    candidates = _with_texts(
        docs, nodes.join(_assign_pivots(nodes, similarity), "node")
    )
    labelled = materialize(
        _assign_blocks(
            _verify_against_pivots(candidates, similarity), candidates, part_rows
        ),
        "labels",
    )

    member_cols = ["part", "node", "label", "block", "n_shingles", "sketch"]
    tiles = _open_tiles(labelled, part_rows).select("bucket", *TILE_KEYS, *member_cols)
    candidate_blocks = map_groups(
        tiles,
        ["bucket", *TILE_KEYS],
        partial(_find_candidate_blocks, similarity),
        "node long, part long, partner long",
    )
    tile_assignments = (
        candidate_blocks.distinct()
        .selectExpr(
            "node",
            "part",
            "least(part, partner) AS low_part",
            "greatest(part, partner) AS high_part",
        )
        .join(labelled.select("node", "label"), "node")
    )
    tiled_texts = size_aware_join(
        candidates.select("node", "n_shingles", "sketch", "text"),
        tile_assignments,
        ["node"],
    )
    tile_edges = materialize(
        map_groups(
            tiled_texts,
            TILE_KEYS,
            partial(_verify_candidates, similarity),
            "u long, v long",
        ),
        "links",
    )

    edges = (
        labelled.where("node <> label")
        .selectExpr("node AS u", "label AS v")
        .union(tile_edges)
    )
    return find_duplicate_groups(nodes, edges)


def _assign_pivots(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node that shares a bucket, with its shared ``buckets`` and its pivot (``home``).

    The pivot is the node in those buckets whose own shared buckets have the largest total size.
    """
    width = similarity.band_width
    bands = nodes.selectExpr(
        "node", "sketch", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    members = bands.selectExpr(
        "node",
        f"xxhash64(band, substring(sketch, band * {width} + 1, {width})) AS bucket",
    )
    collisions = size_aware_join(
        members, members.groupBy("bucket").count().where("count > 1"), ["bucket"]
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    scored_members = materialize(
        collisions.select("node", "bucket", centrality), "buckets"
    )
    bucket_pivots = scored_members.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("centre")
    )
    by_node = size_aware_join(scored_members, bucket_pivots, ["bucket"]).groupBy("node")
    return by_node.agg(
        F.max("centre")["node"].alias("home"), F.collect_list("bucket").alias("buckets")
    )


def _with_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch the text of the given nodes in a second pass over the corpus."""
    candidates = materialize(nodes, "suspects")
    texts = docs.select(
        "doc_id", text_digest().alias("digest"), text_bytes().alias("text")
    )
    first_copies = size_aware_join(
        texts, candidates.select("digest", "first_id", "node"), ["digest"]
    ).where("doc_id <=> first_id")
    node_texts = (
        first_copies.groupBy("node")
        .agg(F.first("text").alias("text"))
        .withColumn("n_bytes", F.length("text"))
    )
    node_metadata = candidates.select("node", "home", "buckets", "n_shingles", "sketch")
    return materialize(node_texts.join(node_metadata, "node"), "suspects")


def _verify_against_pivots(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``label``: the node's pivot if they match, else the node itself. Nodes sharing a label are connected."""

    def matches_pivot(
        texts: Sequence[bytes], pivot_texts: pa.Array
    ) -> list[np.ndarray]:
        pivot_indices, unique_pivots = pd.factorize(
            pivot_texts.to_numpy(zero_copy_only=False)
        )
        text_sets, pivot_sets = (
            ShingleSets(side, similarity.shingle_words)
            for side in (texts, unique_pivots)
        )
        intersection_sizes = [
            len(
                np.intersect1d(
                    text_sets.hashes[text_sets.of(text_idx)],
                    pivot_sets.hashes[pivot_sets.of(pivot_idx)],
                    assume_unique=True,
                )
            )
            for text_idx, pivot_idx in enumerate(pivot_indices)
        ]
        return [
            similarity.reached(
                np.array(intersection_sizes),
                text_sets.sizes,
                pivot_sets.sizes[pivot_indices],
            )
        ]

    members = candidates.where("node <> home").select("node", "home", "text")
    pivot_ids = members.select("home").distinct()
    pivots = size_aware_join(
        candidates.selectExpr("node AS home", "text AS home_text"), pivot_ids, ["home"]
    )
    pairs = salted_join(members, pivots, ["home"])
    results = annotate(pairs, matches_pivot, "linked boolean", "home_text").select(
        "node", "linked"
    )
    return (
        candidates.drop("text")
        .join(results, "node", "left")
        .withColumn("label", F.expr("IF(linked, home, node)"))
    )


def _assign_blocks(
    labelled: DataFrame, candidates: DataFrame, part_rows: int
) -> DataFrame:
    """Hash-partition each pivot's texts into blocks of at most about ``part_rows`` rows."""
    weighted_rows = F.sum(F.greatest(F.col("n_bytes") / _BYTES_PER_ROW, F.lit(1)))
    hot_pivots = (
        candidates.groupBy("home")
        .agg(F.ceil(weighted_rows / part_rows).alias("blocks"))
        .where("blocks > 1")
    )
    block = F.expr("xxhash64(home, pmod(xxhash64(node), coalesce(blocks, 1)))")
    return size_aware_join(labelled, hot_pivots, ["home"], "left").withColumn(
        "block", block
    )


def _open_tiles(labelled: DataFrame, part_rows: int) -> DataFrame:
    """Split buckets that contain more than one label into tiles."""
    return assign_tiles(
        labelled.withColumn("bucket", F.explode("buckets")).drop("buckets"),
        ["bucket"],
        part_rows,
    )


def _find_candidate_pairs(
    similarity: SimilarityConfig, tile: Columns
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``split_tile``, but mask out pairs whose set sizes or sketches rule out a match."""
    left, right, pair_mask = split_tile(tile)
    pair_mask &= similarity.plausible(
        bytes_to_matrix(tile["sketch"], np.uint8), tile["n_shingles"], left, right
    )
    return left, right, pair_mask


def _find_candidate_blocks(
    similarity: SimilarityConfig, tile: Columns
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (node, block, partner block) for every block in which a tile member has a candidate match."""
    left, right, pair_mask = _find_candidate_pairs(similarity, tile)
    pairs = np.nonzero(pair_mask)
    blocks, block_indices = np.unique(tile["block"], return_inverse=True)
    has_candidate = np.zeros((len(block_indices), len(blocks)), bool)
    has_candidate[left[pairs[0]], block_indices[right[pairs[1]]]] = has_candidate[
        right[pairs[1]], block_indices[left[pairs[0]]]
    ] = True
    members, partners = np.nonzero(has_candidate)
    return tile["node"][members], tile["block"][members], blocks[partners]


def _verify_candidates(similarity: SimilarityConfig, tile: Columns) -> np.ndarray:
    """Verify a tile's candidate pairs, skipping pairs that are already connected.

    Returns edges between labels. There are always fewer edges than tile members.
    """
    tile = take(tile, np.argsort(tile["label"]))
    left, right, pair_mask = _find_candidate_pairs(similarity, tile)
    sets = ShingleSets(tile["text"], similarity.shingle_words)
    shingle_ids, unique_hashes = pd.factorize(sets.hashes)
    shingle_mask = np.zeros(len(unique_hashes), bool)
    labels = tile["label"].copy()
    edges = []
    for member, is_candidate in zip(left, pair_mask):
        candidates = right[is_candidate & (labels[right] != labels[member])]
        if not len(candidates):
            continue
        sizes = sets.sizes[candidates]
        shingle_mask[shingle_ids[sets.of(member)]] = True
        intersection_sizes = np.add.reduceat(
            shingle_mask[shingle_ids[concat_ranges(sets.offsets[candidates], sizes)]],
            lengths_to_offsets(sizes)[:-1],
            dtype=int,
        )
        shingle_mask[shingle_ids[sets.of(member)]] = False
        matched_labels = np.unique(
            labels[
                candidates[
                    similarity.reached(intersection_sizes, sets.sizes[member], sizes)
                ]
            ]
        )
        edges += [(labels[member], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[member]
    return np.array(edges, np.int64).reshape(-1, 2).T
