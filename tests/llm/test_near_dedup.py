"""Test similarity sketches, and check near-duplicate groups against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    run_concurrently,
    with_conflicting_columns,
)
from tieout.llm import near_dedup
from tieout.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tieout.llm.sketches import ShingleSets, SimilarityConfig, sketch


def make_text_with_shingles(prefix, num_shingles):
    """Build a text with `num_shingles` shingles, a superset of those in any shorter text with the same prefix."""
    return " ".join(f"{prefix}w{i}" for i in range(num_shingles + 4))


def test_shingle_sets_contain_distinct_shingles():
    # Two synthetic words that collide under any polynomial hash modulo 2^64.
    colliding_words = [
        "".join(letters[i.bit_count() % 2] for i in range(4_096))
        for letters in ("ab", "ba")
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d e",
        "a b c d e f",
        "a\x00",
        "a",
        *colliding_words,
    ]
    shingle_sets = ShingleSets([text.encode() for text in texts], 5)
    assert shingle_sets.sizes.tolist() == [
        len(brute_force.shingles(text)) for text in texts
    ]
    assert len(set(shingle_sets.hashes)) == len(
        set().union(*map(brute_force.shingles, texts))
    )


@pytest.mark.parametrize(
    ("common", "union"), [(1, 2), (4, 5), (40, 50), (2_000, 2_500), (10, 100)]
)
def test_sketches_estimate_jaccard_similarity_regardless_of_set_size(common, union):
    config = SimilarityConfig()
    left, right = (
        sketch(
            ShingleSets(
                [
                    make_text_with_shingles(prefix, size).encode()
                    for prefix in range(200)
                ],
                5,
            ),
            config.bins,
        )
        for size in (common, union)
    )
    bin_matches = left == right
    jaccard = common / union
    assert bin_matches.mean() == pytest.approx(jaccard, abs=0.012)
    assert bin_matches.mean(axis=1).std() < 1.2 * np.sqrt(
        jaccard * (1 - jaccard) / config.bins
    )
    assert (bin_matches.sum(axis=1) >= config.min_agreements).mean() == (jaccard >= 0.8)
    assert (
        jaccard < 0.8
        or bin_matches.reshape(200, config.bands, -1).all(axis=2).any(axis=1).all()
    )


def test_groups_match_brute_force_for_clusters_chains_and_borderline_pairs(spark):
    rng = random.Random(1)
    template = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    cluster = [apply_random_edits(rng, template, rng.randint(1, 4)) for _ in range(120)]
    overlapping = [
        f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(80)
    ]
    borderline = [
        make_text_with_shingles(prefix, size)
        for prefix, overlap in enumerate([80, 79] * 10)
        for size in (overlap, 100)
    ]
    texts = rng.sample(
        all_texts := [
            *chain,
            *cluster,
            *cluster[:9],
            *overlapping,
            *borderline,
            *EDGE_CASE_TEXTS,
        ],
        len(all_texts),
    )
    expected_groups = brute_force.near_duplicate_groups(texts, 80)

    docs = with_conflicting_columns(make_documents_df(spark, texts))
    component_rows, deduplicated_rows = run_concurrently(
        lambda: find_near_duplicates(docs, part_rows=16)
        .select("doc_id", "component_id")
        .collect(),
        lambda: drop_near_duplicates(docs).orderBy("doc_id").collect(),
    )
    assert_same_rows(component_rows, enumerate(expected_groups))
    assert deduplicated_rows == [
        row for row in docs.collect() if row.doc_id in expected_groups
    ]


def test_dense_cluster_is_deduplicated_to_one_row_without_tiling(spark, monkeypatch):
    rng = random.Random(2)
    captured_tiles = []
    original_open_tiles = near_dedup._open_tiles
    monkeypatch.setattr(
        near_dedup,
        "_open_tiles",
        lambda *args: captured_tiles.append(original_open_tiles(*args))
        or captured_tiles[-1],
    )
    template = generate_text(rng, 200)
    cluster = [(i // 2, apply_random_edits(rng, template, 1)) for i in range(600)]
    edge_cases = [
        (None, template),
        (None, "only unnamed"),
        (None, "only unnamed"),
        (700, ""),
        (700, ""),
        (701, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*cluster, *cluster[:2], *edge_cases])
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(0,), (None,), (700,), (700,), (701,)]
    )
    assert captured_tiles[0].isEmpty()
