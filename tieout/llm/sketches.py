"""Word shingle sets and fast similarity sketches for estimating Jaccard similarity.

A sketch has one coordinate per bin. Each round hashes all shingles into the bins, and each bin keeps its
minimum hash. Rounds repeat with a new seed while any bin is empty, and earlier rounds take precedence.
After as many rounds as there are bins, each further round targets a single bin, which guarantees that
every bin is filled. Two sketches match in a coordinate with probability equal to their Jaccard similarity,
and the match count obeys Chernoff bounds (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching",
2017). A long text therefore costs one hash per shingle rather than one per shingle and coordinate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tieout.llm.arrays import (
    RollingHash,
    mix_hash,
    lengths_to_offsets,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    run_start_mask,
)
from tieout.llm.tasks import MAX_CHUNK_BYTES
from tieout.llm.texts import Words

_EMPTY_HASH = np.iinfo(np.uint64).max
_COMPARISON_BATCH_SIZE = 1 << 21


class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text shorter than ``width`` words yields a single shingle, and a text with no words yields none.
    """

    def __init__(self, texts: Sequence[bytes], width: int):
        lengths = np.fromiter(map(len, texts), np.int64)
        chunk_results = [
            _distinct_shingles(Words(texts[chunk]), width)
            for chunk in chunk_by_size(lengths, MAX_CHUNK_BYTES)
        ]
        self.hashes, self.sizes = map(np.concatenate, zip(*chunk_results))
        self.offsets = lengths_to_offsets(self.sizes)

    def of(self, text_index: int) -> slice:
        return slice(self.offsets[text_index], self.offsets[text_index + 1])


def _distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.where(words.counts > 0, (words.counts - width + 1).clip(1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_indices = parent_indices(counts)
    hashes = RollingHash(words.hashes()).between(
        starts, np.minimum(starts + width, words.offsets[text_indices + 1])
    )
    for start, end in pairwise(lengths_to_offsets(counts)):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes, text_indices)
    return hashes[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(counts)
    )


def sketch(shingle_sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Return one sketch row per shingle set, holding the low byte of each bin's minimum hash."""
    min_hashes = np.full((len(shingle_sets.sizes), num_bins), _EMPTY_HASH, np.uint64)
    hashes = shingle_sets.hashes
    set_indices = parent_indices(shingle_sets.sizes)
    for round_index in range(2 * num_bins):
        if not len(hashes):
            break
        round_hashes = mix_hash(hashes, round_index)
        bin_indices = (
            ((round_hashes >> 32) * num_bins >> 32).view(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        np.minimum.at(
            min_hashes.reshape(-1),
            set_indices * num_bins + bin_indices,
            round_hashes & 0xFFFFFFFF | round_index << 32,
        )
        has_empty_bin = (min_hashes == _EMPTY_HASH).any(axis=1)[set_indices]
        hashes = hashes[has_empty_bin]
        set_indices = set_indices[has_empty_bin]
    return min_hashes.astype(np.uint8)


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the LSH sketch dimensions derived from it.

    ``percent`` is the minimum Jaccard similarity over shingles of ``shingle_words`` words. ``miss_chance``
    bounds the false negative rate of each of two filters for a pair exactly at the threshold: matching a
    band of ``band_width`` coordinates, and comparing full sketches. More similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    band_width: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError("percent must lie between 0 and 100")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-((self.percent / 100) ** self.band_width))
        )

    @property
    def bins(self) -> int:
        return self.bands * self.band_width

    @cached_property
    def min_agreements(self) -> int:
        """The minimum number of matching coordinates that the Chernoff bound allows for a pair at the threshold."""

        def log_bound(match_rate: float) -> float:
            threshold = self.percent / 100
            return self.bins * (
                match_rate * math.log(threshold / match_rate)
                + (1 - match_rate) * math.log((1 - threshold) / (1 - match_rate))
            )

        feasible_counts = (
            count
            for count in range(1, self.bins)
            if log_bound(count / self.bins) > math.log(self.miss_chance)
        )
        return next(feasible_counts, 0)

    def reached(
        self,
        intersection_sizes: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.percent * (
            left_sizes + right_sizes - intersection_sizes
        )

    def plausible(
        self,
        sketches: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``left`` by ``right`` row pairs that pass the set size and sketch filters."""
        is_candidate = self.reached(
            np.minimum.outer(sizes[left], sizes[right]), sizes[left, None], sizes[right]
        )
        right_sketches = sketches[right]
        for chunk in chunk_by_size(
            np.full(len(left), right_sketches.size), _COMPARISON_BATCH_SIZE
        ):
            is_candidate[chunk] &= (sketches[left[chunk], None] == right_sketches).sum(
                axis=2, dtype=np.uint16
            ) >= self.min_agreements
        return is_candidate
