"""NumPy helpers for hashing and for ragged arrays (variable-length lists stored in one flat array)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 mixer. Each seed gives a different bijection."""
    values = values + np.uint64((seed + 1) * _GOLDEN % 2**64)
    values ^= values >> 30
    values *= np.uint64(_FIRST)
    values ^= values >> 27
    values *= np.uint64(_SECOND)
    values ^= values >> 31
    return values


class RollingHash:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash any slice in constant time."""

    def __init__(self, symbols: np.ndarray):
        terms = _powers(_GOLDEN, len(symbols) + 1)
        terms[1:] *= symbols
        self._sums = np.cumsum(terms, out=terms)
        self._shifts = _powers(pow(_GOLDEN, -1, 2**64), len(symbols) + 1)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_hash((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` symbols."""
        return self.between(slice(None, -width), slice(width, None))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    return np.cumprod(factors, out=factors)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(run_start_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(spans: Sequence[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ``(start, end)`` intervals and return them sorted."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def bytes_to_matrix(rows: Sequence[bytes], dtype: type) -> np.ndarray:
    """Decode equal-length byte strings into the rows of a matrix."""
    return np.frombuffer(b"".join(rows), dtype).reshape(len(rows), -1)
