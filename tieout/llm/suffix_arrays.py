"""NumPy routines for building per-shard suffix and LCP arrays and for merging sorted suffixes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tieout.llm.arrays import run_start_mask

# Pack two ranks and a position into one 64-bit key, because sorting values is much faster than ``argsort``.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
MAX_BYTES = _POSITION_MASK
_INITIAL_DEPTH = 5
_TAG_BYTES = 4


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``data`` in lexicographic order.

    Uses prefix doubling. Suffixes that are equal up to the current depth form a group, ranked by its last
    index. Sorting each group by the rank ``depth`` bytes ahead doubles the depth, and singleton groups
    need no further sorting (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    indices = np.arange(size)
    # Store positions inverted so that the shorter suffix sorts first when padding causes a tie.
    keys = (
        _sliding_uint64_view(data)[:size].byteswap() >> 64 - 8 * _INITIAL_DEPTH
    ).view(np.int64) << _POSITION_BITS | _POSITION_MASK - indices
    depth = _INITIAL_DEPTH
    while len(keys):
        keys.sort()
        suffixes = ~keys & _POSITION_MASK
        suffix_array[indices] = suffixes
        keys >>= _POSITION_BITS
        is_group_end = np.append(
            (keys[1:] != keys[:-1]) | (suffixes[:-1] > size - depth), True
        )
        group_ends = np.flatnonzero(is_group_end)
        group_ranks = np.repeat(
            indices[group_ends] + 1, np.diff(group_ends, prepend=-1)
        )
        ranks[suffixes] = group_ranks
        unsorted = np.flatnonzero(~(is_group_end & np.roll(is_group_end, 1)))
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            group_ranks[unsorted] << _POSITION_BITS | ranks[suffixes + depth]
        ) << _POSITION_BITS | _POSITION_MASK - suffixes
        depth *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in the suffix array.

    In text order, the LCP decreases by at most one from each suffix to the next (Kasai et al.,
    "Linear-time longest-common-prefix computation", 2001). It decreases by exactly one if the same byte
    precedes both the suffix and its predecessor, so bytes are only compared at the remaining positions.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    preceding_bytes = np.append(np.int16(-1), data)
    irreducible = np.flatnonzero(
        (preceding_bytes[:-1] != preceding_bytes[predecessors]) | (predecessors == size)
    )
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each position pair, extending the few long matches in growing strides."""
    words = _sliding_uint64_view(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(words[left] ^ words[right])
    active, stride = np.flatnonzero(lengths == 8), 1
    while len(active):
        offsets = lengths[active, None] + 8 * np.arange(stride)
        diff_bits = np.bitwise_xor(
            *[
                words.take(side[active, None] + offsets, mode="clip")
                for side in (left, right)
            ]
        )
        matching_bytes = _count_trailing_zero_bytes(diff_bits)
        advance = np.where(
            matching_bytes < 8, matching_bytes + 8 * np.arange(stride), 8 * stride
        ).min(axis=1)
        lengths[active] += advance
        active = active[
            (advance == 8 * stride) & (lengths[active] < max_lengths[active])
        ]
        stride = min(2 * stride, 1 + len(data) // (1 + len(active)))
    return np.minimum(lengths, max_lengths)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Read eight bytes at every offset, including ``len(data)``, as zero-padded little-endian integers."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    ).copy()


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    return (np.bitwise_count(~values & values - 1) >> 3).astype(np.int64)


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    length: int,
    group_ids: np.ndarray,
    run_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's sorted runs pairwise, using binary search to find insertion points.

    The strings are the ``length`` bytes at ``starts``, ordered by group, run and value. Runs are numbered
    from 0 within each group. Returns two masks: whether each string matched a duplicate, and whether
    it is retained in the deduplicated merged run.
    """
    strings = sliding_window_view(
        np.append(np.zeros(_TAG_BYTES, np.uint8), data), _TAG_BYTES + length
    )
    has_duplicate = np.zeros(len(starts), bool)
    is_retained = np.ones(len(starts), bool)
    active, level = np.arange(len(starts)), 0
    while len(
        active := active[
            np.isin(group_ids[active], group_ids[active[run_ids[active] >> level > 0]])
        ]
    ):
        # Prefix each string with the id of its run pair so that one search covers all pairs.
        pair_ids = np.cumsum(
            run_start_mask(group_ids[active], run_ids[active] >> level + 1)
        ).astype(">u4")
        is_right_run = (run_ids[active] >> level & 1).astype(bool)
        left = active[~is_right_run]
        right = active[is_right_run]
        left_keys, right_keys = strings[starts[left]], strings[starts[right]]
        left_keys[:, :_TAG_BYTES] = pair_ids[~is_right_run, None].view(np.uint8)
        right_keys[:, :_TAG_BYTES] = pair_ids[is_right_run, None].view(np.uint8)
        insertion_points = np.searchsorted(
            *[
                side.view(f"S{_TAG_BYTES + length}")[:, 0]
                for side in (left_keys, right_keys)
            ]
        )
        is_match = (
            left_keys.take(insertion_points, axis=0, mode="clip") == right_keys
        ).all(axis=1)
        has_duplicate[left[insertion_points[is_match]]] = has_duplicate[
            right[is_match]
        ] = True
        is_retained[right[is_match]] = False
        active = np.insert(left, insertion_points[~is_match], right[~is_match])
        level = level + 1
    return has_duplicate, is_retained
