"""Test suffix arrays, longest common prefix (LCP) arrays and run merging against naive sorting."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.llm.suffix_arrays import (
    MAX_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)

SHORT_BYTES = st.lists(st.sampled_from(b"\x00a\xff"), max_size=12).map(bytes)
REPETITIVE_BYTES = st.lists(st.tuples(SHORT_BYTES, st.integers(1, 30)), max_size=5).map(
    lambda parts: b"".join(part * repeats for part, repeats in parts)
)


@given(st.binary(max_size=200) | REPETITIVE_BYTES)
@settings(max_examples=400, deadline=None, database=None)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert build_lcp_array(data, suffix_array).tolist() == expected


def test_suffixes_of_repeated_byte_sort_shortest_first():
    data = np.zeros(100_000, np.uint8)
    suffix_array = build_suffix_array(data)
    assert np.array_equal(suffix_array, np.arange(len(data))[::-1])
    assert np.array_equal(build_lcp_array(data, suffix_array), np.arange(len(data)))


def test_rejects_shard_too_large_for_packed_keys():
    with pytest.raises(ValueError, match="at most"):
        build_suffix_array(np.zeros(MAX_BYTES + 1, np.uint8))


WINDOW_SETS = st.sets(
    st.lists(st.sampled_from(b"\x00a\xff"), min_size=3, max_size=3).map(bytes),
    min_size=1,
    max_size=6,
)


@given(st.lists(st.lists(WINDOW_SETS, min_size=1, max_size=7), min_size=1, max_size=4))
@settings(max_examples=200, deadline=None, database=None)
def test_merge_finds_duplicate_windows_across_runs_in_same_group(groups):
    entries = [
        (group_id, run_id, window)
        for group_id, runs in enumerate(groups)
        for run_id, windows in enumerate(runs)
        for window in sorted(windows)
    ]
    group_ids, runs, windows = zip(*entries)
    data = np.frombuffer(b"".join(windows), np.uint8)
    duplicate_mask, retained_mask = merge_runs(
        data, 3 * np.arange(len(entries)), 3, np.array(group_ids), np.array(runs)
    )
    keys = list(zip(group_ids, windows))
    assert duplicate_mask.tolist() == [keys.count(key) > 1 for key in keys]
    assert sorted(
        key for key, is_retained in zip(keys, retained_mask) if is_retained
    ) == sorted(set(keys))
