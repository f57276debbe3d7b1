"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A *window* is a substring of the given length within one text. Texts are packed into shards. Each shard's
suffix array and longest common prefix (LCP) array identify the windows that repeat within it. Sorted
windows from different shards are then merged by binary search to find cross-shard duplicates.

Merging every pair of shards would take quadratic time, so the merge is partitioned by content. A
window's *anchor* is its minimizer: the smallest hash among its half-length substrings. Equal windows
share an anchor, as do long *segments* of consecutive windows (the ``stretches`` column). Each segment
is shuffled by anchor as one sorted run, and segments whose anchor occurs only once are skipped.
Hashes are used only for routing: windows are always compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    parent_indices,
    chunk_by_size,
    concat_ranges,
    find_runs,
    find_true_spans,
)
from tieout.llm.rows import left_join_results, text_bytes, text_digest
from tieout.llm.suffix_arrays import (
    MAX_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from tieout.llm.tasks import (
    Columns,
    annotate,
    to_list_array,
    map_batches,
    to_struct_array,
    take,
    chunk_text_batches,
)
from tieout.operators.frames import union_all
from tieout.operators.skew import size_aware_join, salted_join
from tieout.sources.scratch import materialize

SHARD_BYTES = 1 << 18
SEGMENTS_PER_MERGE = 2_000
# A window's offset within its segment must fit in one byte.
_MAX_SEGMENT_SIZE = 256
_WINDOWS_PER_BATCH = 50_000
_CHUNK_KEYS = ("digest", "offset")
_SEGMENT_FIELDS = ("anchor", "first", "size", "salt_count")
_SPAN_SCHEMA = "digest binary, start long, end long"


def find_repeated_passages(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = SHARD_BYTES,
    stretches_per_merge: int = SEGMENTS_PER_MERGE,
) -> DataFrame:
    """Add ``spans``: the maximal byte ranges covered by ``length``-byte substrings that occur more than once.

    A span has a ``start`` and an exclusive ``end`` in the UTF-8 text. Occurrences may be in the same text
    and may overlap, but never cross a text boundary. All occurrences are marked, including the first. Each
    row is a separate document regardless of id, so duplicate rows are covered entirely. A text that is null
    or shorter than ``length`` has no spans. The other arguments limit work per task and do not affect the result.
    """
    if not 2 <= length <= shard_bytes // 2 <= MAX_BYTES // 2:
        raise ValueError(
            f"a shard must hold two windows of two or more bytes, and at most {MAX_BYTES} bytes"
        )
    chunks = _split_into_chunks(docs, length, shard_bytes)
    anchored = _with_anchor_segments(chunks, length)
    duplicate_chunks = _find_duplicate_chunks(anchored)
    routes = materialize(
        _route_shared_segments(anchored, duplicate_chunks, stretches_per_merge),
        "routes",
    )
    routed_chunks = salted_join(chunks, routes, _CHUNK_KEYS, "left").filter(
        "copied_until IS NULL OR doc_id <=> first_id"
    )
    segment_cols = [
        F.coalesce(f"stretches.{name}", F.array()).alias(name)
        for name in _SEGMENT_FIELDS
    ]
    shard_output = map_batches(
        routed_chunks.select(*_CHUNK_KEYS, "text", *segment_cols),
        partial(_search_shards, length, shard_bytes),
        f"{_SPAN_SCHEMA}, anchor long, salt long, text binary, order binary",
    )
    spans_and_runs = materialize(shard_output, "suffixes")
    by_anchor = (
        spans_and_runs.filter("anchor IS NOT NULL")
        .drop("end")
        .repartition("anchor", "salt")
    )
    spans = [
        duplicate_chunks.selectExpr("digest", "offset AS start", "copied_until AS end"),
        spans_and_runs.filter("anchor IS NULL")
        .select("digest", "start", "end")
        .distinct(),
        map_batches(
            by_anchor.sortWithinPartitions("anchor", "salt"),
            partial(_merge_shards, length),
            _SPAN_SCHEMA,
        ),
    ]
    docs_with_spans = left_join_results(
        docs, _merge_spans_per_text(union_all(spans)), digest=text_digest()
    )
    return docs_with_spans.withColumn("spans", F.coalesce("spans", F.array()))


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, **limits: int
) -> DataFrame:
    """Add ``spans`` from ``find_repeated_passages`` and ``kept``, the text with those spans removed.

    ``kept`` is binary because a span may start or end inside a multi-byte character.
    """

    def remove_batch_spans(
        texts: Sequence[bytes], spans: pa.Array
    ) -> list[list[bytes]]:
        return [list(map(_remove_spans, texts, spans.to_pylist()))]

    return annotate(
        find_repeated_passages(docs, length, **limits),
        remove_batch_spans,
        "kept binary",
        "spans",
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    keep_starts = [0, *[span["end"] for span in spans]]
    keep_ends = [*[span["start"] for span in spans], len(text)]
    return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))


def _split_into_chunks(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Split texts into chunks that fit in a shard, overlapping so that each window is in exactly one chunk."""
    texts = docs.select(
        "doc_id", text_digest().alias("digest"), text_bytes().alias("text")
    )
    return (
        texts.filter(f"length(text) >= {length}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(text) - {length}, {shard_bytes - length + 1})) AS offset",
        )
        .withColumn("text", F.expr(f"substring(text, offset + 1, {shard_bytes})"))
    )


def _with_anchor_segments(chunks: DataFrame, length: int) -> DataFrame:
    """Replace each chunk's text with its segments, in the ``stretches`` column."""
    segments_schema = "stretches array<struct<anchor: long, first: int, size: int>>"
    anchored = annotate(
        chunks.selectExpr("*", "offset + length(text) AS end"),
        partial(_split_into_segments, length),
        segments_schema,
    )
    return materialize(
        anchored.drop("text").withColumn("row", F.monotonically_increasing_id()),
        "anchors",
    )


def _find_duplicate_chunks(anchored: DataFrame) -> DataFrame:
    """Find chunks of texts that occur in multiple rows. They repeat in full, so only one id is processed further."""
    chunk_counts = anchored.groupBy(
        *_CHUNK_KEYS, F.col("end").alias("copied_until")
    ).agg(
        F.count("*").alias("rows"),
        F.min("row").alias("first_row"),
        F.min("doc_id").alias("first_id"),
    )
    return chunk_counts.filter("rows > 1").drop("rows")


def _route_shared_segments(
    anchored: DataFrame, duplicate_chunks: DataFrame, stretches_per_merge: int
) -> DataFrame:
    """Collect each chunk's segments whose anchor occurs more than once. Hot anchors are salted to limit skew."""
    unique_chunks = size_aware_join(
        anchored, duplicate_chunks, _CHUNK_KEYS, "left"
    ).filter("row = coalesce(first_row, row)")
    segments = unique_chunks.select(*_CHUNK_KEYS, F.inline("stretches"))
    anchor_counts = segments.groupBy("anchor").count().filter("count > 1")
    salt_counts = anchor_counts.selectExpr(
        "anchor", f"ceil(count / {stretches_per_merge}) AS salt_count"
    )
    by_chunk = size_aware_join(segments, salt_counts, ["anchor"]).groupBy(*_CHUNK_KEYS)
    return by_chunk.agg(
        F.collect_list(F.struct(*_SEGMENT_FIELDS)).alias("stretches")
    ).join(duplicate_chunks, list(_CHUNK_KEYS), "full")


def _merge_spans_per_text(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per text."""
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_island_starts = spans.withColumn(
        "opens", F.when(prev_max_end >= F.col("start"), None).otherwise(F.col("start"))
    )
    islands = with_island_starts.withColumn(
        "start", F.max("opens").over(window_spec)
    ).groupBy("digest", "start")
    merged = islands.agg(F.max("end").alias("end"))
    return merged.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _split_into_segments(length: int, texts: Sequence[bytes]) -> list[pa.Array]:
    """Split each chunk into segments of consecutive windows that share an anchor."""
    bounds = lengths_to_offsets([len(text) for text in texts])
    anchors = RollingHash(np.frombuffer(b"".join(texts), np.uint8)).windows(length // 2)
    covered = length // 2
    while covered < length:
        step = min(covered - length // 2 + 1, length - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    window_ends = bounds[1:] - length + 1
    splits = np.unique(
        np.concatenate([find_runs(anchors)[0], bounds[:-1], window_ends])
    )
    text_indices = np.searchsorted(bounds, splits[:-1], "right") - 1
    segment_counts = np.where(
        splits[:-1] < window_ends[text_indices],
        -(-np.diff(splits) // _MAX_SEGMENT_SIZE),
        0,
    )
    run_indices = parent_indices(segment_counts)
    starts = splits[run_indices] + _MAX_SEGMENT_SIZE * concat_ranges(0, segment_counts)
    text_indices = text_indices[run_indices]
    segments = to_struct_array(
        anchor=anchors[starts].view(np.int64),
        first=(starts - bounds[text_indices]).astype(np.int32),
        size=np.minimum(splits[run_indices + 1] - starts, _MAX_SEGMENT_SIZE).astype(
            np.int32
        ),
    )
    return [to_list_array(segments, np.bincount(text_indices, minlength=len(texts)))]


class _ExcerptBuffer:
    """Concatenated text excerpts, with a mapping from buffer positions back to offsets in the source texts."""

    def __init__(
        self, texts: Sequence[bytes], digests: np.ndarray, offsets: np.ndarray
    ):
        self.content = b"".join(texts)
        self.data = np.frombuffer(self.content, np.uint8)
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        self._digests, self._shifts = digests, offsets - self.bounds[:-1]

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        return (
            self._digests[text_indices],
            starts + self._shifts[text_indices],
            ends + self._shifts[text_indices],
        )

    def spans(
        self, windows: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the spans covered by the windows at the given positions, merging consecutive windows."""
        is_window_start = np.zeros(len(self.data), bool)
        is_window_start[windows] = True
        starts, ends = find_true_spans(is_window_start)
        return self.locate(starts, ends + length - 1)


def _search_shards(
    length: int, shard_bytes: int, batches: Iterator[Columns]
) -> Iterator[tuple]:
    """For each shard, yield the spans that repeat within it, then its sorted runs for the cross-shard merge."""
    for chunks in chunk_text_batches(batches, shard_bytes):
        shard = _ExcerptBuffer(chunks["text"], chunks["digest"], chunks["offset"])
        suffix_array = build_suffix_array(shard.data)
        ranks = np.empty(len(suffix_array), np.int64)
        ranks[suffix_array] = np.cumsum(
            build_lcp_array(shard.data, suffix_array) < length
        )
        windows = concat_ranges(shard.bounds[:-1], np.diff(shard.bounds) - length + 1)
        window_ranks = ranks[windows]
        spans = shard.spans(
            windows[np.bincount(window_ranks)[window_ranks] > 1], length
        )
        yield *spans, *[[None] * len(spans[0])] * 4
        yield _build_sorted_runs(shard, chunks, ranks, length)


def _build_sorted_runs(
    shard: _ExcerptBuffer, chunks: Columns, ranks: np.ndarray, length: int
) -> tuple:
    """Return the bytes and window sort order of each shared segment. Duplicate windows are emitted once."""
    anchors, segment_offsets, sizes, salt_counts = (
        np.concatenate(chunks[name]) for name in _SEGMENT_FIELDS
    )
    starts = segment_offsets + np.repeat(
        shard.bounds[:-1], [len(offsets) for offsets in chunks["first"]]
    )
    windows = concat_ranges(starts, sizes)
    segment_indices = parent_indices(sizes)
    first_by_rank = np.full(len(ranks) + 1, len(ranks))
    np.minimum.at(first_by_rank, ranks[windows], windows)
    is_first = first_by_rank[ranks[windows]] == windows
    windows = windows[is_first]
    segment_indices = segment_indices[is_first]
    salt = np.zeros(is_first.sum(), np.int64)
    if (salt_counts[segment_indices] > 1).any():
        salt = (
            RollingHash(shard.data).between(windows, windows + length).view(np.int64)
            % salt_counts[segment_indices]
        )
    order = np.lexsort((salt * len(first_by_rank) + ranks[windows], segment_indices))
    windows = windows[order]
    segment_indices = segment_indices[order]
    salt = salt[order]
    run_starts, run_sizes = find_runs(segment_indices, salt)
    byte_starts = np.minimum.reduceat(windows, run_starts)
    byte_ends = np.maximum.reduceat(windows, run_starts) + length
    window_offsets = (
        (windows - np.repeat(byte_starts, run_sizes)).astype(np.uint8).tobytes()
    )
    return (
        *shard.locate(byte_starts, byte_ends),
        anchors[segment_indices[run_starts]],
        salt[run_starts],
        [
            shard.content[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ],
        [
            window_offsets[start : start + size]
            for start, size in zip(run_starts.tolist(), run_sizes.tolist())
        ],
    )


def _merge_shards(length: int, batches: Iterator[Columns]) -> Iterator[tuple]:
    """Yield the spans that repeat across sorted runs. Input must be sorted by anchor and salt.

    A passage present in every shard can produce an arbitrarily large group, so groups are merged
    incrementally. For an unfinished group, only runs that contributed a new window are carried over.
    """
    carryover = None
    for batch in batches:
        for batch_slice in chunk_by_size(
            np.fromiter(map(len, batch["order"]), np.int64), _WINDOWS_PER_BATCH
        ):
            rows = take(batch, batch_slice)
            if carryover is not None:
                rows = {
                    name: np.concatenate([carryover[name], values])
                    for name, values in rows.items()
                }
            excerpts = _ExcerptBuffer(rows["text"], rows["digest"], rows["start"])
            row_indices = parent_indices(np.fromiter(map(len, rows["order"]), np.int64))
            windows = excerpts.bounds[row_indices] + np.frombuffer(
                b"".join(rows["order"]), np.uint8
            )
            group_starts, group_sizes = find_runs(rows["anchor"], rows["salt"])
            group_indices = parent_indices(group_sizes)[row_indices]
            matched, retained = merge_runs(
                excerpts.data,
                windows,
                length,
                group_indices,
                row_indices - group_starts[group_indices],
            )
            yield excerpts.spans(windows[matched], length)
            carryover = take(
                rows,
                np.unique(row_indices[retained & (group_indices == group_indices[-1])]),
            )
