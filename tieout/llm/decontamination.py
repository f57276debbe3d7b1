"""Benchmark contamination detection using an Aho-Corasick automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Documents and the
benchmark's questions and answers are normalised to their words, with a single space around each.

Benchmark windows (word n-grams) overlap, so indexing them all would store each word many times. The automaton
indexes *seeds* instead: shorter n-grams, spaced so that every window contains one. A single scan of a document
finds all seeds, and the candidate windows around them are verified by digest. The corpus is never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import cache, cached_property
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import merge_spans, parent_indices, concat_ranges
from tieout.llm.rows import (
    ascii_lower,
    left_join_results,
    truncated_sha256,
    text_digest,
)
from tieout.llm.tasks import annotate
from tieout.operators.frames import union_all
from tieout.sources.scratch import materialize, materialize_with_sum

MAX_AUTOMATON_BYTES = 256 << 20
# Shorter seeds would use less memory but cause spurious matches in ordinary text.
_SEED_WORDS = 5
# Upper bounds on worker memory per seed byte and per window digest.
_BYTES_PER_STATE, _BYTES_PER_WINDOW = 80, 32

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISE_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark``.

    A benchmark item has an ``item_id`` and the text columns ``fields``, such as a question and an answer.
    Each text is split into sliding windows of ``window`` words; a shorter text forms a single window.
    A document word is a hit if it falls within an occurrence of a window. The added columns are:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings;
    - ``spans``: the runs of matched words, as word indices and as character offsets into the original
      text, both zero-based and end-exclusive;
    - ``contaminated``: whether at least one word, and at least ``min_percent`` percent of words, matched.

    Null or empty texts have no words, in either input. Duplicate items count once, and an item with a
    null ID produces hits but is not listed. The result for each row of ``docs`` depends only on its text.

    ``max_automaton_bytes`` limits the automaton size per worker; the default fits about 5 MB of questions
    and answers. Larger benchmarks are sharded across automata, one pass each, with identical results.
    """
    seed_bytes = F.expr(
        f"""{_BYTES_PER_STATE}L * octet_length(seed) + {_BYTES_PER_WINDOW} * size(windows)
        + coalesce(octet_length(item_id), 0)"""
    )
    seeds, total_bytes = materialize_with_sum(
        _seeds(benchmark, fields, window), "seeds", seed_bytes
    )
    count = max(1, math.ceil(total_bytes / max_automaton_bytes))
    *shards, last_shard = [
        seeds.filter(F.pmod(F.xxhash64("windows", "item_id"), count) == i)
        for i in range(count)
    ]
    scanned = _scan(_with_partial_matches(docs, shards), last_shard)
    return scanned.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving the input columns."""
    annotated = find_contamination(
        docs.select(F.struct("*").alias("document"), "text"), benchmark, **options
    )
    return annotated.filter("NOT contaminated").select("document.*")


def _seeds(benchmark: DataFrame, fields: Sequence[str], window: int) -> DataFrame:
    """Return each ``seed`` of each item, with the digests of the ``windows`` of ``width`` words it represents.

    The first window ends with the seed, and each subsequent window ends one word later.
    """
    stride = max(1, window - _SEED_WORDS + 1)
    seed_end = F.col("last")
    width = F.col("width")
    n_words = F.size("words")

    def build_ngram(end: Column, count: Column) -> Column:
        return F.concat(
            F.lit(" "),
            F.array_join(F.slice("words", end - count + 1, count), " "),
            F.lit(" "),
        )

    seed = build_ngram(seed_end, F.least(width, F.lit(_SEED_WORDS)))
    window_ends = F.sequence(seed_end, F.least(seed_end + stride - 1, n_words))
    window_digests = F.transform(
        window_ends, lambda end: truncated_sha256(build_ngram(end, width))
    )
    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    return (
        texts.withColumn(
            "words",
            F.regexp_extract_all(
                ascii_lower(F.col("text")), F.lit(_WORD_PATTERN.pattern), 0
            ),
        )
        .filter(n_words > 0)
        .withColumn("width", F.least(n_words, F.lit(window)))
        .withColumn("last", F.explode(F.sequence(width, n_words, F.lit(stride))))
        .select("item_id", "width", seed.alias("seed"), window_digests.alias("windows"))
        .distinct()
    )


def _with_partial_matches(docs: DataFrame, shards: Sequence[DataFrame]) -> DataFrame:
    """Add the ``item_ids`` and ``spans`` matched by the given seed shards."""
    null_cols = {
        "item_ids": F.lit(None).cast("array<string>"),
        "spans": F.lit(None).cast(_SPANS_TYPE),
    }
    if not shards:
        return docs.withColumns(null_cols)
    texts = docs.select("text", text_digest().alias("digest")).withColumns(null_cols)
    hits = union_all(
        materialize(
            _scan(texts, shard)
            .filter("n_hit > 0")
            .select("digest", *null_cols)
            .distinct(),
            "hits",
        )
        for shard in shards
    )
    merged = hits.groupBy("digest").agg(
        *[F.flatten(F.collect_list(name)).alias(name) for name in null_cols]
    )
    return left_join_results(docs, merged, digest=text_digest())


def _scan(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    scanner = docs.sparkSession.sparkContext.broadcast(_SeedScanner(seeds.toArrow()))

    def scan_batch(texts: Sequence[bytes], item_ids: pa.Array, spans: pa.Array) -> list:
        return list(
            zip(
                *map(scanner.value.scan, texts, item_ids.to_pylist(), spans.to_pylist())
            )
        )

    output_schema = (
        f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
    )
    return annotate(docs, scan_batch, output_schema, "item_ids", "spans")


class _SeedScanner:
    """A seed matcher whose automaton is built once per worker. Bytes are decoded as Latin-1, one character each."""

    def __init__(self, seeds: pa.Table):
        self._seeds = seeds.drop_columns("windows").combine_chunks()
        self._window_counts = pc.list_value_length(seeds["windows"]).to_numpy()
        digests = np.array(pc.list_flatten(seeds["windows"]).to_numpy(), "S16")
        order = np.argsort(digests)
        self._digests, self._seed_rows = (
            digests[order],
            parent_indices(self._window_counts)[order],
        )

    def scan(
        self, text: bytes, prior_ids: list[str] | None, prior_spans: list[dict] | None
    ) -> tuple:
        """Return a text's word count, hit count, item IDs and spans, including matches from prior passes."""
        words = text.translate(_NORMALISE_TABLE).split()
        new_spans, item_ids = self._quotes(b" ".join([b"", *words, b""]))
        hits = merge_spans(
            new_spans
            + [(span["first_word"], span["end_word"]) for span in prior_spans or ()]
        )
        if not hits:
            return len(words), 0, [], []
        char_offsets = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        spans = [
            (start, end, char_offsets[start][0], char_offsets[end - 1][1])
            for start, end in hits
        ]
        return (
            len(words),
            sum(end - start for start, end in hits),
            sorted(item_ids.union(prior_ids or ())),
            spans,
        )

    def _quotes(self, normalised: bytes) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the word spans that match benchmark windows, and the IDs of the items containing them."""
        matches = (
            list(self._automaton.iter(normalised.decode("latin-1")))
            if len(self._automaton)
            else []
        )
        if not matches:
            return [], set()
        spaces = np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" "))
        ends = np.searchsorted(
            spaces, [end_offset for end_offset, _ in matches]
        ).tolist()
        candidates = {
            (end + start, end + stop)
            for end, (_, frames) in zip(ends, matches)
            for start, stop in frames
        }
        spans = [
            (start, end)
            for start, end in candidates
            if start >= 0 and end < len(spaces)
        ]
        digests = np.array(
            [
                sha256(normalised[spaces[start] : spaces[end] + 1]).digest()
                for start, end in spans
            ],
            "S16",
        )
        lows, highs = (
            np.searchsorted(self._digests, digests, side) for side in ("left", "right")
        )
        starts, counts = np.unique([lows, highs - lows], axis=1)
        item_ids = self._seeds["item_id"].take(
            self._seed_rows[concat_ranges(starts, counts)]
        )
        return [span for span, is_match in zip(spans, highs > lows) if is_match], set(
            item_ids.to_pylist()
        ) - {None}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        seeds, widths = (self._seeds[name].to_pylist() for name in ("seed", "width"))
        for seed, width, count in zip(seeds, widths, self._window_counts.tolist()):
            key = seed.encode().decode("latin-1")
            automaton.add_word(
                key, _add_window_offsets(automaton.get(key, frozenset()), width, count)
            )
        automaton.make_automaton()
        return automaton


@cache
def _add_window_offsets(
    frames: frozenset[tuple[int, int]], width: int, count: int
) -> frozenset[tuple[int, int]]:
    """Add the (start, stop) word offsets of ``count`` windows from their seed's end. Cached to share equal sets."""
    return frames | {(stop - width, stop) for stop in range(count)}
