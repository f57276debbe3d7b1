"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are counted by their
128-bit hashes, and the distinct hashes are partitioned into shards. Each shard uses a minimal perfect
hash to index arrays of fingerprints, document counts and keepers (the id of the document that retains
each line). Documents probe these arrays, so line text is never shuffled or joined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.perfect_hash import PerfectHash
from tieout.llm.rows import left_join_results, text_digest, with_struct_fields
from tieout.llm.tasks import annotate, to_list_array, to_struct_array
from tieout.operators.frames import make_struct
from tieout.operators.skew import size_aware_join
from tieout.sources.scratch import materialize, materialize_with_count

LINES_PER_SHARD = 1 << 16
PROBES_PER_GROUP = 500_000
MAX_BROADCAST_BYTES = 64 << 20
# Covers the fingerprint, document count, keeper id and amortized perfect hash overhead.
_BYTES_PER_LINE = 19
_MAX_COUNT = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class LineIndex:
    """An index of a corpus's repeated lines, materialized as a table with one row per non-empty shard."""

    shards: DataFrame
    shard_count: int
    line_count: int
    min_length: int


def build_line_index(
    docs: DataFrame, min_length: int = 20, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Build an index of document frequencies for line keys of at least ``min_length`` characters.

    Keys that occur in only one document are omitted, since a fingerprint mismatch already identifies them.
    """
    doc_line_hashes = (
        _explode_line_hashes(
            docs.select(_non_null_doc_id().alias("holder"), "text"), min_length
        )
        .drop("line")
        .distinct()
    )
    counts = doc_line_hashes.groupBy("hash", "fingerprint").agg(
        F.count("*").alias("n"), F.max("holder").alias("keeper")
    )
    repeated_lines, line_count = materialize_with_count(counts.filter("n > 1"), "lines")
    shard_count = max(1, math.ceil(line_count / lines_per_shard))
    shards = (
        repeated_lines.withColumn("shard", F.pmod("hash", F.lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(_IndexShard.build, _IndexShard.SCHEMA)
    )
    return LineIndex(
        materialize(shards, "line-index"), shard_count, line_count, min_length
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_documents`` documents, except from the one with the largest id.

    The remaining lines stay in ``text``, joined by newlines. Adds ``n_lines`` (the original line count),
    ``n_dropped`` and ``dropped_lines`` (zero-based line numbers). If ``index`` is omitted, it is built
    from ``docs``.

    A null or empty text counts as one empty line and is left unchanged; a text with all its lines removed
    becomes empty. Rows with the same id count as one document, but all of them are returned. Null ids are
    treated as a single id that sorts before all others.

    An index of up to ``max_broadcast_bytes`` is broadcast. For a larger index, the documents' line hashes
    are shuffled to the matching shards. Both strategies give the same result.
    """
    if not 2 <= min_documents <= _MAX_COUNT:
        raise ValueError(f"min_documents must lie between 2 and {_MAX_COUNT}")
    index = index or build_line_index(docs)
    probe = (
        _probe_with_broadcast
        if index.line_count * _BYTES_PER_LINE <= max_broadcast_bytes
        else _probe_with_shuffle
    )
    text = F.col("text")
    dropped_lines = F.col("dropped_lines")
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    counts = make_struct(
        n_lines=F.coalesce(newline_count + 1, F.lit(1)).cast("long"),
        n_dropped=F.size(dropped_lines).cast("long"),
    )
    with_counts = with_struct_fields(
        probe(docs, index, min_documents), counts, ["n_lines", "n_dropped"]
    )
    return with_counts.withColumn(
        "text",
        F.when(F.col("n_dropped") > 0, _remove_lines(text, dropped_lines)).otherwise(
            text
        ),
    )


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shard_rows = index.shards.toArrow().to_pylist()
    shards = docs.sparkSession.sparkContext.broadcast(
        {row["shard"]: _IndexShard(row) for row in shard_rows}
    )
    shard_count = index.shard_count
    min_length = index.min_length

    def probe_batch(texts: Sequence[bytes], doc_ids: pa.Array) -> list[pa.Array]:
        text_indices, line_numbers, keys = _hash_lines(texts, min_length)
        shard_ids = keys[:, 0] % shard_count
        drop_mask = np.zeros(len(line_numbers), bool)
        for shard_id in shards.value.keys() & set(shard_ids.tolist()):
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shards.value[shard_id].drops(
                keys[in_shard],
                doc_ids.to_numpy()[text_indices[in_shard]],
                min_documents,
            )
        return [
            to_list_array(
                line_numbers[drop_mask],
                np.bincount(text_indices[drop_mask], minlength=len(texts)),
            )
        ]

    return annotate(docs, probe_batch, "dropped_lines array<int>", _non_null_doc_id())


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Cogroup probes with index shards, salting and replicating hot shards to handle skew from very common lines."""
    join_keys = {"holder": _non_null_doc_id(), "digest": text_digest()}
    keyed_docs = docs.select(
        *[column.alias(name) for name, column in join_keys.items()], "text"
    )
    hashes = _explode_line_hashes(keyed_docs, index.min_length).withColumn(
        "shard", F.pmod("hash", F.lit(index.shard_count))
    )
    probes = materialize(hashes, "probes")
    salt_counts = materialize(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / PROBES_PER_GROUP).alias("salts")
        ),
        "loads",
    )
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), "holder", "digest", "line"), "salts"
    )
    salted_probes = size_aware_join(probes, salt_counts, ["shard"]).withColumn(
        "salt", salt
    )
    replicated_shards = index.shards.join(salt_counts, "shard").withColumn(
        "salt", F.explode(F.expr("sequence(0, salts - 1)"))
    )

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(probe_table.num_rows, bool)
        for row in shard_table.to_pylist():
            drop_mask = _IndexShard(row).drops(
                _get_hash_keys(probe_table),
                probe_table["holder"].to_numpy(),
                min_documents,
            )
        return probe_table.filter(drop_mask).select(["holder", "digest", "line"])

    cogrouped = salted_probes.groupBy("shard", "salt").cogroup(
        replicated_shards.drop("salts").groupBy("shard", "salt")
    )
    dropped_lines = cogrouped.applyInArrow(
        probe_shard, "holder long, digest binary, line int"
    )
    per_document = dropped_lines.groupBy(*join_keys).agg(
        F.sort_array(F.collect_set("line")).alias("dropped_lines")
    )
    return left_join_results(docs, per_document, **join_keys).withColumn(
        "dropped_lines", F.coalesce("dropped_lines", F.array())
    )


class _IndexShard:
    """The perfect hash and lookup arrays deserialized from one row of a ``LineIndex``."""

    SCHEMA = "shard long, levels array<binary>, fingerprints binary, counts binary, keepers binary"

    def __init__(self, row: dict):
        self._hash = PerfectHash(row["levels"])
        self._fingerprints = np.frombuffer(row["fingerprints"], np.int64)
        self._counts = np.frombuffer(row["counts"], np.uint16)
        self._keepers = np.frombuffer(row["keepers"], np.int64)

    @staticmethod
    def build(lines: pa.Table) -> pa.Table:
        keys = _get_hash_keys(lines).view(np.uint64)
        perfect_hash = PerfectHash.over(keys)
        by_slot = lines.take(np.argsort(perfect_hash.slots(keys)))
        row = {
            "shard": lines["shard"][0].as_py(),
            "levels": perfect_hash.levels,
            "fingerprints": by_slot["fingerprint"].to_numpy().tobytes(),
            "counts": by_slot["n"]
            .to_numpy()
            .clip(max=_MAX_COUNT)
            .astype(np.uint16)
            .tobytes(),
            "keepers": by_slot["keeper"].to_numpy().tobytes(),
        }
        return pa.Table.from_pylist([row])

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the (key, document id) pairs whose line should be dropped."""
        slots = self._hash.slots(keys.view(np.uint64))
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )


def _non_null_doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))


def _get_hash_keys(lines: pa.Table) -> np.ndarray:
    return np.stack([lines["hash"].to_numpy(), lines["fingerprint"].to_numpy()], axis=1)


def _hash_lines(
    texts: Sequence[bytes], min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, line number and two 64-bit hash halves of each line whose key meets ``min_length``."""
    text_indices, line_numbers, digests = [], [], []
    for text_index, text in enumerate(texts):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                text_indices.append(text_index)
                line_numbers.append(line_number)
                digests.append(xxhash.xxh3_128_digest(key))
    keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return np.array(text_indices, np.int64), np.array(line_numbers, np.int32), keys


def _explode_line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Explode documents into one row per eligible line, replacing ``text`` with ``line``, ``hash`` and ``fingerprint``."""

    def hash_batch(texts: Sequence[bytes]) -> list[pa.Array]:
        text_indices, line_numbers, keys = _hash_lines(texts, min_length)
        line_hashes = to_struct_array(
            line=line_numbers, hash=keys[:, 0], fingerprint=keys[:, 1]
        )
        return [
            to_list_array(line_hashes, np.bincount(text_indices, minlength=len(texts)))
        ]

    hashed_docs = annotate(
        docs,
        hash_batch,
        "lines array<struct<line: int, hash: long, fingerprint: long>>",
    )
    return hashed_docs.select("*", F.inline("lines")).drop("text", "lines")


def _remove_lines(text: Column, dropped_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_lines
        )
        return F.array_join(
            F.transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    # Bind the split result to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
