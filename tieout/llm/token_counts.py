"""Per-document token counts, computed without tokenising the full corpus.

Texts are split into pre-tokens at boundaries that no token can cross. Each distinct pre-token is tokenised
once, and a document's count is the sum of frequency times piece count over its pre-tokens. Token ids are
never stored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import parent_indices, find_runs
from tieout.llm.rows import text_bytes
from tieout.llm.tasks import annotate, to_list_array, to_struct_array
from tieout.llm.vocabularies import Vocabulary, load_vocabulary
from tieout.sources.scratch import materialize

# Limit the number and length of the pre-tokens in the broadcast lookup table, to 16 MB in total.
MAX_COMMON = 250_000
MAX_COMMON_BYTES = 64
SAMPLED_DOCUMENTS = 10_000


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common: int = MAX_COMMON
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 length) and ``n_tokens`` for each row of ``docs``.

    Counts match the tokenizer's own output without BOS/EOS tokens, truncation or padding; see
    ``load_vocabulary`` for supported file formats. A null or empty text has no tokens. Rows are counted
    independently, even if their ids are null or duplicated.

    Frequent pre-tokens account for most of the join's rows and all of its hot keys. Up to ``max_common``
    of them are therefore selected from a sample and broadcast for a map-side lookup, and only the rest
    are shuffled. Sampling affects only the join strategy, never the counts.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )
    texts = docs.select(
        "doc_id", "text", F.length(text_bytes()).cast("long").alias("n_bytes")
    )
    common_piece_counts = _find_common_pre_tokens(texts, vocabulary, max_common)
    indexed_docs = _with_pre_token_frequencies(
        texts, vocabulary, common_piece_counts
    ).withColumn("row", F.monotonically_increasing_id())
    doc_stats = materialize(indexed_docs.drop("text"), "pre-tokens")
    rare_pre_tokens = doc_stats.select("row", F.inline("rare"))
    rare_token_counts = (
        rare_pre_tokens.join(
            _with_piece_counts(rare_pre_tokens.select("text").distinct(), vocabulary),
            "text",
        )
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    totals = doc_stats.join(rare_token_counts, "row", "left")
    return totals.selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _find_common_pre_tokens(
    texts: DataFrame, vocabulary: Broadcast[Vocabulary], limit: int
) -> dict[bytes, int]:
    """Return piece counts for the pre-tokens with the highest document frequency in a sample."""
    sample = texts.sample(min(1.0, SAMPLED_DOCUMENTS / max(1, texts.count())), seed=0)
    doc_frequencies = (
        _with_pre_token_frequencies(sample, vocabulary, {})
        .select(F.inline("rare"))
        .groupBy("text")
        .count()
    )
    top_pre_tokens = (
        doc_frequencies.filter(f"count > 1 AND length(text) <= {MAX_COMMON_BYTES}")
        .orderBy(F.desc("count"), "text")
        .limit(limit)
    )
    piece_counts = _with_piece_counts(top_pre_tokens, vocabulary).toArrow()
    return dict(
        zip(piece_counts["text"].to_numpy(), piece_counts["pieces"].to_numpy().tolist())
    )


def _with_piece_counts(
    pre_tokens: DataFrame, vocabulary: Broadcast[Vocabulary]
) -> DataFrame:
    return annotate(
        pre_tokens, lambda texts: [vocabulary.value.count_pieces(texts)], "pieces long"
    )


def _with_pre_token_frequencies(
    docs: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    common_piece_counts: dict[bytes, int],
) -> DataFrame:
    """Add ``common_tokens``, the token count of the common pre-tokens, and ``rare``, the rest with their frequencies."""
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(common_piece_counts)

    def compute_frequencies(texts: Sequence[bytes]) -> tuple[np.ndarray, pa.Array]:
        pre_tokens, lengths = vocabulary.value.pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        dictionary = encoded.dictionary
        get_piece_count = broadcast_counts.value.get
        packed_keys = np.sort(
            parent_indices(lengths) << 32 | encoded.indices.to_numpy()
        )
        starts, frequencies = find_runs(packed_keys)
        doc_indices = packed_keys[starts] >> 32
        codes = packed_keys[starts] & 0xFFFFFFFF
        piece_counts = np.array(
            [
                get_piece_count(text, -1)
                for text in dictionary.to_numpy(zero_copy_only=False)
            ],
            np.int64,
        )[codes]
        is_rare = piece_counts < 0
        rare_entries = to_struct_array(
            text=dictionary.take(codes[is_rare]),
            frequency=frequencies[is_rare].astype(np.int32),
        )
        common_token_counts = np.bincount(
            doc_indices, frequencies * piece_counts.clip(0), len(texts)
        ).astype(np.int64)
        return common_token_counts, to_list_array(
            rare_entries, np.bincount(doc_indices[is_rare], minlength=len(texts))
        )

    return annotate(
        docs,
        compute_frequencies,
        "common_tokens long, rare array<struct<text: binary, frequency: int>>",
    )
