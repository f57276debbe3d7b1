"""Document quality scoring by labelling lines with a conditional random field (CRF).

The CRF uses the features of each line and its neighbours (see ``line_features``) and models the tendency
of good and bad lines to occur in runs. A document's score is the expected fraction of its bytes in
good lines, so a bad footer has little effect on a long article.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tieout.llm.crf import LinearChainCRF, fit_crf
from tieout.llm.line_features import line_features
from tieout.llm.rows import text_bytes
from tieout.llm.tasks import (
    Columns,
    annotate,
    to_list_array,
    map_batches,
    chunk_text_batches,
)
from tieout.operators.skew import size_aware_join

LINES_PER_PASSAGE = 32


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_passages: int = 6_000
) -> LinearChainCRF:
    """Train a CRF on documents whose ``quality`` in ``labels`` is 1 or 0. Lines inherit their document's label.

    Labelled texts are split into passages of up to ``LINES_PER_PASSAGE`` lines, and at most
    ``max_passages`` of them are sampled by hash for training. Passages are concatenated in pairs so
    that the training sequences also contain label transitions.

    Labels with a null id or quality are ignored, as are documents with conflicting labels. Duplicate
    rows count once. With no labels, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter("quality = highest")
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = (
        valid_labels.orderBy(F.xxhash64("doc_id"))
        .limit(max_passages)
        .select("doc_id", "quality")
    )
    sampled_docs = size_aware_join(
        docs.select("doc_id", text_bytes().alias("text")), sampled_labels, ["doc_id"]
    ).distinct()
    passages = map_batches(
        sampled_docs.drop("doc_id"),
        _split_into_passages,
        "draw long, quality int, lines long, features binary",
    )
    training_data = passages.orderBy("draw", "quality").limit(max_passages).toArrow()
    lengths = training_data["lines"].to_numpy()
    n_features = line_features([b""])[0].shape[1]
    features = np.frombuffer(
        b"".join(training_data["features"].to_pylist()), np.float32
    ).reshape(-1, n_features)
    sequence_lengths = np.add.reduceat(lengths, np.arange(0, len(lengths), 2))
    return fit_crf(
        features,
        np.repeat(training_data["quality"].to_numpy(), lengths),
        sequence_lengths,
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``line_scores``, each line's probability of being good, and ``score``, their length-weighted mean.

    Lines are split on line feeds, and a line's length includes its terminator. A null text is scored as
    an empty string, which is a single empty line. A score depends only on the row's text.
    """

    def score_batch(texts: Sequence[bytes]) -> tuple:
        features, lengths, line_counts = line_features(texts)
        line_scores = model.marginals(features, line_counts)
        doc_indices = parent_indices(line_counts)
        return np.bincount(doc_indices, line_scores * (lengths + 1)) / np.bincount(
            doc_indices, lengths + 1
        ), to_list_array(line_scores, line_counts)

    return annotate(docs, score_batch, "score double, line_scores array<double>")


def _split_into_passages(batches: Iterator[Columns]) -> Iterator[tuple]:
    for batch in chunk_text_batches(batches):
        features, _, line_counts = line_features(batch["text"])
        passage_counts = -(-line_counts // LINES_PER_PASSAGE)
        bounds = lengths_to_offsets(line_counts)
        doc_indices = parent_indices(passage_counts)
        starts = bounds[doc_indices] + LINES_PER_PASSAGE * concat_ranges(
            0, passage_counts
        )
        ends = np.minimum(starts + LINES_PER_PASSAGE, bounds[doc_indices + 1])
        serialized_features = [
            features[start:end].tobytes() for start, end in zip(starts, ends)
        ]
        sampling_keys = [
            xxhash.xxh3_64_intdigest(content) >> 1 for content in serialized_features
        ]
        yield sampling_keys, batch["quality"][
            doc_indices
        ], ends - starts, serialized_features
