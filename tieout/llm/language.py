"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean over its longest known n-grams. Each text is assigned the language with
the highest mean word score (Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method
for language identification", 2016).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    find_true_spans,
)
from tieout.llm.rows import text_bytes
from tieout.llm.tasks import Columns, annotate, map_batches, take, chunk_text_batches
from tieout.operators.skew import size_aware_join
from tieout.sources.scratch import materialize

UNDETERMINED = "und"
# Default frequency for a feature that is missing from one language but present in others.
UNSEEN_FREQUENCY = 1e-7
# A feature's level is its n-gram length, or this sentinel for a whole word.
_WORD_LEVEL = 0


@dataclass(frozen=True)
class LanguageModel:
    """Sparse model with one entry per observed (feature, language) pair, sorted by feature.

    ``gains`` are log frequencies relative to ``UNSEEN_FREQUENCY``, so a missing entry contributes zero.
    """

    languages: Sequence[str]
    longest_gram: int
    features: np.ndarray
    language_numbers: np.ndarray
    gains: np.ndarray

    def predict(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, its score and a ``has_letter`` flag for each text."""
        tokens = _TokenizedTexts(texts)
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                tokens.has_letter,
            )
        total_gains = np.zeros((len(texts), len(self.languages)))
        unscored_words = np.arange(len(tokens.owners))
        for level in (_WORD_LEVEL, *range(self.longest_gram, 0, -1)):
            features, word_positions = tokens.features(unscored_words, level)
            feature_ids = self._index.get_indexer(features)
            feature_ids, word_positions = (
                feature_ids[feature_ids >= 0],
                word_positions[feature_ids >= 0],
            )
            match_counts = np.bincount(word_positions, minlength=len(unscored_words))
            total_gains += self._add_up(
                feature_ids,
                tokens.owners[unscored_words[word_positions]],
                1 / match_counts[word_positions],
                len(texts),
            )
            unscored_words = unscored_words[match_counts == 0]
        # Words within a text are highly correlated, so normalise by the square root of the word count.
        logits = (
            total_gains
            / np.sqrt(np.bincount(tokens.owners, minlength=len(texts)).clip(1))[:, None]
        )
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = np.array(self.languages, object)[logits.argmax(axis=1)]
        return (
            np.where(tokens.has_letter, predictions, UNDETERMINED),
            scores * tokens.has_letter,
            tokens.has_letter,
        )

    @cached_property
    def _entries(self) -> tuple[np.ndarray, np.ndarray]:
        return find_runs(self.features)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features[self._entries[0]])

    def _add_up(
        self,
        feature_ids: np.ndarray,
        text_indices: np.ndarray,
        weights: np.ndarray,
        num_texts: int,
    ) -> np.ndarray:
        """Sum the weighted gains of known features by text and language."""
        starts, lengths = (values[feature_ids] for values in self._entries)
        entry_indices = concat_ranges(starts, lengths)
        num_languages = len(self.languages)
        flat_indices = (
            np.repeat(text_indices * num_languages, lengths)
            + self.language_numbers[entry_indices]
        )
        weighted_gains = np.repeat(weights, lengths) * self.gains[entry_indices]
        return np.bincount(
            flat_indices, weighted_gains, num_texts * num_languages
        ).reshape(num_texts, num_languages)


def fit_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 5_000,
    max_entries: int = 1_000_000,
    longest_gram: int = 5,
) -> LanguageModel:
    """Fit word and n-gram frequencies from the ``text`` and ``lang`` columns.

    Languages with more than ``documents_per_language`` rows are downsampled by row hash to roughly
    that size. The model keeps the ``max_entries`` most frequent entries, at 20 bytes each, to bound
    the broadcast size. Rows with a null ``lang`` or no letters contribute no features, and
    rows are not deduplicated.
    """
    training_df = labelled_docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"),
        text_bytes().alias("text"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )
    with_doc_counts_df = size_aware_join(
        training_df,
        training_df.groupBy("lang").agg(F.count("*").alias("documents")),
        ["lang"],
    )
    sampled_df = with_doc_counts_df.where(
        F.pmod("draw", "documents") < documents_per_language
    ).select("lang", "text")
    counts_schema = "lang string, level int, feature long, n long"
    partial_counts_df = map_batches(
        sampled_df, partial(_count_features, longest_gram), counts_schema
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "level", "feature").agg(
            F.sum("n").alias("n")
        ),
        "features",
    )
    totals_df = counts_df.groupBy("lang", "level").agg(F.sum("n").alias("total"))
    entries = (
        size_aware_join(counts_df, totals_df, ["lang", "level"])
        .selectExpr("feature", "lang", f"ln(n / total / {UNSEEN_FREQUENCY}) AS gain")
        .where("gain > 0")
        .orderBy(F.desc("gain"), "feature", "lang")
        .limit(max_entries)
        .toArrow()
        .sort_by("feature")
    )
    language_indices, languages = pd.factorize(entries["lang"].to_pandas(), sort=True)
    return LanguageModel(
        languages=tuple(languages),
        longest_gram=longest_gram,
        features=entries["feature"].to_numpy(),
        language_numbers=language_indices.astype(np.int32),
        gains=entries["gain"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``has_letter`` columns, based only on each row's text.

    Texts that are null or have no letters are labelled ``und`` with score 0, as are all texts if the
    model is empty. Ties resolve to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction_schema = "lang_pred string, score double, has_letter boolean"
    return annotate(
        docs, lambda texts: broadcast_model.value.predict(texts), prediction_schema
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """Keep documents that contain letters, score at least ``min_score`` and match ``languages``, if given."""
    predictions_df = identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), model
    )
    language_filter = (
        F.lit(True) if languages is None else F.col("lang_pred").isin(list(languages))
    )
    return predictions_df.where(
        F.col("has_letter") & language_filter & (F.col("score") >= min_score)
    ).select("document.*")


def _count_features(longest_gram: int, batches: Iterator[Columns]) -> Iterator[tuple]:
    """Count features in each single-language chunk, extracting n-grams only once per distinct word."""
    language_batches = (
        take(batch, batch["lang"] == lang)
        for batch in batches
        for lang in set(batch["lang"])
    )
    for chunk in chunk_text_batches(language_batches, 1 << 21):
        tokens = _TokenizedTexts(chunk["text"])
        codes, unique_features = pd.factorize(
            tokens.features(np.arange(len(tokens.owners)), _WORD_LEVEL)[0]
        )
        unique_word_indices = np.empty(len(unique_features), np.int64)
        word_counts = np.bincount(codes)
        unique_word_indices[codes] = np.arange(len(codes))
        for level in range(longest_gram + 1):
            features, word_positions = tokens.features(unique_word_indices, level)
            codes, unique_features = pd.factorize(features)
            counts = np.bincount(codes, word_counts[word_positions]).astype(np.int64)
            yield np.repeat(chunk["lang"][:1], len(counts)), np.full(
                len(counts), level
            ), unique_features, counts


class _TokenizedTexts:
    """Texts tokenized into lowercase runs of letters and combining marks. Texts without letters have no tokens."""

    def __init__(self, texts: Sequence[bytes]):
        decoded = [text.decode(errors="replace") for text in texts]
        self.has_letter = np.array(
            [any(map(str.isalpha, text)) for text in decoded], bool
        )
        decoded = [
            text if has_letter else ""
            for text, has_letter in zip(decoded, self.has_letter)
        ]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        translation_table = np.zeros(unique_code_points[-1] + 1, np.uint32)
        translation_table[unique_code_points] = [
            ord(_normalise_char(chr(code_point))) for code_point in unique_code_points
        ]
        normalised = translation_table.take(code_points)
        self._starts, self._ends = find_true_spans(normalised != ord(" "))
        self._hashes = RollingHash(normalised)
        word_offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in decoded])
        )
        self.owners = parent_indices(np.diff(word_offsets))

    def features(
        self, word_indices: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' feature hashes and, for each hash, its word's position in ``word_indices``.

        Words are padded with a space on each side for n-grams, but a lone space is not a unigram.
        """
        starts = self._starts[word_indices]
        ends = self._ends[word_indices]
        word_positions = np.arange(len(word_indices))
        if level != _WORD_LEVEL:
            padding = int(level > 1)
            ngram_counts = (ends - starts + 2 * padding + 1 - level).clip(0)
            starts = concat_ranges(starts - padding, ngram_counts)
            word_positions = parent_indices(ngram_counts)
            ends = starts + level
        return self._hashes.between(starts, ends).view(np.int64) ^ level, word_positions


def _normalise_char(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
