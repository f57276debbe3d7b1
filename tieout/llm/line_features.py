"""Per-line feature extraction: character classes, word statistics and repetition.

No feature requires a word list, so they apply to any language that separates words with spaces.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tieout.llm.arrays import RollingHash, mix_hash, lengths_to_offsets, parent_indices
from tieout.llm.texts import Words

# Byte-level character classes. Any other ASCII byte is a "symbol", and all non-ASCII bytes are "foreign".
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".",
    "outcry": "!?",
    "punctuation": ",;:'\"()-",
}
_CHAR_CLASS_IDS = {
    name: class_id
    for class_id, name in enumerate([*_CHAR_CLASSES, "symbol", "foreign"])
}
_CHAR_CLASS_BY_BYTE = np.repeat(
    [_CHAR_CLASS_IDS["symbol"], _CHAR_CLASS_IDS["foreign"]], 128
).astype(np.uint8)
for _name, _characters in _CHAR_CLASSES.items():
    _CHAR_CLASS_BY_BYTE[list(_characters.encode())] = _CHAR_CLASS_IDS[_name]

_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 4


def line_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per line, each line's length in bytes, and each text's line count.

    A row contains the features of the current, previous and next lines, plus flags for the first and last
    line of a text. A missing neighbour is filled in with the current line's features.
    """
    line_counts = np.array([text.count(b"\n") + 1 for text in texts], np.int64)
    features, lengths = _single_line_features(texts, parent_indices(line_counts))
    line_indices = np.arange(len(features))
    offsets = lengths_to_offsets(line_counts)
    is_first = np.isin(line_indices, offsets)
    is_last = np.isin(line_indices + 1, offsets)
    return (
        np.column_stack(
            [
                features,
                features[line_indices - ~is_first],
                features[line_indices + ~is_last],
                is_first,
                is_last,
            ]
        ),
        lengths,
        line_counts,
    )


def _single_line_features(
    texts: Sequence[bytes], line_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    char_classes = _CHAR_CLASS_BY_BYTE.take(data)
    line_ends = np.flatnonzero(data == ord("\n"))
    line_sizes = np.diff(line_ends, prepend=-1)
    num_classes = len(_CHAR_CLASS_IDS)
    class_counts = np.bincount(
        np.repeat(np.arange(len(line_ends)) * num_classes, line_sizes) + char_classes,
        minlength=len(line_ends) * num_classes,
    )

    words = Words(texts)
    word_counts = np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
    word_to_line = parent_indices(word_counts)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    word_to_text = line_to_text[word_to_line]
    word_indices = np.arange(len(hashes))
    phrase_starts = np.maximum(
        word_indices + 1 - _PHRASE_WORDS, words.offsets[word_to_text]
    )
    phrase_hashes = RollingHash(hashes).between(phrase_starts, word_indices + 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line, values, len(line_ends)) / word_counts.clip(1)

    ratios = np.column_stack(
        [
            class_counts.reshape(-1, num_classes) / line_sizes[:, None],
            mean_over_words(word_lengths <= _SHORT_WORD_LENGTH),
            mean_over_words(char_classes[words.starts] == _CHAR_CLASS_IDS["upper"]),
            mean_over_words(char_classes[words.ends - 1] == _CHAR_CLASS_IDS["symbol"]),
            mean_over_words(_is_duplicate_in_scope(hashes, word_to_line)),
            mean_over_words(_is_duplicate_in_scope(phrase_hashes, word_to_text)),
        ]
    )
    features = [
        ratios,
        np.sqrt(ratios),
        np.log(line_sizes),
        np.log1p(word_counts),
        np.log1p(mean_over_words(word_lengths)),
        char_classes[line_ends + 1 - line_sizes] == _CHAR_CLASS_IDS["upper"],
        char_classes[line_ends - 1] == _CHAR_CLASS_IDS["stop"],
    ]
    return np.column_stack(features).astype(np.float32), line_sizes - 1


def _is_duplicate_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    return pd.Index(hashes ^ mix_hash(scope_ids.view(np.uint64))).duplicated()
