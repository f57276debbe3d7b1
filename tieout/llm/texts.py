"""Finding the words of many UTF-8 texts at once, inside a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

from tieout.llm.arrays import RollingHash, lengths_to_offsets, find_true_spans

# Long regular strings can collide under a polynomial hash, so longer words are hashed one by one.
_MAX_PLAIN_WORD_BYTES = 64


class Words:
    """The runs of bytes other than ASCII white space, with A-Z in lower case.

    Positions refer to the texts laid end to end, with a line feed after each.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
        self.starts, self.ends = find_true_spans(
            (self.data != 32) & ((self.data < 9) | (self.data > 13))
        )
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Bytes count from one, or trailing zero bytes would not show."""
        hashes = RollingHash(self.data + np.uint16(1)).between(self.starts, self.ends)
        for word in np.flatnonzero(self.ends - self.starts > _MAX_PLAIN_WORD_BYTES):
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes
