"""A minimal perfect hash function (BBHash) over 128-bit keys, using just over three bits per key.

Keys are hashed into a bit array with two bits per key. Keys that do not collide set their bit, and
colliding keys move to the next, smaller level. A key's slot is the rank of its bit: the number of set
bits before it (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tieout.llm.arrays import mix_hash, lengths_to_offsets


class PerfectHash:
    """Maps ``n`` distinct keys, each a row of two unsigned 64-bit integers, one-to-one onto ``range(n)``."""

    def __init__(self, levels: Sequence[bytes]):
        self.levels = list(levels)
        self._words = np.frombuffer(b"".join(levels), "<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[bytes] = []
        while len(keys):
            n_bits = 64 * (len(keys) // 32 + 1)
            positions = _bit_positions(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").tobytes())
            keys = keys[~has_single_key[positions]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level_idx, level in enumerate(self.levels):
            word, bit = np.divmod(
                level_offset + _bit_positions(keys[pending], level_idx, 8 * len(level)),
                64,
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
            level_offset = level_offset + 8 * len(level)
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix_hash(mix_hash(keys[:, 0], level) ^ keys[:, 1]) % np.uint64(n_bits)
    ).astype(np.int64)
