"""Deterministic pseudo-random values derived from row content.

``rand(seed)`` depends on row order and partitioning, so a retried task could produce different values.
Hashing gives the same values across runs and clusters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform sample from [0, 1). Samples with different salts are independent."""
    hashed = F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)
    return F.shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )


def uniform_int(sample: Column, low: int, high: int) -> Column:
    """Map a uniform sample to an integer between ``low`` and ``high``, inclusive."""
    return F.lit(low) if low == high else F.floor(sample * (high - low + 1)) + low
