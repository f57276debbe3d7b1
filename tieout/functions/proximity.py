"""Bucketing that turns a range join into an equi-join without missing any pair within the maximum distance.

One side uses ``bucket_id`` as its join key and the other explodes ``buckets_in_range``. Each pair
within range then joins exactly once. Filter on the exact distance after the join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_id(value: Column, radius: int) -> Column:
    """Return an integer's bucket. Buckets are sized so that ``value +/- radius`` spans at most two."""
    return value if radius == 0 else value - F.pmod(value, 2 * radius + 1)


def buckets_in_range(value: Column, radius: int) -> Column:
    """Return the one or two buckets covering all integers within ``radius`` of the value."""
    return F.array_distinct(
        F.array(bucket_id(value - radius, radius), bucket_id(value + radius, radius))
    )
