"""Partition tables by trade id so that trade lookups benefit from partition pruning."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.values import parse
from tieout.sources import files
from tieout.spec import ReconSpec

STRIPE = "stripe"

# About a gigabyte of stored trades.
ROWS_PER_STRIPE = 30_000_000
MIN_STRIPES = 8
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class StripePartitioner:
    """Assigns ranges of ``width`` consecutive ids to ``count`` partitions (stripes) in round-robin order.

    Ids increase over time, so updates to recent trades touch few stripes. Round-robin assignment
    keeps the partition count fixed regardless of id growth or outliers.
    """

    count: int = 1_024
    width: int = 4_000_000

    @classmethod
    def fitted(cls, feeds_df: DataFrame, spec: ReconSpec) -> StripePartitioner:
        """Size a partitioner from a sample so that each stripe holds about ``ROWS_PER_STRIPE`` rows in one id range."""
        key = spec.key.name
        parsed_key = parse(spec.key, key, dict(feeds_df.dtypes)[key])
        sample_df = feeds_df.sample(_SAMPLE_FRACTION, seed=0).select(
            parsed_key.alias(key)
        )
        sample_size, quartiles = sample_df.select(
            F.count("*"), F.percentile_approx(key, [0.25, 0.75], 100)
        ).first()
        stripe_count = max(
            MIN_STRIPES, math.ceil(sample_size / _SAMPLE_FRACTION / ROWS_PER_STRIPE)
        )
        q1, q3 = quartiles or (0, 0)
        return cls(stripe_count, width=2 * (q3 - q1) // stripe_count + 1)

    def kept_at(self, spark: SparkSession, root: str) -> StripePartitioner:
        """Load the partitioner that the tables under ``root`` were created with, or persist this one if they are new."""
        return StripePartitioner(
            **files.run_once(spark, f"{root}/stripes.json", lambda: asdict(self))
        )

    def of(self, id_column: str) -> Column:
        """Return the stripe number for ``id_column``, or null if the id is null."""
        return F.expr(f"int(pmod({id_column} DIV {self.width}, {self.count}))")


def get_stripe_filter_and_count(df: DataFrame) -> tuple[Column, int]:
    """Return a partition filter for the stripes present in ``df``, along with its row count."""
    row_counts = dict(df.groupBy(STRIPE).count().collect())
    return F.col(STRIPE).isin(list(row_counts)), sum(row_counts.values())
