"""Trends, concentrations and likely causes of the previous run's breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import break_analysis
from tieout.queries.tables import SPEC, read_table
from tieout.spec import ReconSpec


def daily_break_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily breaks and exposure, flagging days whose break rate spikes above the trailing baseline."""
    return break_analysis.daily_break_trend(
        read_table(spark, data_dir, "prior_reconciled")
    )


def break_patterns(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Classify each difference by likely cause: sign flip, decimal shift, transposed digits or time offset."""
    return break_analysis.break_patterns(
        read_table(spark, data_dir, "prior_reconciled"), spec
    )


def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades, breaks and exposure over a cube of month, client and status, for drill-down."""
    return break_analysis.exposure_cube(read_table(spark, data_dir, "prior_reconciled"))


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pairs by exposure to show which ones account for most of the total."""
    return break_analysis.exposure_concentration(
        read_table(spark, data_dir, "prior_reconciled")
    )


def client_break_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a worklist of each client's five largest breaks."""
    return break_analysis.client_break_worklist(
        read_table(spark, data_dir, "prior_reconciled")
    )


def card_break_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive breaks per card, which suggest a persistent issue."""
    return break_analysis.card_break_streaks(
        read_table(spark, data_dir, "prior_reconciled")
    )


def merchant_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchant ids that are repeatedly mismatched between the feeds, so the mapping can be fixed once."""
    return break_analysis.merchant_alias_groups(
        read_table(spark, data_dir, "prior_reconciled")
    )
