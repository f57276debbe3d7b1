"""Approximate queries based on sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import estimates
from tieout.operators.reconciliation import outcome_ledger, reconcile
from tieout.queries.tables import SPEC, read_both_sides, read_feeds, read_table
from tieout.sources.parquet import store
from tieout.sources.scratch import new_scratch_path
from tieout.spec import ReconSpec


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Estimate quantiles of the amount and date differences, to help tune tolerances."""
    return estimates.gap_quantiles(
        read_table(spark, data_dir, "prior_reconciled"), spec
    )


def approx_feed_overlap(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Estimate each feed's distinct id count and the overlap between feeds from stored sketches."""
    sketches = estimates.id_sketches(read_both_sides(spark, data_dir), spec)
    return estimates.feed_overlap(
        store(sketches, new_scratch_path(spark, "id-sketches"))
    )


def approx_break_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: client and merchant combinations that account for a significant share of breaks."""
    return estimates.break_hotspots(read_table(spark, data_dir, "prior_reconciled"))


def sampled_outcome_counts(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Estimate the run's outcome counts from a 10% sample of trades."""
    return estimates.sampled_outcome_counts(*read_feeds(spark, data_dir), spec)


def audit_sample(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Draw a stratified random sample for manual review, equal-sized per outcome and with sampling weights."""
    return estimates.audit_sample(
        outcome_ledger(reconcile(*read_feeds(spark, data_dir), spec), spec)
    )
