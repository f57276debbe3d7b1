"""Financial control reports for run sign-off and month-end close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import balances, controls, run_comparison
from tieout.operators.reconciliation import compare_pairs, reconcile, reconciled_rows
from tieout.operators.roll_forward import roll_forward
from tieout.queries.tables import (
    SPEC,
    read_both_sides,
    read_feeds,
    read_prior_results,
    read_table,
)
from tieout.spec import ReconSpec


def prior_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the previous run's stored rows by status and reason, for validation against a manifest."""
    return controls.outcome_counts(*read_prior_results(spark, data_dir))


def outcome_drift(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Detect drift in the outcome distribution since the previous run, which may indicate a feed change."""
    prior_df = controls.union_stored_outcomes(*read_prior_results(spark, data_dir))
    return run_comparison.outcome_drift(
        prior_df, reconcile(*read_feeds(spark, data_dir), spec)
    )


def restated_trades(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Summarize status and exposure changes for trades from the previous run that this run restates."""
    current_df = reconciled_rows(
        compare_pairs(*read_feeds(spark, data_dir), spec), spec, keep=()
    )
    return run_comparison.restatements(
        read_table(spark, data_dir, "prior_reconciled"), current_df
    )


def balance_bridge(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Break down the difference between the two sides' totals by outcome."""
    return controls.balance_bridge(reconcile(*read_feeds(spark, data_dir), spec), spec)


def exception_roll_forward(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Return daily opening, opened, cleared and closing counts of breaks and quarantined records."""
    return roll_forward(read_both_sides(spark, data_dir), spec)


def month_end_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the previous run's pairs whose sides are booked in different months, including matched pairs."""
    return controls.cutoff_differences(read_table(spark, data_dir, "prior_reconciled"))


def differing_id_ranges(
    spark: SparkSession,
    data_dir: str,
    spec: ReconSpec = SPEC,
    widths: Sequence[int] = (4_096, 64, 4),
) -> DataFrame:
    """Find narrow id ranges where feed A differs from the book of record, using only checksums."""
    source_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("source_txns", "feed_a")
    )
    return balances.differing_id_ranges(source_df, feed_df, spec, widths)
