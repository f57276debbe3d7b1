"""Queries that analyse the results of reconciling the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import controls, exceptions, source_checks
from tieout.operators.frames import union_sides
from tieout.operators.reconciliation import compare_pairs, reconcile
from tieout.queries.tables import RUN, SPEC, read_feeds, read_table
from tieout.spec import ReconSpec, Run


def orphan_trades(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Return unmatched records, classified by whether the counterpart is absent or duplicated."""
    return exceptions.classify_orphans(*read_feeds(spark, data_dir), spec)


def field_breaks(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Return one row per mismatched field in each pair, with the values from both sides."""
    return exceptions.field_breaks(
        compare_pairs(*read_feeds(spark, data_dir), spec), spec
    )


def open_exception_ageing(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC, run: Run = RUN
) -> DataFrame:
    """Aggregate breaks and quarantined records by age band, with their gross amounts."""
    outcomes_df = reconcile(*read_feeds(spark, data_dir), spec, keep=["received_at"])
    return exceptions.exception_ageing(outcomes_df, spec, run.started_at.date())


def tolerance_sweep(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Compute match counts and waived amount differences over a grid of date and amount tolerances."""
    return exceptions.tolerance_sweep(
        compare_pairs(*read_feeds(spark, data_dir), spec), spec
    )


def control_totals(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Check completeness by comparing each feed's row counts and amount totals with those of the results."""
    feeds = read_feeds(spark, data_dir)
    return controls.control_totals(union_sides(*feeds), reconcile(*feeds, spec), spec)


def three_way_attribution(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Use the book of record to determine which side is wrong for each mismatched field."""
    pairs_df = compare_pairs(*read_feeds(spark, data_dir), spec)
    return source_checks.three_way_attribution(
        pairs_df, read_table(spark, data_dir, "source_txns"), spec
    )


def break_rates_by_attribute(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Compare break rates by channel, merchant category and region with the overall rate."""
    pairs_df = compare_pairs(*read_feeds(spark, data_dir), spec)
    return source_checks.break_rates_by_attribute(
        pairs_df, read_table(spark, data_dir, "source_txns"), spec
    )
