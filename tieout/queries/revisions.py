"""Incremental updates to feeds and results: corrections, upserts, orphan carry-over and daily backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.utc import utc_day
from tieout.operators import corrections
from tieout.operators.frames import union_sides
from tieout.operators.ordered import time_slices
from tieout.operators.reconciliation import compare_pairs, reconciled_rows, stamp_run
from tieout.plans.backfill import DailyRuns
from tieout.plans.carry_over import ReconciledHistory, clear_orphans, release_repaired
from tieout.plans.revisions import (
    CorrectedFeeds,
    RevisableResults,
    reconcile_corrected_trades,
)
from tieout.queries.tables import RUN, SPEC, read_both_sides, read_feeds, read_table
from tieout.sources.results import StoredResults
from tieout.sources.scratch import new_scratch_path
from tieout.spec import ReconSpec


def apply_feed_corrections(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Merge amendments and cancellations into the stored feeds in batches and return the result."""
    feeds = CorrectedFeeds(spark, new_scratch_path(spark, "corrected-feeds"))
    feeds.load(read_both_sides(spark, data_dir))
    corrections_df = read_table(spark, data_dir, "feed_corrections")
    for batch_filter in time_slices(corrections_df, "issued_at", batches):
        feeds.merge(corrections_df.filter(batch_filter))
    return feeds.read()


def reconcile_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored results incrementally, reconciling only the trades affected by corrections."""
    feeds_df = read_both_sides(spark, data_dir)
    results = RevisableResults(spark, new_scratch_path(spark, "results"))
    results.load(feeds_df, RUN)
    reconcile_corrected_trades(
        results, feeds_df, read_table(spark, data_dir, "feed_corrections"), RUN
    )
    return (
        results.ledger().withColumn("touched", F.col("revision") > 0).drop("revision")
    )


def outcome_history(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Return an audit trail of each corrected trade's outcomes with their validity intervals."""
    corrections_df = read_table(spark, data_dir, "feed_corrections")
    return corrections.outcome_history(
        read_both_sides(spark, data_dir), corrections_df, spec
    )


def upsert_reconciled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert this run's pairs into the previous run's results and label each row with its origin."""
    history = ReconciledHistory(spark, new_scratch_path(spark, "history"))
    history.load(read_table(spark, data_dir, "prior_reconciled"))
    pairs_df = reconciled_rows(
        stamp_run(compare_pairs(*read_feeds(spark, data_dir), SPEC), RUN), SPEC
    )
    return history.merge(pairs_df).select(
        "id", "date_a", "amount_a", "amount_b", "status", "run_id", "origin"
    )


def clear_prior_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous run's orphans, resolving those whose counterpart has since arrived."""
    quarantine_df = read_table(spark, data_dir, "prior_quarantine")
    outcomes_df = clear_orphans(
        quarantine_df,
        read_both_sides(spark, data_dir),
        new_scratch_path(spark, "open-orphans"),
        SPEC,
    )
    return outcomes_df.selectExpr(
        "id",
        "reason",
        "arrivals",
        "first_received",
        "outcome",
        "outcome_column AS reason_column",
    )


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the previous run's unparseable pairs after normalizing known non-standard formats."""
    results = StoredResults(spark, new_scratch_path(spark, "repaired"))
    repaired_df = release_repaired(
        read_table(spark, data_dir, "prior_quarantine"), results, RUN
    )
    return repaired_df.selectExpr(
        "stored.id",
        "stored.reason_column AS old_column",
        "repairs",
        "outcome",
        "reason_column",
        "released",
    )


def backfill_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one reconciliation run per arrival date and return each run's row counts by outcome."""
    feeds = read_feeds(spark, data_dir)
    runs = DailyRuns(spark, new_scratch_path(spark, "daily-runs"))
    start_date, end_date = (
        union_sides(*feeds)
        .select(utc_day(F.min("received_at")), utc_day(F.max("received_at")))
        .first()
    )
    if start_date:
        runs.backfill(*feeds, start_date, end_date)
    return runs.outcome_counts()
