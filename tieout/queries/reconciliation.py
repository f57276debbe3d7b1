"""Queries that reconcile the two feeds into the result tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tieout.labels import QUARANTINE, RECONCILED
from tieout.operators import reconciliation
from tieout.operators.reconciliation import (
    compare_pairs,
    outcome_ledger,
    reconcile,
    stamp_run,
)
from tieout.plans.reconcile import reconcile_files, verify_counts
from tieout.queries.tables import RUN, SPEC, export_feeds, read_feeds, read_table
from tieout.sources.results import StoredResults
from tieout.sources.scratch import new_scratch_path
from tieout.spec import TRADES, ReconSpec

# Looser spec for comparing the book of record with a feed on three fields, with dates limited to 2024.
BOOK_SPEC = ReconSpec(
    key=TRADES.key,
    fields=(
        replace(TRADES["amount"], minimum=-10_000, maximum=10_000, tolerance="1.00"),
        TRADES["merchant_id"],
        replace(
            TRADES["date"],
            minimum="2024-01-01",
            maximum="2024-12-31 23:59:59",
            tolerance=3_600,
        ),
    ),
    duplicates_on="value",
)


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the CSV feeds, verify the stored result counts and return every record's outcome."""
    feed_paths = export_feeds(spark, data_dir)
    results = StoredResults(spark, new_scratch_path(spark, "results"))
    reconcile_files(feed_paths, results, RUN, ledger_path=results.path("ledger"))
    verify_counts(results, feed_paths.manifest)
    return spark.read.parquet(results.path("ledger"))


def reconciled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ``reconciled`` table: every comparable pair with its typed values and status."""
    pairs_df = stamp_run(compare_pairs(*read_feeds(spark, data_dir), SPEC), RUN)
    return _stored(RECONCILED, reconciliation.reconciled_rows(pairs_df, SPEC))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ``quarantine`` table: orphans, duplicates and invalid records, with values as strings."""
    outcomes_df = stamp_run(reconcile(*read_feeds(spark, data_dir), SPEC), RUN)
    return _stored(QUARANTINE, reconciliation.quarantined_rows(outcomes_df, SPEC))


def reconcile_with_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the book of record against feed B using ``BOOK_SPEC``."""
    source_df, feed_b = (
        read_table(spark, data_dir, name) for name in ("source_txns", "feed_b")
    )
    return outcome_ledger(reconcile(source_df, feed_b, BOOK_SPEC), BOOK_SPEC)


def _stored(target: str, df: DataFrame) -> DataFrame:
    results = StoredResults(
        df.sparkSession, new_scratch_path(df.sparkSession, "results")
    )
    results.write(target, df)
    return results.read(target)
