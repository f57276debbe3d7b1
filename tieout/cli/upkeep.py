"""CLI commands for maintaining feeds and results between runs."""

from __future__ import annotations

from tieout.cli.command import Command, Invocation
from tieout.labels import QUARANTINE, RECONCILED
from tieout.operators.frames import union_sides, split_sides
from tieout.plans.backfill import DailyRuns
from tieout.plans.carry_over import ReconciledHistory, clear_orphans, release_repaired
from tieout.plans.intake import land_deliveries
from tieout.plans.revisions import (
    CorrectedFeeds,
    RevisableResults,
    reconcile_corrected_trades,
)
from tieout.plans.second_pass import run_second_pass
from tieout.sources import files
from tieout.sources.feeds import write_feed
from tieout.sources.parquet import write_parquet
from tieout.sources.results import StoredResults


def _land(call: Invocation) -> None:
    """Ingest CSV files with differing headers into a single CSV feed and list the rejected files."""
    lines_df = call.spark.read.parquet(call.args.lines)
    land_deliveries(
        lines_df, call.to_overwrite("feed"), call.to_overwrite("rejects"), call.spec
    )


def _backfill(call: Invocation) -> None:
    """Reconcile two Parquet feeds by arrival date, skipping days that are already complete."""
    runs = DailyRuns(call.spark, call.args.results, call.spec)
    days = runs.backfill(
        *call.parquet_feeds(), call.args.first, call.args.last, call.args.again
    )
    print(f"{len(days)} days run")


def _correct_feeds(call: Invocation) -> None:
    """Merge a batch of corrections into a stored copy of two Parquet feeds, creating it on the first run."""
    store = CorrectedFeeds(call.spark, call.args.folder, call.spec)
    if not store.is_loaded():
        store.load(union_sides(*call.parquet_feeds()))
    store.merge(call.spark.read.parquet(call.args.corrections))


def _correct_results(call: Invocation) -> None:
    """Reconcile two Parquet feeds in full once, then only the trades in the cumulative corrections."""
    feeds_df = union_sides(*call.parquet_feeds())
    store = RevisableResults(call.spark, call.args.folder, call.spec)
    if not store.is_loaded():
        store.load(feeds_df, call.run)
    reconcile_corrected_trades(
        store, feeds_df, call.spark.read.parquet(call.args.corrections), call.run
    )


def _export_feeds(call: Invocation) -> None:
    """Write the feeds that correct-feeds keeps as two CSV feeds."""
    store = CorrectedFeeds(call.spark, call.args.folder, call.spec)
    if not store.is_loaded():
        raise FileNotFoundError(f"{store.root} holds no corrected feeds")
    for feed_df, option in zip(split_sides(store.read()), ("feed-a", "feed-b")):
        write_feed(feed_df.select(call.spec.names), call.to_overwrite(option))


def _export_results(call: Invocation) -> None:
    """Write the results that correct-results or stream-reconcile keep as plain result folders."""
    store = RevisableResults(call.spark, call.args.folder, call.spec)
    if not files.exists(call.spark, store.table(RECONCILED).path):
        raise FileNotFoundError(f"{store.root} holds no results")
    store.export(call.to_overwrite("output"))


def _merge_run(call: Invocation) -> None:
    """Upsert a run's reconciled trades into the history table of all runs."""
    ReconciledHistory(call.spark, call.args.folder).merge(
        StoredResults(call.spark, call.args.results).read(RECONCILED)
    )


def _clear_orphans(call: Invocation) -> None:
    """Resolve a previous run's orphans against two Parquet feeds and write those that remain open."""
    feeds_df = union_sides(*call.parquet_feeds())
    outcomes_df = clear_orphans(
        call.results.read(QUARANTINE),
        feeds_df,
        call.to_overwrite("output"),
        call.spec_at_run,
    )
    for outcome, row_count in sorted(outcomes_df.groupBy("outcome").count().collect()):
        print(f"{outcome}: {row_count} rows")


def _explain_orphans(call: Invocation) -> None:
    """Run all matching strategies on the orphans of two Parquet feeds; write explanations/ and open/."""
    output_path = call.to_overwrite("output")
    notices_df = call.spark.read.parquet(call.args.notices)
    explanations_df = run_second_pass(
        *call.parquet_feeds(), notices_df, f"{output_path}/open", call.spec_at_run
    )
    write_parquet(explanations_df, f"{output_path}/explanations")


def _repair(call: Invocation) -> None:
    """Repair non-standard formats in a run's quarantine and write the released pairs and remaining rows."""
    repaired_results = StoredResults(call.spark, call.to_overwrite("output"), call.spec)
    release_repaired(call.results.read(QUARANTINE), repaired_results, call.run)


COMMANDS = (
    Command(_land, required="lines feed rejects", optional="spec"),
    Command(
        _backfill, required="feed-a feed-b results first last", optional="again spec"
    ),
    Command(
        _correct_feeds, required="feed-a feed-b corrections folder", optional="spec"
    ),
    Command(
        _correct_results,
        required="feed-a feed-b corrections folder",
        optional="spec run-time",
    ),
    Command(_export_feeds, required="folder feed-a feed-b", optional="spec"),
    Command(_export_results, required="folder output", optional="spec"),
    Command(_merge_run, required="results folder"),
    Command(
        _clear_orphans,
        required="results feed-a feed-b output",
        optional="spec run-time",
    ),
    Command(
        _explain_orphans,
        required="feed-a feed-b notices output",
        optional="spec run-time",
    ),
    Command(_repair, required="results output", optional="spec run-time"),
)
