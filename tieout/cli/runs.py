"""Batch pipeline commands: build test feeds, reconcile, validate and load."""

from __future__ import annotations

import secrets

from tieout.cli.command import EXIT_CHECK_FAILED, Command, Invocation
from tieout.fault_plan import TRADE_FAULTS, FaultPlan
from tieout.labels import TARGETS
from tieout.operators.frames import union_sides
from tieout.plans.build_feeds import build_feeds
from tieout.plans.full_run import FullRun
from tieout.plans.publish import audit_tables, create_views, verify_and_publish
from tieout.plans.reconcile import reconcile_files, verify_counts
from tieout.plans.scheduled_run import ScheduledRun
from tieout.sources.feeds import FeedPaths
from tieout.sources.warehouse import Warehouse
from tieout.spec import TRADES


def _build_feeds(call: Invocation) -> None:
    """Copy a clean CSV extract to feed A, inject labelled faults into feed B, and write the manifest."""
    build_feeds(
        call.spark, call.args.source, _get_feed_paths(call), _build_fault_plan(call)
    )


def _reconcile(call: Invocation) -> None:
    """Reconcile two CSV feeds into Parquet results, and validate them against the manifest if one is given."""
    reconcile_files(
        _get_feed_paths(call), call.results, call.run, call.to_overwrite("ledger")
    )
    print(f"run {call.run.run_id}")
    print(verify_counts(call.results, call.args.manifest))


def _setup(call: Invocation) -> None:
    """Create the namespace and result tables if they do not exist, and define the dashboard views."""
    _open_warehouse(call, set_up=True)


def _load(call: Invocation) -> None:
    """Overwrite the published tables with stored results, unless their counts differ from the manifest."""
    verify_and_publish(
        call.results, call.args.manifest, _open_warehouse(call, call.args.setup)
    )


def _run(call: Invocation) -> None:
    """Build feeds if a source is given, then reconcile, validate and load. Rerun to resume an interrupted run."""
    warehouse = _open_warehouse(call, call.args.setup)
    pipeline = FullRun(
        call.args.folder,
        _get_feed_paths(call),
        warehouse,
        call.args.source,
        _build_fault_plan(call),
    )
    report = pipeline.execute(call.run, call.args.through)
    print(f"run {report.run.run_id}")
    if report.check:
        print(report.check)


def _update(call: Invocation) -> None:
    """Apply corrections to two Parquet feeds, reconcile them with published counterparts, and merge the results."""
    run = ScheduledRun(
        call.args.folder, _open_warehouse(call, call.args.setup), call.run
    )
    row_counts = run.execute(
        union_sides(*call.parquet_feeds()),
        call.spark.read.parquet(call.args.corrections),
    )
    for target, row_count in row_counts.items():
        print(f"{target}: {row_count} rows")


def _audit(call: Invocation) -> int:
    """Run data quality tests on stored results and write the failing rows."""
    report = audit_tables(
        *map(call.results.read, TARGETS),
        call.spec_at_run,
        call.to_overwrite("failures"),
    ).collect()
    for test in report:
        print(f"{test.test_name}: {test.failing_rows} of {test.checked_rows} rows fail")
    return 0 if all(test.passed for test in report) else EXIT_CHECK_FAILED


def _get_feed_paths(call: Invocation) -> FeedPaths:
    """Return the feed paths, checking they are safe to overwrite if the feeds will be built from ``--source``."""
    source = getattr(call.args, "source", None)
    paths = (
        map(call.to_overwrite, ("feed-a", "feed-b"))
        if source
        else (call.args.feed_a, call.args.feed_b)
    )
    return FeedPaths(*paths, call.args.manifest, call.args.multi_line)


def _build_fault_plan(call: Invocation) -> FaultPlan:
    seed, remix = call.args.seed, call.args.remix
    plan = TRADE_FAULTS.adjusted(
        secrets.randbits(32) if remix and seed is None else seed
    )
    return (plan.remixed() if remix else plan).adjusted(weights=call.args.weights)


def _open_warehouse(call: Invocation, set_up: bool) -> Warehouse:
    warehouse = Warehouse(
        call.spark, call.args.namespace, call.to_overwrite("location"), call.spec
    )
    if set_up:
        warehouse.create_tables()
        if set(TRADES.names) <= set(call.spec.names):
            create_views(warehouse)
    return warehouse


COMMANDS = (
    Command(
        _run,
        required="folder feed-a feed-b namespace",
        optional="source manifest seed remix weights location spec setup run-time through multi-line",
    ),
    Command(
        _build_feeds,
        required="source feed-a feed-b manifest",
        optional="seed remix weights multi-line",
    ),
    Command(
        _reconcile,
        required="feed-a feed-b results",
        optional="manifest ledger spec run-time multi-line",
    ),
    Command(_setup, required="namespace", optional="location spec"),
    Command(
        _load, required="results namespace", optional="manifest location spec setup"
    ),
    Command(
        _update,
        required="folder feed-a feed-b corrections namespace run-time",
        optional="location spec setup",
    ),
    Command(_audit, required="results failures", optional="spec run-time"),
)
