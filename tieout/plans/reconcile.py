"""Reconcile two CSV feeds, store the results, and validate them against a manifest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tieout.labels import QUARANTINE, RECONCILED
from tieout.operators.controls import outcome_counts
from tieout.operators.reconciliation import (
    outcome_ledger,
    quarantined_rows,
    reconcile,
    reconciled_rows,
    stamp_run,
    without_unstored_values,
)
from tieout.session import cached, concurrently
from tieout.sources.feeds import FeedPaths, read_feed
from tieout.sources.manifest import read_expected_counts
from tieout.sources.parquet import write_parquet
from tieout.sources.results import StoredResults
from tieout.spec import Run


@dataclass(frozen=True)
class CountCheck:
    """Actual and expected row counts per outcome. The check is skipped if ``expected`` is empty."""

    found: Mapping[str, int]
    expected: Mapping[str, int]

    @property
    def rows(self) -> list[tuple[str, int, int]]:
        """``(outcome, found, expected)`` for every outcome in either mapping."""
        outcomes = sorted({*self.found, *self.expected})
        return [
            (outcome, self.found.get(outcome, 0), self.expected.get(outcome, 0))
            for outcome in outcomes
        ]

    @property
    def mismatches(self) -> list[tuple[str, int, int]]:
        return [
            (outcome, found, expected)
            for outcome, found, expected in self.rows
            if self.expected and found != expected
        ]

    def __str__(self) -> str:
        template = "{0}: {1} rows, {2} expected" if self.expected else "{0}: {1} rows"
        return "\n".join(template.format(*row) for row in self.rows)


class CountMismatchError(RuntimeError):
    """The stored row counts differ from the manifest. ``check`` holds the full comparison."""

    def __init__(self, check: CountCheck) -> None:
        details = [
            f"{outcome} found {found}, expected {expected}"
            for outcome, found, expected in check.mismatches
        ]
        super().__init__(
            f"outcome counts differ from the manifest: {'; '.join(details)}"
        )
        self.check = check


def reconcile_files(
    feeds: FeedPaths, results: StoredResults, run: Run, ledger_path: str | None = None
) -> None:
    """Read both feeds as strings, reconcile them as of the run's start time, and store the results."""
    spec = results.spec.at(run.started_at)
    sides = [
        read_feed(results.spark, path, spec.names, feeds.multi_line)
        for path in (feeds.feed_a, feeds.feed_b)
    ]
    store_outcomes(reconcile(*sides, spec), results, run, ledger_path)


def store_outcomes(
    outcomes: DataFrame,
    results: StoredResults,
    run: Run,
    ledger_path: str | None = None,
) -> None:
    """Add run metadata to the outcomes, overwrite both result folders, and optionally write the ``outcome_ledger``.

    The feeds are joined only once: the first write populates a cache that the other writes reuse.
    """
    spec = results.spec
    with cached(without_unstored_values(outcomes, spec)) as cached_df:
        stamped = stamp_run(cached_df, run)
        results.write(QUARANTINE, quarantined_rows(stamped, spec))
        writes = [lambda: results.write(RECONCILED, reconciled_rows(stamped, spec))]
        if ledger_path:
            writes.append(
                lambda: write_parquet(outcome_ledger(cached_df, spec), ledger_path)
            )
        concurrently(results.spark, *writes)


def verify_counts(results: StoredResults, manifest_path: str | None) -> CountCheck:
    """Count the stored rows per outcome, and raise ``CountMismatchError`` if the counts differ from the manifest."""
    found = dict(
        outcome_counts(results.read(RECONCILED), results.read(QUARANTINE)).collect()
    )
    check = CountCheck(found, read_expected_counts(results.spark, manifest_path))
    if check.mismatches:
        raise CountMismatchError(check)
    return check
