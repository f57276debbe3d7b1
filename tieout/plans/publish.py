"""Set up the warehouse, load stored results into it, and run data quality tests."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tieout.labels import LABEL_COLUMN, QUARANTINE, RECONCILED, TARGETS
from tieout.operators.controls import (
    data_test_report,
    find_quarantine_failures,
    find_reconciled_failures,
)
from tieout.operators.dashboard import VIEWS
from tieout.operators.frames import union_all
from tieout.plans.reconcile import verify_counts
from tieout.session import run_all_settled, concurrently
from tieout.sources.parquet import store
from tieout.sources.results import StoredResults, read_results
from tieout.sources.warehouse import MONTH_COLUMN, Warehouse
from tieout.spec import ReconSpec

log = logging.getLogger(__name__)


def create_views(warehouse: Warehouse) -> None:
    """Create the dashboard views over the trade tables. The views reflect later loads automatically."""
    for view in VIEWS:
        query = view.query.format(rows=warehouse.qualified(view.reads))
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.qualified(view.name)} AS {query}"
        )


def load_results(paths: Mapping[str, str], warehouse: Warehouse) -> dict[str, int]:
    """Replace each named table with the results stored at its path, and return the loaded row counts.

    No table is modified unless all tables and paths exist. The new rows are staged concurrently, and
    the tables are then switched in the given order, stopping at the first failed write. Readers can
    detect a partial load because the tables' ``run_id`` values differ.
    """
    warehouse.require_tables(*paths)
    results = {
        target: read_results(warehouse.spark, path, target, warehouse.spec)
        for target, path in paths.items()
    }
    futures = run_all_settled(
        warehouse.spark,
        *[partial(warehouse.stage, target, df) for target, df in results.items()],
    )
    row_counts = {}
    for target, future in zip(paths, futures):
        staged_copy, row_counts[target] = future.result()
        warehouse.switch(target, staged_copy)
        log.info("%s: %d rows loaded", warehouse.qualified(target), row_counts[target])
    return row_counts


def verify_and_publish(
    results: StoredResults, manifest_path: str | None, warehouse: Warehouse
) -> dict[str, int]:
    """Run ``verify_counts`` as a quality gate, and load the results only if it passes."""
    verify_counts(results, manifest_path)
    return load_results(results.paths, warehouse)


def published_rows(warehouse: Warehouse) -> DataFrame:
    """Return the table name, month, run id and outcome of every published row."""

    def select_metadata(target: str) -> DataFrame:
        table = warehouse.table(target)
        month = (
            MONTH_COLUMN
            if MONTH_COLUMN in table.columns
            else f"date(NULL) AS {MONTH_COLUMN}"
        )
        return table.selectExpr(
            f"'{target}' AS table_name",
            month,
            "run_id",
            f"{LABEL_COLUMN[target]} AS outcome",
        )

    return union_all(map(select_metadata, TARGETS))


def audit_tables(
    reconciled: DataFrame, quarantine: DataFrame, spec: ReconSpec, failures_root: str
) -> DataFrame:
    """Run the data quality tests, write each table's failing rows under ``failures_root``, and return a report."""
    tables = {RECONCILED: reconciled, QUARANTINE: quarantine}
    failures = {
        RECONCILED: find_reconciled_failures(reconciled, quarantine, spec),
        QUARANTINE: find_quarantine_failures(quarantine),
    }
    writes = [
        partial(store, failures[target], f"{failures_root}/{target}")
        for target in TARGETS
    ]
    stored_failures = concurrently(reconciled.sparkSession, *writes)
    return union_all(
        data_test_report(target, tables[target], df)
        for target, df in zip(TARGETS, stored_failures)
    )
