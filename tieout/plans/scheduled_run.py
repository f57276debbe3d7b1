"""A scheduled run that incrementally updates the tables published by earlier runs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.values import format_value
from tieout.labels import RECONCILED, SIDES, TARGETS
from tieout.operators.corrections import (
    apply_corrections,
    split_corrections,
    drop_tombstones,
    build_initial_state,
)
from tieout.operators.frames import split_sides, union_all
from tieout.operators.reconciliation import reconcile
from tieout.operators.skew import size_aware_join
from tieout.operators.validation import TRADE, with_trade
from tieout.plans.reconcile import store_outcomes
from tieout.session import concurrently
from tieout.sources import files
from tieout.sources.parquet import write_parquet
from tieout.sources.results import StoredResults
from tieout.sources.scratch import materialize, materialize_with_count
from tieout.sources.warehouse import Warehouse
from tieout.spec import FieldSpec, Run, SpecError


@dataclass(frozen=True)
class ScheduledRun:
    """Apply corrections to new feeds, reconcile them with published counterparts, and upsert the results.

    Each step writes a completion marker under ``folder``, so a rerun resumes the run, or is a no-op if it is
    complete. Both tables are staged before either is switched, so finish a run before loading another.
    """

    folder: str
    warehouse: Warehouse
    run: Run

    @property
    def results(self) -> StoredResults:
        return StoredResults(
            self.warehouse.spark, f"{self.folder}/results", self.warehouse.spec
        )

    @property
    def rejects_path(self) -> str:
        return f"{self.folder}/rejected_corrections"

    def execute(self, feeds: DataFrame, corrections: DataFrame) -> dict[str, int]:
        """Run the pending steps on ``feeds`` (from ``union_sides``), and return each table's resulting row count."""
        warehouse = self.warehouse
        warehouse.require_tables(*TARGETS)
        if (
            saved_run_id := self._once("start", lambda: self.run.run_id)
        ) != self.run.run_id:
            raise SpecError(
                f"{self.folder} holds run {saved_run_id}; give this run a folder of its own"
            )
        self._once("reconcile", partial(self._reconcile, feeds, corrections))
        staging_tasks = [
            partial(self._once, f"stage_{target}", partial(self._stage, target))
            for target in TARGETS
        ]
        row_counts = {}
        for target, (staged_copy, row_count) in zip(
            TARGETS, concurrently(warehouse.spark, *staging_tasks)
        ):
            self._once(
                f"switch_{target}", partial(warehouse.switch, target, staged_copy)
            )
            row_counts[target] = row_count
        return row_counts

    def _reconcile(self, feeds: DataFrame, corrections: DataFrame) -> None:
        spec = self.warehouse.spec.at(self.run.started_at)
        valid, rejected = split_corrections(corrections, spec)
        write_parquet(rejected.distinct(), self.rejects_path)
        state = apply_corrections(
            build_initial_state(feeds, spec),
            *materialize_with_count(valid, "usable-corrections"),
        )
        corrected = materialize(
            drop_tombstones(state).select("side", *spec.names, TRADE), "corrected-rows"
        )
        sides_by_trade = corrected.groupBy(TRADE).agg(
            F.min("side").alias("holder"), F.max("side").alias("other")
        )
        unmatched_trades = materialize(
            sides_by_trade.filter("holder = other").drop("other"), "one-sided-trades"
        )
        with_counterparts = union_all(
            [corrected, *[self._lent(target, unmatched_trades) for target in TARGETS]]
        )
        store_outcomes(
            reconcile(*split_sides(with_counterparts), spec), self.results, self.run
        )

    def _lent(self, target: str, unmatched_trades: DataFrame) -> DataFrame:
        """For trades present in only one feed, return the other side's published records as feed rows."""
        spec = self.warehouse.spec
        only_in_a = F.col("holder") == SIDES[0]

        def to_feed_column(field: FieldSpec, value: Column) -> Column:
            return (
                format_value(field, value)
                if target == RECONCILED
                else F.nullif(value, F.lit(""))
            ).alias(field.name)

        def get_counterpart(field: FieldSpec) -> Column:
            return to_feed_column(
                field,
                F.when(only_in_a, F.col(f"{field.name}_b")).otherwise(
                    F.col(f"{field.name}_a")
                ),
            )

        side = F.when(only_in_a, SIDES[1]).otherwise(SIDES[0]).alias("side")
        published = size_aware_join(
            with_trade(self.warehouse.table(target), spec), unmatched_trades, [TRADE]
        )
        counterparts = published.select(
            side,
            to_feed_column(spec.key, F.col(spec.key.name)),
            *map(get_counterpart, spec.fields),
        )
        return counterparts.dropna("all", subset=[field.name for field in spec.fields])

    def _stage(self, target: str) -> tuple[int, int]:
        """Stage a copy of the table in which this run's rows replace all earlier rows for the same trades."""
        spec = self.warehouse.spec
        trades = union_all(
            with_trade(self.results.read(table), spec).select(TRADE)
            for table in TARGETS
        ).distinct()
        retained = size_aware_join(
            with_trade(self.warehouse.table(target), spec), trades, [TRADE], "left_anti"
        )
        return self.warehouse.stage(
            target, union_all([retained, self.results.read(target)])
        )

    def _once(self, step: str, action: Callable[[], Any]) -> Any:
        return files.run_once(
            self.warehouse.spark, f"{self.folder}/steps/{step}.json", action
        )
