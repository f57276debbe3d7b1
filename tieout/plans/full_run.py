"""A resumable end-to-end run, from feeds to published tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from tieout.fault_plan import TRADE_FAULTS, FaultPlan
from tieout.labels import QUARANTINE, RECONCILED, TARGETS
from tieout.plans.build_feeds import build_feeds
from tieout.plans.publish import load_results
from tieout.plans.reconcile import CountCheck, reconcile_files, verify_counts
from tieout.session import concurrently
from tieout.sources import files
from tieout.sources.feeds import FeedPaths
from tieout.sources.results import StoredResults
from tieout.sources.warehouse import Warehouse
from tieout.spec import Run, SpecError

_LOADS = ("load_reconciled", "load_quarantine")
STEPS = ("build", "reconcile", "check", *_LOADS)


@dataclass(frozen=True)
class RunReport:
    """A run's progress: its count check, if performed, and the number of rows loaded per table."""

    run: Run
    check: CountCheck | None
    loaded: dict[str, int]


@dataclass(frozen=True)
class FullRun:
    """Build test feeds if ``source_path`` is set, then reconcile, check and load.

    Steps exchange data only through files, and each writes a completion marker under ``folder``.
    Rerunning with the same folder skips completed steps and reuses the first attempt's run id, so
    every new run needs its own folder. A folder initialized with different inputs is rejected.
    """

    folder: str
    feeds: FeedPaths
    warehouse: Warehouse
    source_path: str | None = None
    plan: FaultPlan = TRADE_FAULTS

    @property
    def results(self) -> StoredResults:
        return StoredResults(
            self.warehouse.spark, f"{self.folder}/results", self.warehouse.spec
        )

    def execute(self, run: Run | None = None, through: str = STEPS[-1]) -> RunReport:
        """Run the pending steps in order, up to and including ``through``. A failure aborts the run.

        The two loads are independent and run concurrently when both are pending.
        """
        self.warehouse.require_tables(*TARGETS)
        self._require_same_inputs()
        active_run = Run(self._once("start", (run or Run()).started_at.isoformat))
        actions = {
            "build": self._build,
            "reconcile": partial(reconcile_files, self.feeds, self.results, active_run),
            "check": lambda: vars(verify_counts(self.results, self.feeds.manifest)),
            "load_reconciled": partial(self._load, RECONCILED),
            "load_quarantine": partial(self._load, QUARANTINE),
        }
        tasks = {
            step: partial(self._once, step, actions[step])
            for step in STEPS[: STEPS.index(through) + 1]
        }
        load_tasks = {step: tasks.pop(step) for step in _LOADS if step in tasks}
        outputs = {step: action() for step, action in tasks.items()}
        outputs.update(
            zip(load_tasks, concurrently(self.warehouse.spark, *load_tasks.values()))
        )
        return RunReport(
            run=active_run,
            check=CountCheck(**outputs["check"]) if "check" in outputs else None,
            loaded={
                target: outputs[f"load_{target}"]
                for target in TARGETS
                if f"load_{target}" in outputs
            },
        )

    def _require_same_inputs(self) -> None:
        paths = {
            "feed A": self.feeds.feed_a,
            "feed B": self.feeds.feed_b,
            "source": self.source_path,
        }
        qualified_paths = {
            name: path and files.qualified(self.warehouse.spark, path)
            for name, path in paths.items()
        }
        for name, saved_path in self._once("inputs", lambda: qualified_paths).items():
            if qualified_paths[name] != saved_path:
                raise SpecError(
                    f"{self.folder} holds a run whose {name} is {saved_path}; give this run a folder of its own"
                )

    def _build(self) -> None:
        if self.source_path:
            spark = self.warehouse.spark
            spec = self.warehouse.spec
            build_feeds(spark, self.source_path, self.feeds, self.plan, spec)

    def _load(self, target: str) -> int:
        return load_results({target: self.results.path(target)}, self.warehouse)[target]

    def _once(self, step: str, action: Callable[[], Any]) -> Any:
        """Return the step's saved result, running the step first if it has not completed.

        Every step overwrites its output, so a step interrupted before writing its marker is safe to rerun.
        """
        return files.run_once(
            self.warehouse.spark, f"{self.folder}/steps/{step}.json", action
        )
