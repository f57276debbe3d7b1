"""Shared CLI option definitions and the objects built from the parsed arguments."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tieout.fault_plan import TRADE_FAULTS
from tieout.labels import SIDES
from tieout.plans.full_run import STEPS
from tieout.sources import files
from tieout.sources.results import StoredResults
from tieout.spec import TRADES, ReconSpec, Run, SpecError, as_utc
from tieout.streaming.runtime import StreamJob

EXIT_CHECK_FAILED = 1
EXIT_BAD_INPUT = 2

# Options that take a file or directory path.
PATH_OPTIONS = {
    "source": "headered CSV of clean trades",
    "feed": "folder of one feed",
    "feed-a": "folder of side A's feed",
    "feed-b": "folder of side B's feed",
    "lines": "Parquet folder of delivered lines: file_name, line_no, line_text",
    "corrections": "Parquet folder of amendments and cancellations",
    "notices": "Parquet folder of B's renumbering notices: old_id, new_id, changed_at",
    "pairs": "folder in which Parquet files of reconciled pairs land",
    "tables": "folder with the <name>.parquet tables that the report reads",
    "spec": "JSON file with key, fields, ranges and tolerances (default: card trades)",
    "manifest": "JSON file with the expected rows per outcome",
    "results": "folder that holds reconciled/ and quarantine/",
    "ledger": "folder for a brief list of every record's outcome",
    "failures": "folder for the rows that fail a data test",
    "rejects": "folder for the list of rejected files",
    "output": "folder for the result",
    "folder": "the job's own folder, for its tables and its record of progress",
    "location": "folder of the published tables (default: the catalog's choice)",
}

OPTIONS = {
    **{option: {"help": help_text} for option, help_text in PATH_OPTIONS.items()},
    "multi-line": {
        "action": "store_true",
        "help": "let quoted CSV values span lines; only for well-formed files",
    },
    # Warehouse
    "namespace": {"help": "catalog namespace of the published tables"},
    "setup": {
        "action": "store_true",
        "help": "do the setup step first, as a catalog without metastore needs",
    },
    # Run parameters
    "run-time": {
        "type": as_utc,
        "help": "the run's stamp and latest valid date, in UTC (default: now)",
    },
    "seed": {
        "type": int,
        "help": f"seed of the fault draws (default: {TRADE_FAULTS.seed}, or a new one with --remix)",
    },
    "remix": {
        "action": "store_true",
        "help": "draw the faults' shares at random; the manifest records them",
    },
    "weights": {
        "type": json.loads,
        "help": """shares to change, as JSON: '{"id_shift": 0.01}'""",
    },
    "name": {"help": "name of the report; list-reports shows them"},
    # Run scope
    "through": {"choices": STEPS, "default": STEPS[-1], "help": "stop after this step"},
    "first": {"type": date.fromisoformat, "help": "first day"},
    "last": {"type": date.fromisoformat, "help": "last day, included"},
    "again": {
        "action": "store_true",
        "help": "also run the days that are already finished",
    },
    # Streaming
    "side": {"choices": SIDES, "default": "b", "help": "whose feed it is (default: b)"},
    "format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "format of the arriving files",
    },
    "interval": {
        "help": "keep running, with a batch this often, as in '1 minute' (default: catch up, then stop)"
    },
    "disorder": {
        "default": StreamJob.disorder,
        "help": "how far received_at may lag (default: %(default)s)",
    },
    "close": {
        "action": "store_true",
        "help": "declare that nothing more will land, and report all that still waits",
    },
    "state-partitions": {
        "type": int,
        "help": "tasks per batch, fixed at the first start (default: one per core)",
    },
}


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed arguments for a single command invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def spec(self) -> ReconSpec:
        return (
            ReconSpec.from_dict(files.read_json(self.spark, self.args.spec))
            if self.args.spec
            else TRADES
        )

    @cached_property
    def run(self) -> Run:
        return Run(self.args.run_time) if self.args.run_time else Run()

    @property
    def spec_at_run(self) -> ReconSpec:
        return self.spec.at(self.run.started_at)

    @property
    def results(self) -> StoredResults:
        return StoredResults(self.spark, self.args.results, self.spec)

    def to_overwrite(self, option: str) -> str | None:
        """Return the option's output directory, raising ``SpecError`` if it is or contains another path argument."""
        paths = {
            name: path
            for name in PATH_OPTIONS
            if (path := getattr(self.args, name.replace("-", "_"), None))
        }
        output_dir = paths.pop(option, None)
        for name, path in paths.items():
            if output_dir and files.contains(self.spark, output_dir, path):
                raise SpecError(
                    f"--{option} is overwritten, so it cannot be or hold --{name}"
                )
        return output_dir

    def parquet_feeds(self) -> list[DataFrame]:
        return [
            self.spark.read.parquet(path)
            for path in (self.args.feed_a, self.args.feed_b)
        ]


@dataclass(frozen=True)
class Command:
    """A subcommand and its ``OPTIONS`` keys. Its name and help text come from the ``job`` function."""

    job: Callable[[Invocation], int | None]
    required: str = ""
    optional: str = ""

    @property
    def name(self) -> str:
        return self.job.__name__.strip("_").replace("_", "-")

    @property
    def summary(self) -> str | None:
        return self.job.__doc__

    def declare(self, parser: argparse.ArgumentParser) -> None:
        parser.set_defaults(job=self.job)
        for option in self.required.split():
            parser.add_argument(f"--{option}", required=True, **OPTIONS[option])
        for option in self.optional.split():
            parser.add_argument(f"--{option}", **OPTIONS[option])
