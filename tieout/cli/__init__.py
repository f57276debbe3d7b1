"""CLI entry point: ``python -m tieout <command> ...``, or ``tieout/__main__.py`` via ``spark-submit``.

The exit code is 0 on success, 1 if outcome counts differ from the manifest or a data quality test fails,
and 2 if the arguments, spec or setup are invalid.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tieout.cli import reports, runs, streams, upkeep
from tieout.cli.command import EXIT_BAD_INPUT, EXIT_CHECK_FAILED, Invocation
from tieout.plans.reconcile import CountMismatchError
from tieout.session import start_session
from tieout.sources.scratch import scratch_scope
from tieout.sources.warehouse import MissingTableError
from tieout.spec import SpecError

COMMANDS = (*runs.COMMANDS, *upkeep.COMMANDS, *streams.COMMANDS, *reports.COMMANDS)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, clean up its scratch files and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile two feeds of the same transactions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in COMMANDS:
        command.declare(
            subparsers.add_parser(
                command.name, help=command.summary, description=command.summary
            )
        )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    spark = spark or start_session(f"tieout {args.command}")
    try:
        with scratch_scope(spark):
            return args.job(Invocation(spark, args)) or 0
    except CountMismatchError as mismatch:
        print(mismatch.check)
        print(mismatch, file=sys.stderr)
        return EXIT_CHECK_FAILED
    except (
        SpecError,
        MissingTableError,
        AnalysisException,
        FileNotFoundError,
    ) as error:
        print(error, file=sys.stderr)
        return EXIT_BAD_INPUT
