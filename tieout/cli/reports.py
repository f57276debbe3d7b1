"""Reporting commands. None of them modify their input tables."""

from __future__ import annotations

import inspect
import json

from tieout.cli.command import Command, Invocation
from tieout.models.spec_suggestion import suggest_fields, suggested_spec
from tieout.queries import (
    breaks,
    dashboard,
    estimates,
    feeds,
    findings,
    matching,
    models,
    revisions,
    sign_off,
)
from tieout.sources.feeds import read_feed
from tieout.sources.parquet import write_parquet
from tieout.spec import SpecError

REPORTS = {
    name: query
    for module in (
        dashboard,
        sign_off,
        feeds,
        findings,
        matching,
        breaks,
        estimates,
        models,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
} | {"outcome_history": revisions.outcome_history}


def _report(call: Invocation) -> None:
    """Run a report and write it as Parquet, or show its first rows if --output is omitted."""
    query = REPORTS.get(call.args.name)
    if query is None:
        raise SpecError(
            f"there is no report {call.args.name!r}; list-reports shows them all"
        )
    output_dir = call.to_overwrite("output")
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name, value in (("spec", call.spec_at_run), ("run", call.run))
        if name in query_params
    }
    report_df = query(call.spark, call.args.tables, **kwargs)
    if output_dir:
        write_parquet(report_df, output_dir)
    else:
        report_df.show(truncate=40)


def _list_reports(_call: Invocation) -> None:
    """List the available reports and their descriptions."""
    for name, query in REPORTS.items():
        print(f"{name}: {query.__doc__}")


def _suggest_spec(call: Invocation) -> None:
    """Infer a spec from two CSV feeds and print it as JSON for use with --spec."""
    paths = call.args.feed_a, call.args.feed_b
    raw_feeds = [
        read_feed(call.spark, path, multi_line=call.args.multi_line) for path in paths
    ]
    print(json.dumps(suggested_spec(suggest_fields(*raw_feeds)).to_dict(), indent=2))


COMMANDS = (
    Command(_report, required="name tables", optional="output spec run-time"),
    Command(_list_reports),
    Command(_suggest_spec, required="feed-a feed-b", optional="multi-line"),
)
