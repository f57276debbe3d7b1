"""Streaming commands that process files as they arrive. Each resumes from its checkpoint on restart."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tieout.cli.command import Command, Invocation
from tieout.labels import RECONCILED
from tieout.plans.revisions import RevisableResults
from tieout.sources import files
from tieout.sources.results import result_schema
from tieout.spec import TRADES
from tieout.streaming import deadlines, intake, monitoring, reconciliation
from tieout.streaming.runtime import Inbox, StreamJob, await_all


def _stream_validate(call: Invocation) -> None:
    """Route a feed's valid rows to accepted/ and invalid rows to quarantine/."""
    feed_df = _open_inbox(call, call.args.feed).stream()
    await_all(
        *intake.start_validation(
            feed_df, call.args.side, _build_stream_job(call), call.spec
        )
    )


def _stream_resends(call: Invocation) -> None:
    """Deduplicate a feed's identical resent rows and write the result to deliveries/."""
    feed_df = _read_stream_with_heartbeats(call, call.args.feed)
    await_all(
        *intake.start_deduplication(
            feed_df, _build_stream_job(call), call.spec, side=call.args.side
        )
    )


def _stream_reconcile(call: Invocation) -> None:
    """Incrementally update results/ to match a full reconciliation of all rows received so far."""
    job = _build_stream_job(call)
    results = RevisableResults(call.spark, job.path("results"), call.spec)
    await_all(
        *reconciliation.start_reconciliation(*_read_feed_streams(call), results, job)
    )


def _stream_match(call: Invocation) -> None:
    """Append matched pairs, and rows still unmatched after 24 hours, to matches/."""
    a_df, b_df = (
        _read_stream_with_heartbeats(call, path)
        for path in (call.args.feed_a, call.args.feed_b)
    )
    await_all(
        *deadlines.start_deadline_matching(
            a_df, b_df, _build_stream_job(call), call.spec
        )
    )


def _stream_health(call: Invocation) -> None:
    """Maintain each feed's row count and invalid-row rate in feed_health/."""
    await_all(
        *monitoring.start_feed_health(
            *_read_feed_streams(call), _build_stream_job(call), call.spec
        )
    )


def _stream_risk(call: Invocation) -> None:
    """Maintain each client's monthly breaks and exposure in monthly_risk/."""
    pairs_inbox = Inbox(call.spark, call.args.pairs, result_schema(RECONCILED, TRADES))
    await_all(
        *monitoring.start_monthly_risk(pairs_inbox.stream(), _build_stream_job(call))
    )


def _build_stream_job(call: Invocation) -> StreamJob:
    watermark_delay = getattr(call.args, "disorder", StreamJob.disorder)
    return StreamJob(
        call.args.folder,
        call.args.interval,
        watermark_delay,
        call.args.state_partitions,
    )


def _open_inbox(call: Invocation, path: str, heartbeats: bool = False) -> Inbox:
    options = {
        "file_format": call.args.format,
        "multi_line": call.args.multi_line,
        "heartbeats": heartbeats,
    }
    return Inbox.of_feed(call.spark, path, call.spec, **options)


def _read_stream_with_heartbeats(call: Invocation, path: str) -> DataFrame:
    """Read a feed and its heartbeats as a stream, first sending the final heartbeat if ``--close`` is set."""
    if not files.exists(call.spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    inbox = _open_inbox(call, path, heartbeats=True)
    if call.args.close:
        inbox.send_heartbeat()
    return inbox.stream()


def _read_feed_streams(call: Invocation) -> list[DataFrame]:
    return [
        _open_inbox(call, path).stream()
        for path in (call.args.feed_a, call.args.feed_b)
    ]


_FEED_OPTIONS = "format multi-line interval state-partitions spec"

COMMANDS = (
    Command(_stream_validate, required="feed folder", optional=f"side {_FEED_OPTIONS}"),
    Command(
        _stream_resends,
        required="feed folder",
        optional=f"side disorder close {_FEED_OPTIONS}",
    ),
    Command(_stream_reconcile, required="feed-a feed-b folder", optional=_FEED_OPTIONS),
    Command(
        _stream_match,
        required="feed-a feed-b folder",
        optional=f"disorder close {_FEED_OPTIONS}",
    ),
    Command(_stream_health, required="feed-a feed-b folder", optional=_FEED_OPTIONS),
    Command(
        _stream_risk, required="pairs folder", optional="interval state-partitions"
    ),
)
