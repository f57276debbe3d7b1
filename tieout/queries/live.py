"""Queries that replay stored tables through the streaming jobs, restarting after each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.labels import QUARANTINE, RECONCILED, SIDES
from tieout.operators.frames import union_all
from tieout.plans.revisions import RevisableResults
from tieout.queries.tables import RUN, SPEC, read_table
from tieout.sources.results import result_schema
from tieout.sources.scratch import new_scratch_path
from tieout.sources.stripes import StripePartitioner
from tieout.streaming import deadlines, intake, monitoring, reconciliation
from tieout.streaming.replay import replay
from tieout.streaming.runtime import Inbox, StreamJob


def stream_validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate feed B as its CSV files arrive, and return each row's target table and any rejection reason."""
    job, inbox_tables = _create_job_with_inboxes(
        spark, data_dir, "b", file_format="csv", multi_line=True
    )
    replay(inbox_tables, lambda feed: intake.start_validation(feed, "b", job, SPEC))
    accepted_df, rejected_df = (
        spark.read.parquet(job.path(target)).withColumn("target", F.lit(target))
        for target in (intake.ACCEPTED, QUARANTINE)
    )
    reasons_df = rejected_df.selectExpr(
        "id AS raw_id", "received_at", "target", "reason", "reason_column"
    )
    return union_all(
        [reasons_df, accepted_df.select("raw_id", "received_at", "target", "amount")]
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exact resends in feed B, so retries are not reported as duplicate ids."""
    job, inbox_tables = _create_job_with_inboxes(spark, data_dir, "b", heartbeats=True)
    replay(
        inbox_tables,
        lambda feed: intake.start_deduplication(feed, job, SPEC),
        close=True,
    )
    return job.read_reported(spark, intake.DELIVERIES)


def stream_reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both feeds incrementally, updating results when a counterpart or duplicate arrives."""
    job, inbox_tables = _create_job_with_inboxes(spark, data_dir, *SIDES)
    results = RevisableResults(
        spark,
        job.path("results"),
        SPEC,
        StripePartitioner.fitted(union_all(inbox_tables.values()), SPEC),
    )
    replay(
        inbox_tables,
        lambda feed_a, feed_b: reconciliation.start_reconciliation(
            feed_a, feed_b, results, job, RUN
        ),
    )
    return results.ledger().drop("revision")


def stream_match_within_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the streaming feeds, reporting a counterpart as missing unless it arrives within a day of the record."""
    job, inbox_tables = _create_job_with_inboxes(
        spark, data_dir, *SIDES, heartbeats=True
    )
    replay(
        inbox_tables,
        lambda feed_a, feed_b: deadlines.start_deadline_matching(
            feed_a, feed_b, job, SPEC
        ),
        close=True,
    )
    return deadlines.read_matches(spark, job)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each streaming feed's row count and invalid-row rate over one-day sliding windows."""
    job, inbox_tables = _create_job_with_inboxes(spark, data_dir, *SIDES)
    replay(
        inbox_tables,
        lambda feed_a, feed_b: monitoring.start_feed_health(feed_a, feed_b, job, SPEC),
    )
    return monitoring.get_health_table(spark, job).read().drop("period_month")


def stream_counterparty_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each client's monthly breaks and exposure from a stream of reconciled pairs."""
    job = StreamJob(new_scratch_path(spark, "stream"))
    inbox = Inbox(spark, job.path("inbox"), result_schema(RECONCILED, SPEC))
    inbox_tables = {inbox: read_table(spark, data_dir, "prior_reconciled")}
    replay(
        inbox_tables,
        lambda pairs_df: monitoring.start_monthly_risk(pairs_df, job),
        time="date_b",
    )
    return monitoring.get_risk_table(spark, job).read()


def _create_job_with_inboxes(
    spark: SparkSession, data_dir: str, *sides: str, **inbox_options: str | bool
) -> tuple[StreamJob, dict[Inbox, DataFrame]]:
    """Create a streaming job with one inbox per side, and return it with a mapping of inbox to feed table."""
    job = StreamJob(new_scratch_path(spark, "stream"))
    inboxes = {
        side: Inbox.of_feed(spark, job.path(f"inbox_{side}"), **inbox_options)
        for side in sides
    }
    return job, {
        inbox: read_table(spark, data_dir, f"feed_{side}")
        for side, inbox in inboxes.items()
    }
