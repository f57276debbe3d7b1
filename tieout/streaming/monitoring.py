"""Streaming aggregations that are upserted into partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tieout.functions.measures import (
    break_amount,
    attributed_client,
    is_break,
    total_usd,
)
from tieout.functions.utc import utc_month
from tieout.functions.values import first_issue
from tieout.labels import ISSUE_COUNTERS
from tieout.operators.frames import union_sides
from tieout.operators.validation import parse_feed
from tieout.session import cached
from tieout.sources.parquet import PartitionedTable
from tieout.spec import ReconSpec
from tieout.streaming.runtime import StreamJob

_HEALTH_SCHEMA = """side string, period_start timestamp, row_count bigint, null_values bigint, unparseable bigint,
    out_of_domain bigint, invalid_share double, period_month date"""
_RISK_SCHEMA = """client_id bigint, trade_month date, total_trades bigint, total_breaks bigint,
    total_exposure_usd decimal(38,2), largest_gap_usd decimal(13,2)"""


def get_health_table(spark: SparkSession, job: StreamJob) -> PartitionedTable:
    return PartitionedTable(
        spark,
        job.path("feed_health"),
        StructType.fromDDL(_HEALTH_SCHEMA),
        "period_month",
    )


def get_risk_table(spark: SparkSession, job: StreamJob) -> PartitionedTable:
    return PartitionedTable(
        spark, job.path("monthly_risk"), StructType.fromDDL(_RISK_SCHEMA), "trade_month"
    )


def start_feed_health(
    feed_a: DataFrame,
    feed_b: DataFrame,
    job: StreamJob,
    spec: ReconSpec,
    window_duration: timedelta = timedelta(hours=24),
    slide_duration: timedelta = timedelta(hours=6),
) -> list[StreamingQuery]:
    """Maintain row counts and first-issue counts per side and sliding window in the feed health table.

    No watermark is set, so late rows are never dropped. State holds one row per side and window. Rows
    with a null ``received_at`` are counted under a null ``period_start``.
    """
    parsed_df = parse_feed(
        union_sides(feed_a, feed_b), spec.columns, ["side", "received_at"]
    )
    received_secs = F.unix_seconds("received_at")
    window_secs = int(window_duration.total_seconds())
    slide_secs = int(slide_duration.total_seconds())
    latest_start = received_secs - F.pmod(received_secs, slide_secs)
    window_starts = F.filter(
        F.sequence(latest_start, latest_start - window_secs, F.lit(-slide_secs)),
        lambda start: start > received_secs - window_secs,
    )
    windowed_df = parsed_df.withColumns(
        {
            "issue": first_issue(spec.columns)["reason"],
            "start": F.explode_outer(window_starts),
        }
    )
    counts_df = windowed_df.groupBy(
        "side", F.timestamp_seconds("start").alias("period_start")
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(F.col("issue") == issue).alias(name)
            for issue, name in ISSUE_COUNTERS.items()
        ],
        F.expr("count(issue) / count(*) AS invalid_share"),
    )
    health_df = counts_df.withColumn("period_month", utc_month("period_start"))
    table = get_health_table(feed_a.sparkSession, job)
    return [
        _start_upsert_query(
            health_df, table, ["side", "period_start"], job, "feed_health"
        )
    ]


def start_monthly_risk(
    reconciled_df: DataFrame, job: StreamJob
) -> list[StreamingQuery]:
    """Maintain trade counts, break counts and exposure per client and month in the monthly risk table.

    No watermark is set, so late pairs are never dropped. State holds one row per client and month.
    """
    risk_df = reconciled_df.groupBy(
        attributed_client().alias("client_id"), utc_month("date_a").alias("trade_month")
    ).agg(
        F.count("*").alias("total_trades"),
        F.count_if(is_break()).alias("total_breaks"),
        total_usd(break_amount()).alias("total_exposure_usd"),
        F.max(break_amount()).alias("largest_gap_usd"),
    )
    table = get_risk_table(reconciled_df.sparkSession, job)
    return [
        _start_upsert_query(
            risk_df, table, ["client_id", "trade_month"], job, "monthly_risk"
        )
    ]


def _start_upsert_query(
    aggregated_df: DataFrame,
    table: PartitionedTable,
    key_columns: Sequence[str],
    job: StreamJob,
    name: str,
) -> StreamingQuery:
    """Upsert the updated groups after each micro-batch. The values are running totals, so replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force evaluation to commit the streaming state, even when a replayed batch is already staged.
            batch_df.count()
            table.upsert(batch_df, key_columns, batch_id)

    return job.start(
        table.spark,
        name,
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
    )
