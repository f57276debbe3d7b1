"""Micro-batch processing with custom watermarks that retain late rows.

Spark's built-in watermark drops late rows and jumps ahead on a single placeholder timestamp, and its
stateful operators process a hot key in a single task. These jobs instead store pending rows in a state
table along with the watermark: the ``received_at`` time, in microseconds, before which all feeds are
considered complete.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.session import cached
from tieout.sources.parquet import write_parquet
from tieout.sources.scratch import scratch_scope
from tieout.sources.segments import SegmentedTable
from tieout.streaming.runtime import StreamJob

log = logging.getLogger(__name__)

LATE = "late"
# Sentinel watermarks below and above every timestamp, by a margin larger than any deadline.
BEGINNING, END = -(2**64), 2**64
# Spark subtracts an interval's whole days in the session time zone, where DST can make a day 23 hours long.
_UTC_SETTINGS = {"spark.sql.session.timeZone": "UTC"}


@dataclass(frozen=True)
class WatermarkedBatch:
    """A micro-batch's on-time ``rows``, with the watermark ``before`` and ``after`` the batch."""

    rows: DataFrame
    before: int
    after: int
    job: StreamJob
    state: SegmentedTable
    progress: dict

    def report(self, table_name: str, rows: DataFrame) -> None:
        """Write rows to this batch's partition of an output table. A replay overwrites the same partition."""
        write_parquet(
            rows, self.job.path(f"{table_name}/batch={self.progress['batch']}")
        )

    def finish(
        self, rows: DataFrame, needed: str, replaced: DataFrame | None = None
    ) -> None:
        """Atomically commit the state update and new watermark. Once committed, the batch is skipped on replay."""
        self.state.change(rows, replaced, self.progress, needed)


def start_watermarked_query(
    stream_df: DataFrame,
    sides: Sequence[str],
    job: StreamJob,
    name: str,
    get_state_table: Callable[[SparkSession], SegmentedTable],
    process_batch: Callable[[WatermarkedBatch], None],
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of a stream with ``side``, ``received_at`` and ``heartbeat`` columns.

    Each side's watermark is its latest ``received_at`` minus ``job.disorder``, or its latest heartbeat if that
    is later. Future-dated data rows do not advance it. Rows older than the overall watermark or with a null
    timestamp are written to the ``late`` table, and their count is logged per batch.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = get_state_table(batch_df.sparkSession)
        progress = state_table.note() or {
            "batch": None,
            "complete": dict.fromkeys(sides, BEGINNING),
        }
        if progress["batch"] == batch_id:
            return
        watermarks = dict(progress["complete"])
        previous_watermark = min(watermarks.values())
        is_on_time = F.expr(f"unix_micros(received_at) >= {previous_watermark} IS TRUE")
        with scratch_scope(batch_df.sparkSession), cached(batch_df):
            side_stats = (
                batch_df.groupBy("side")
                .agg(
                    *_build_watermark_aggregates(job),
                    F.count_if(~F.col("heartbeat") & ~is_on_time),
                )
                .collect()
            )
            for side, candidate_watermark, is_closed, _ in side_stats:
                watermarks[side] = (
                    END
                    if is_closed
                    else max(
                        watermarks[side],
                        (
                            BEGINNING
                            if candidate_watermark is None
                            else candidate_watermark
                        ),
                    )
                )
            data_df, progress = batch_df.filter("NOT heartbeat").drop("heartbeat"), {
                "batch": batch_id,
                "complete": watermarks,
            }
            watermarked_batch = WatermarkedBatch(
                data_df.filter(is_on_time),
                previous_watermark,
                min(watermarks.values()),
                job,
                state_table,
                progress,
            )
            if late_count := sum(row[-1] for row in side_stats):
                watermarked_batch.report(LATE, data_df.filter(~is_on_time))
                log.warning(
                    "batch %d: %d rows came after the watermark and are in %s",
                    batch_id,
                    late_count,
                    job.path(LATE),
                )
            process_batch(watermarked_batch)

    return job.start(
        stream_df.sparkSession,
        name,
        stream_df.writeStream.foreachBatch(handle_batch),
        _UTC_SETTINGS,
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _build_watermark_aggregates(job: StreamJob) -> list[Column]:
    """Build aggregates for a side's candidate watermark and whether the batch has its end-of-stream heartbeat."""
    received_at = F.col("received_at")
    is_heartbeat = F.col("heartbeat")
    row_watermark = F.try_subtract(received_at, F.lit(job.disorder).cast("interval"))
    candidate_watermark = F.when(is_heartbeat, received_at).when(
        received_at <= F.current_timestamp(), row_watermark
    )
    return [
        F.unix_micros(F.max(candidate_watermark)),
        F.bool_or(is_heartbeat & received_at.isNull()),
    ]
