"""Streaming validation and deduplication for a single feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tieout.functions.values import first_issue
from tieout.labels import QUARANTINE
from tieout.operators.skew import semi_join
from tieout.operators.validation import empty_as_null, parse_feed, filter_valid_rows
from tieout.sources.scratch import materialize
from tieout.sources.segments import SegmentedTable
from tieout.spec import ReconSpec
from tieout.streaming.runtime import StreamJob, with_heartbeat_flag
from tieout.streaming.watermarks import (
    WatermarkedBatch,
    to_micros,
    start_watermarked_query,
)

ACCEPTED = "accepted"
DELIVERIES = "deliveries"


def get_invalid_rows(feeds_df: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return invalid rows with their raw values, ``reason`` and ``reason_column``. Requires a ``side`` column."""
    validated_df = parse_feed(
        feeds_df, spec.columns, ["side", "received_at"]
    ).withColumn("issue", first_issue(spec.columns))
    return validated_df.filter("issue IS NOT NULL").selectExpr(
        *[f"raw_{name} AS {name}" for name in spec.names],
        "received_at",
        "issue.reason",
        "concat(issue.column, '_', side) AS reason_column",
    )


def start_validation(
    feed_df: DataFrame, side: str, job: StreamJob, spec: ReconSpec
) -> list[StreamingQuery]:
    """Append parsed valid rows to ``accepted``, and invalid rows as raw strings to ``quarantine``.

    Both queries are stateless, so late rows are never dropped and duplicate ids are not detected.
    """
    valid_df = filter_valid_rows(feed_df, spec.columns, ["received_at"]).select(
        f"raw_{spec.key.name}", *spec.names, "received_at"
    )
    invalid_df = get_invalid_rows(feed_df.withColumn("side", F.lit(side)), spec)
    return [job.append_to(ACCEPTED, valid_df), job.append_to(QUARANTINE, invalid_df)]


def start_deduplication(
    feed_df: DataFrame,
    job: StreamJob,
    spec: ReconSpec,
    pause: timedelta = timedelta(hours=24),
    side: str = "b",
) -> list[StreamingQuery]:
    """Append one row to ``deliveries`` for each session of identical rows received less than ``pause`` apart.

    A delivery is emitted and evicted from state once the watermark closes its session.
    """
    input_df = empty_as_null(with_heartbeat_flag(feed_df)).withColumn(
        "side", F.lit(side)
    )
    process_batch = partial(_deduplicate_batch, spec=spec, pause=to_micros(pause))
    return [
        start_watermarked_query(
            input_df,
            [side],
            job,
            DELIVERIES,
            partial(open_deliveries, job=job, spec=spec),
            process_batch,
        )
    ]


def open_deliveries(
    spark: SparkSession, job: StreamJob, spec: ReconSpec
) -> SegmentedTable:
    """Return the state table of open sessions, keyed by content hash. ``first`` and ``last`` are epoch microseconds."""
    columns_ddl = ", ".join(f"{name} string" for name in spec.names)
    schema = StructType.fromDDL(
        f"content bigint, {columns_ddl}, first bigint, last bigint, copies bigint"
    )
    return SegmentedTable(spark, job.path("open"), schema, ["content"])


def _deduplicate_batch(batch: WatermarkedBatch, spec: ReconSpec, pause: int) -> None:
    received_micros = F.unix_micros("received_at")
    session_columns = {
        "content": F.xxhash64(*spec.names),
        "first": received_micros,
        "last": received_micros,
        "copies": F.lit(1),
    }
    new_df = batch.rows.withColumns(session_columns).select(batch.state.schema.names)
    state_df = batch.state.read().filter(f"last > {batch.before - pause}")
    is_open = f"last > {batch.after - pause}"
    affected_state_df = semi_join(
        state_df, new_df.union(state_df.filter(f"NOT {is_open}")).select("content")
    )
    deliveries_df = materialize(
        _sessionize_deliveries(
            affected_state_df.union(new_df), ["content", *spec.names], pause
        ),
        "deliveries",
    )
    closed_df = deliveries_df.filter(f"NOT {is_open}")
    batch.report(
        DELIVERIES,
        closed_df.selectExpr(
            *spec.names, "timestamp_micros(first) AS first_received", "copies"
        ),
    )
    batch.finish(deliveries_df, needed=is_open, replaced=affected_state_df)


def _sessionize_deliveries(
    deliveries_df: DataFrame, group_keys: Sequence[str], pause: int
) -> DataFrame:
    """Merge deliveries that have the same content and are less than ``pause`` apart.

    Deliveries that start in the same time bucket of width ``pause`` always merge. They are pre-aggregated
    before the shuffle, so the window processes one row per bucket regardless of the number of duplicates.
    """
    aggregations = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("copies").alias("copies"),
    ]
    buckets_df = deliveries_df.groupBy(
        *group_keys, F.expr(f"first - pmod(first, {pause}) AS cell")
    ).agg(*aggregations)
    window = Window.partitionBy(*group_keys).orderBy("cell")
    gap = F.try_subtract(
        "first", F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    flagged_df = buckets_df.withColumn("begins", F.when(gap < pause, 0).otherwise(1))
    return (
        flagged_df.withColumn("turn", F.sum("begins").over(window))
        .groupBy(*group_keys, "turn")
        .agg(*aggregations)
        .drop("turn")
    )
