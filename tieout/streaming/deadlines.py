"""Match the two streaming feeds and report unmatched rows as missing once their deadline has passed.

Recent rows are buffered in a state table, and each micro-batch is joined to the buffered rows with the same ids.
A single outer join handles ids with few rows. Key frequencies are recomputed for every batch, so an id is
distributed across tasks as soon as it becomes a hot key.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tieout.functions.comparison import pair_status
from tieout.functions.proximity import bucket_id, buckets_in_range
from tieout.functions.values import all_in_domain
from tieout.labels import MISSING_IN_A, MISSING_IN_B, QUARANTINE, SIDES
from tieout.operators.frames import union_sides, split_sides, suffixed, union_all
from tieout.operators.skew import salted_join, split_by_density, tiled_join, semi_join
from tieout.operators.validation import parse_feed
from tieout.sources.scratch import materialize
from tieout.sources.segments import SegmentedTable
from tieout.spec import ReconSpec
from tieout.streaming.intake import get_invalid_rows
from tieout.streaming.runtime import StreamJob, with_heartbeat_flag
from tieout.streaming.watermarks import (
    WatermarkedBatch,
    to_micros,
    start_watermarked_query,
)

MATCHES = "matches"

_RECEIVED_AT_MICROS = "unix_micros(received_at)"


def start_deadline_matching(
    feed_a: DataFrame,
    feed_b: DataFrame,
    job: StreamJob,
    spec: ReconSpec,
    deadline: timedelta = timedelta(hours=24),
) -> list[StreamingQuery]:
    """Append pairs received within ``deadline`` of each other, and unmatched rows, to ``matches``.

    A row is reported missing when the watermark passes its deadline, and evicted from state once the deadlines
    of all possible matches have passed too. Invalid rows go to ``quarantine`` immediately, even if they are late.
    """
    feeds_df = union_sides(with_heartbeat_flag(feed_a), with_heartbeat_flag(feed_b))
    passthrough_columns = ["side", "received_at", "heartbeat"]
    valid_df = parse_feed(feeds_df, spec.columns, passthrough_columns).filter(
        all_in_domain(spec.columns) | F.col("heartbeat")
    )
    matching_query = start_watermarked_query(
        valid_df.select(*spec.names, *passthrough_columns),
        SIDES,
        job,
        MATCHES,
        partial(waiting_table, job=job, spec=spec),
        partial(_match_batch, spec=spec, deadline=to_micros(deadline)),
    )
    return [
        matching_query,
        job.append_to(
            QUARANTINE, get_invalid_rows(feeds_df.filter("NOT heartbeat"), spec)
        ),
    ]


def read_matches(spark: SparkSession, job: StreamJob) -> DataFrame:
    return job.read_reported(spark, MATCHES)


def waiting_table(
    spark: SparkSession, job: StreamJob, spec: ReconSpec
) -> SegmentedTable:
    columns_ddl = ", ".join(f"{field.name} {field.sql_type}" for field in spec.columns)
    schema = StructType.fromDDL(f"{columns_ddl}, side string, received_at timestamp")
    return SegmentedTable(spark, job.path("waiting"), schema)


def _match_batch(batch: WatermarkedBatch, spec: ReconSpec, deadline: int) -> None:
    key = spec.key.name
    sparse_df, dense_df = split_by_density(
        _get_affected_rows(batch, key, deadline), [key]
    )
    result_dfs = [
        _find_pairs_and_unmatched(sparse_df, spec, deadline),
        _find_new_pairs(dense_df, spec, deadline),
        _find_unmatched_rows(dense_df.filter("is_due"), dense_df, key, deadline),
    ]
    batch.report(MATCHES, union_all(result_dfs))
    batch.finish(
        batch.rows, needed=f"{_RECEIVED_AT_MICROS} >= {batch.after - 2 * deadline}"
    )


def _get_affected_rows(batch: WatermarkedBatch, key: str, deadline: int) -> DataFrame:
    """Return all rows for ids with a new row (``is_new``) or a deadline expiring in this batch (``is_due``)."""
    is_due = F.expr(
        f"{_RECEIVED_AT_MICROS} >= {batch.before - deadline} AND {_RECEIVED_AT_MICROS} < {batch.after - deadline}"
    )
    new_df = batch.rows.withColumns({"is_new": F.lit(True), "is_due": is_due})
    if not batch.state.version():
        return new_df
    state_df = batch.state.read().filter(
        f"{_RECEIVED_AT_MICROS} >= {batch.before - 2 * deadline}"
    )
    affected_keys_df = new_df.select(key).union(state_df.filter(is_due).select(key))
    affected_state_df = materialize(
        semi_join(state_df, affected_keys_df), "concerned-rows"
    )
    return new_df.unionByName(
        affected_state_df.withColumns({"is_new": F.lit(False), "is_due": is_due})
    )


def _is_within_deadline(deadline: int) -> Column:
    diff_micros = F.try_subtract(
        F.unix_micros("received_at_a"), F.unix_micros("received_at_b")
    )
    return diff_micros.between(-deadline, deadline)


def _find_pairs_and_unmatched(
    df: DataFrame, spec: ReconSpec, deadline: int
) -> DataFrame:
    """Return pairs with at least one new row, and unmatched rows whose deadline expires in this batch.

    The join compares every A row with every B row of an id, so each id must have few rows.
    """
    key = spec.key.name
    a_df, b_df = map(suffixed, split_sides(df), SIDES)
    joined_df = a_df.hint("merge").join(
        b_df, F.expr(f"{key}_a = {key}_b") & _is_within_deadline(deadline), "full"
    )
    only_a = F.isnull(f"{key}_b")
    only_b = F.isnull(f"{key}_a")
    is_unmatched_and_due = F.when(only_a, F.col("is_due_a")).when(
        only_b, F.col("is_due_b")
    )
    return joined_df.filter(
        is_unmatched_and_due.otherwise(F.expr("is_new_a OR is_new_b"))
    ).select(
        F.coalesce(f"{key}_a", f"{key}_b").alias(key),
        *[F.col(f"received_at_{side}").alias(f"received_{side}") for side in SIDES],
        F.when(only_a, MISSING_IN_B)
        .when(only_b, MISSING_IN_A)
        .otherwise(pair_status(spec.fields))
        .alias("outcome"),
    )


def _find_new_pairs(df: DataFrame, spec: ReconSpec, deadline: int) -> DataFrame:
    """Return pairs with at least one new row: join new A rows to all B rows, and buffered A rows to new B rows."""
    key = spec.key.name
    received_seconds = F.unix_seconds("received_at")
    range_seconds = deadline // 10**6 + 1
    a_df, b_df = split_sides(df)
    a_df = a_df.withColumns(
        {
            "bucket": F.explode(buckets_in_range(received_seconds, range_seconds)),
            "a_is_new": F.col("is_new"),
        }
    )
    a_is_new_values = F.expr("explode(IF(is_new, array(true, false), array(true)))")
    b_df = b_df.withColumns(
        {
            "bucket": bucket_id(received_seconds, range_seconds),
            "a_is_new": a_is_new_values,
        }
    )
    join_keys = [key, "bucket", "a_is_new"]
    joined_df = tiled_join(
        suffixed(a_df, "a", join_keys), suffixed(b_df, "b", join_keys), join_keys
    )
    return joined_df.filter(_is_within_deadline(deadline)).select(
        key,
        *[F.col(f"received_at_{side}").alias(f"received_{side}") for side in SIDES],
        pair_status(spec.fields).alias("outcome"),
    )


def _find_unmatched_rows(
    due_df: DataFrame, candidates_df: DataFrame, key: str, deadline: int
) -> DataFrame:
    """Return the rows of ``due_df`` that have no match in ``candidates_df``, without enumerating pairs.

    Each row gets a time bucket of width ``deadline`` (``cell``) and an offset within it (``phase``). It matches
    any row with its key from the other side that is in the same bucket, in the previous bucket at the same or
    a later offset, or in the next bucket at the same or an earlier offset.
    """
    offset_sql = f"pmod({_RECEIVED_AT_MICROS}, {deadline})"
    bucket_columns = {
        "phase": F.expr(offset_sql),
        "cell": F.expr(f"({_RECEIVED_AT_MICROS} - {offset_sql}) DIV {deadline}"),
    }
    exploded_df = candidates_df.withColumns(
        {**bucket_columns, "step": F.explode(F.lit([-1, 0, 1]))}
    )
    coverage_df = exploded_df.groupBy(
        key, F.expr("IF(side = 'a', 'b', 'a') AS side"), F.expr("cell + step AS cell")
    ).agg(
        F.expr(
            f"max(CASE step WHEN 0 THEN {deadline} WHEN 1 THEN phase END) AS covered_until"
        ),
        F.expr("min(IF(step = -1, phase, NULL)) AS covered_from"),
    )
    joined_df = salted_join(
        due_df.withColumns(bucket_columns), coverage_df, [key, "side", "cell"], "left"
    )
    return joined_df.filter(
        "(phase <= covered_until OR phase >= covered_from) IS NOT TRUE"
    ).selectExpr(
        key,
        *[
            f"IF(side = '{side}', received_at, NULL) AS received_{side}"
            for side in SIDES
        ],
        f"IF(side = 'a', '{MISSING_IN_B}', '{MISSING_IN_A}') AS outcome",
    )
