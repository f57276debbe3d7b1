"""Compare the feeds by aggregates instead of by id. ``feeds`` is the result of ``union_sides``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.measures import TOTAL_TYPE, total_usd
from tieout.functions.utc import utc_day
from tieout.functions.values import null_if_invalid
from tieout.labels import SIDES
from tieout.operators.frames import union_sides
from tieout.operators.skew import semi_join
from tieout.operators.validation import parse_feed, filter_valid_rows
from tieout.spec import ReconSpec, SpecError


def content_differences(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return the (day, client, card, merchant, amount) groups whose row counts differ between the sides."""
    group_keys = [
        utc_day("date").alias("trade_day"),
        "client_id",
        "card_id",
        "merchant_id",
        "amount",
    ]
    counts = [F.expr(f"count_if(side = '{side}') AS rows_{side}") for side in SIDES]
    mismatches = (
        filter_valid_rows(feeds, spec.fields, ["side"])
        .groupBy(*group_keys)
        .agg(*counts)
        .filter("rows_a <> rows_b")
    )
    return mismatches.withColumn(
        "surplus_usd", F.expr("amount * (rows_a - rows_b)").cast(TOTAL_TYPE)
    )


def position_gaps(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return each client's daily net amount on both sides, with the daily and cumulative difference.

    The window runs over daily totals, so even the highest-volume client contributes only one row per day.
    """
    valid_rows = filter_valid_rows(
        feeds, spec.pick("date", "client_id", "amount"), ["side"]
    )
    daily_totals = valid_rows.groupBy(
        "client_id", utc_day("date").alias("trade_day")
    ).agg(
        *[
            total_usd(F.expr(f"IF(side = '{side}', amount, NULL)")).alias(f"net_{side}")
            for side in SIDES
        ],
        total_usd(F.expr("IF(side = 'a', amount, -amount)")).alias("gap_usd"),
    )
    client_window = Window.partitionBy("client_id").orderBy("trade_day")
    return daily_totals.withColumn(
        "running_gap_usd", F.sum("gap_usd").over(client_window)
    )


def differing_id_ranges(
    book: DataFrame, feed: DataFrame, spec: ReconSpec, widths: Sequence[int]
) -> DataFrame:
    """Return the id ranges in which a feed differs from the book, with the fields that differ.

    Both are reduced to one checksum per field and bucket of ``widths[0]`` ids before the shuffle. Only
    mismatched buckets are aggregated again at the next width, so two nearly identical copies of a table are
    compared for little more than the cost of scanning them. Typed values are compared without tolerance.
    Rows with an invalid id are counted in one extra row, with a null ``first_id`` and the key in ``fields``.
    """
    if any(width % next_width for width, next_width in pairwise(widths)):
        raise SpecError("each width must be a multiple of the next")
    key = spec.key.name
    rows = parse_feed(union_sides(book, feed), spec.columns, ["side"]).withColumn(
        key, null_if_invalid(spec.key)
    )

    def flag_checksum_mismatch(name: str) -> Column:
        checksum_diff = F.expr(
            f"sum(IF(side = 'a', 1, -1) * CAST(xxhash64({key}, {name}) AS decimal(19,0)))"
        )
        return F.when(checksum_diff != 0, name)

    def assign_buckets(df: DataFrame, width: int) -> DataFrame:
        return df.withColumn("run", F.expr(f"struct({key} DIV {width} AS number)"))

    def find_mismatched_buckets(df: DataFrame) -> DataFrame:
        mismatched_fields = F.array_compact(
            F.array(*[flag_checksum_mismatch(field.name) for field in spec.fields])
        )
        bucket_stats = df.groupBy("run").agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.expr("count_if(side = 'a') AS book_rows"),
            F.expr("count_if(side = 'b') AS feed_rows"),
            F.when(F.count(key) > 0, mismatched_fields)
            .otherwise(F.lit([key]))
            .alias("fields"),
        )
        return bucket_stats.filter("size(fields) > 0")

    for width in widths[:-1]:
        rows = semi_join(
            assign_buckets(rows, width),
            find_mismatched_buckets(assign_buckets(rows, width)).select("run"),
        )
    return find_mismatched_buckets(assign_buckets(rows, widths[-1])).drop("run")
