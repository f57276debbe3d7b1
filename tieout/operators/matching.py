"""Second-pass matching: match orphans by their field values after the join on id has failed.

Every operator takes the output of ``find_valid_orphans``. All joins are equi-joins on highly selective
blocking keys, so cost scales with the output size rather than quadratically with group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.comparison import differs, field_diff, pair_status
from tieout.functions.digits import classify_typo, deletion_variants
from tieout.functions.measures import TOTAL_TYPE
from tieout.functions.proximity import bucket_id, buckets_in_range
from tieout.functions.values import all_in_domain, to_base_units
from tieout.labels import MULTI_BREAK, SIDES
from tieout.operators.frames import explode_structs, make_struct, suffixed
from tieout.operators.ordered import with_running_aggregates
from tieout.operators.reconciliation import find_orphans
from tieout.operators.skew import salted_join, tiled_join
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec

# Columns shared by all pieces of a split, netted or reversed trade.
PARTY_COLUMNS = ("client_id", "card_id", "merchant_id")
NEARBY_SECONDS = 15 * 60
# Larger than the gap in seconds between any two dates.
UNBOUNDED_DATE_GAP = 2**40


def find_valid_orphans(
    feed_a: DataFrame, feed_b: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Return ``side``, ``raw_id`` and the typed columns of orphans whose six values are all valid.

    The result is small and read several times, so it is materialized to avoid repeating the join.
    """
    valid = find_orphans(feed_a, feed_b, spec).filter(all_in_domain(spec.fields))
    return materialize(valid.select("side", "raw_id", *spec.names), "orphans")


def match_candidates(
    orphans: DataFrame, spec: ReconSpec, max_date_gap: int = UNBOUNDED_DATE_GAP
) -> DataFrame:
    """Return all pairs of A and B orphans that differ in at most one field, with their pair status.

    Each orphan gets one blocking key per field, built from its values with that field left out. To avoid
    duplicates, a pair is emitted only from the block of its differing field, or from the first block if
    it is a full match. Pairs more than ``max_date_gap`` seconds apart are excluded.
    """
    blocking_keys = [f"{field.name}_cell" for field in spec.fields]
    a, b = (_with_blocking_keys(orphans, side, spec, max_date_gap) for side in SIDES)
    first_diff_index = F.coalesce(
        *[F.when(differs(field), index) for index, field in enumerate(spec.fields)],
        F.lit(0),
    )
    pairs = tiled_join(a, b, [*blocking_keys, "left_out"]).filter(
        F.col("left_out") == first_diff_index
    )
    return pairs.select(*pair_summary_columns(spec)).filter(
        f"status <> '{MULTI_BREAK}' AND date_gap_seconds <= {max_date_gap}"
    )


def pair_summary_columns(spec: ReconSpec) -> list[Column]:
    """Return the raw ids, ``status`` and ``date_gap_seconds`` of an orphan pair with side-suffixed columns."""
    return [
        *_id_texts(),
        pair_status(spec.fields).alias("status"),
        F.abs(field_diff(spec["date"])).alias("date_gap_seconds"),
    ]


def _with_blocking_keys(
    orphans: DataFrame, side: str, spec: ReconSpec, max_date_gap: int
) -> DataFrame:
    """Explode one side's orphans into a row per ``left_out`` field and add the blocking keys for the join."""

    def get_buckets(value: Column, max_distance: int) -> Column:
        return (
            buckets_in_range(value, max_distance)
            if side == "a"
            else F.array(bucket_id(value, max_distance))
        )

    df = _select_side(orphans, side).withColumn(
        "left_out", F.expr(f"explode(sequence(0, {len(spec.fields) - 1}))")
    )
    for index, field in enumerate(spec.fields):
        value, tolerance = to_base_units(field, f"{field.name}_{side}"), field.to_units(
            field.tolerance
        )
        is_compared = F.col("left_out") != index
        if field.name == "date" and max_date_gap < UNBOUNDED_DATE_GAP:
            tolerance_buckets = get_buckets(value, min(tolerance, max_date_gap))
            blocking_key = F.explode(
                F.when(is_compared, tolerance_buckets).otherwise(
                    get_buckets(value, max_date_gap)
                )
            )
        elif tolerance:
            blocking_key = F.explode(
                F.when(is_compared, get_buckets(value, tolerance)).otherwise(F.lit([0]))
            )
        else:
            blocking_key = F.when(is_compared, value).otherwise(0)
        df = df.withColumn(f"{field.name}_cell", blocking_key)
    return df


def mistyped_ids(orphans: DataFrame, spec: ReconSpec) -> DataFrame:
    """Find orphan pairs with the same client whose ids differ by a single typo.

    Ids are joined on their single-digit deletion variants. Fewer than 200 ids share a variant, for any client size.
    """

    def explode_variants(side: str) -> DataFrame:
        digits = F.col(f"id_{side}").cast("string")
        join_keys = {
            "client": F.col(f"client_id_{side}"),
            "variant": F.explode(deletion_variants(digits)),
        }
        return _select_side(orphans, side).withColumns(join_keys)

    typo_kind = classify_typo(
        F.col("id_a").cast("string"), F.col("id_b").cast("string")
    )
    pairs = (
        explode_variants("a")
        .hint("merge")
        .join(explode_variants("b"), ["variant", "client"])
    )
    classified = pairs.select(
        *_id_texts(), typo_kind.alias("slip"), pair_status(spec.fields).alias("status")
    )
    return classified.filter("slip IS NOT NULL").distinct()


def split_trades(
    orphans: DataFrame, spec: ReconSpec, max_gap: int = NEARBY_SECONDS
) -> DataFrame:
    """Find orphans whose amount is the sum of the other side's same-party orphans within ``max_gap`` seconds.

    Sums are derived from running totals. Only matching trades are joined to their pieces, to collect the ids.
    """
    timestamped = orphans.withColumn("second", F.unix_seconds("date"))
    join_keys = [*PARTY_COLUMNS, "side", "second"]
    total_matches = (
        F.abs(F.col("pieces_usd") - F.col("amount")) <= spec["amount"].tolerance
    )
    parent_trades = materialize(
        salted_join(
            timestamped, _nearby_totals(timestamped, max_gap), join_keys
        ).filter(total_matches),
        "whole-trades",
    )
    pieces = timestamped.select(
        *PARTY_COLUMNS,
        F.expr("IF(side = 'a', 'b', 'a') AS side"),
        bucket_id(F.col("second"), max_gap).alias("bucket"),
        F.col("second").alias("piece_second"),
        F.col("raw_id").alias("piece_id"),
    )
    bucketed = parent_trades.withColumn(
        "bucket", F.explode(buckets_in_range(F.col("second"), max_gap))
    )
    joined = tiled_join(bucketed, pieces, [*PARTY_COLUMNS, "side", "bucket"]).filter(
        f"abs(piece_second - second) <= {max_gap}"
    )
    return joined.groupBy("side", "raw_id", "amount", "pieces", "pieces_usd").agg(
        F.sort_array(F.collect_list("piece_id")).alias("piece_ids")
    )


def _nearby_totals(timestamped: DataFrame, max_gap: int) -> DataFrame:
    """Count and sum the other side's ``pieces`` within ``max_gap`` seconds, by parties, side and second.

    Only rows with multiple pieces are returned. To bound the partition size, the window runs over
    per-second totals within a time block that overlaps its neighbours by ``max_gap``.
    """
    block_seconds = 64 * max_gap
    totals = {
        f"{name}_{side}": f"sum(IF(side = '{side}', {value}, 0))"
        for side in SIDES
        for name, value in (("rows", 1), ("usd", "amount"))
    }
    per_second = timestamped.groupBy(*PARTY_COLUMNS, "second").agg(
        *[F.expr(total).alias(name) for name, total in totals.items()]
    )
    blocks = F.expr(
        f"sequence(floor((second - {max_gap}) / {block_seconds}), floor((second + {max_gap}) / {block_seconds}))"
    )
    block_window = Window.partitionBy(*PARTY_COLUMNS, "block").orderBy("second")

    def rolling_sum(name: str) -> Column:
        up_to_end, before_start = (
            block_window.rangeBetween(Window.unboundedPreceding, end)
            for end in (max_gap, -max_gap - 1)
        )
        return F.sum(name).over(up_to_end) - F.coalesce(
            F.sum(name).over(before_start), F.lit(0)
        )

    rolling_totals = per_second.withColumn("block", F.explode(blocks)).withColumns(
        {f"near_{name}": rolling_sum(name) for name in totals}
    )
    per_side = [
        make_struct(
            side=side,
            wholes=F.col(f"rows_{side}"),
            pieces=F.col(f"near_rows_{other}"),
            pieces_usd=F.col(f"near_usd_{other}").cast(TOTAL_TYPE),
        )
        for side, other in (SIDES, SIDES[::-1])
    ]
    deduplicated = rolling_totals.filter(f"block = floor(second / {block_seconds})")
    return deduplicated.select(
        *PARTY_COLUMNS, "second", explode_structs(per_side)
    ).filter("wholes > 0 AND pieces > 1")


def match_offsetting_pairs(orphans: DataFrame) -> DataFrame:
    """Match bookings to their reversals on the same side, pairing the n-th of each sign in date order."""
    group_keys = ["side", *PARTY_COLUMNS, "amount"]
    entries = orphans.filter("amount <> 0").selectExpr(
        "side",
        *PARTY_COLUMNS,
        "amount > 0 AS is_booking",
        "abs(amount) AS amount",
        "date",
        "raw_id",
        "1 AS turn",
    )
    ranked = with_running_aggregates(
        entries, [*group_keys, "is_booking"], ["date", "raw_id"], sums=["turn"]
    )
    paired = ranked.groupBy(*group_keys, "running_turn").agg(
        F.expr("max(struct(raw_id, date)) FILTER (WHERE is_booking) AS booking"),
        F.expr("max(struct(raw_id, date)) FILTER (WHERE NOT is_booking) AS reversal"),
    )
    return paired.filter("booking IS NOT NULL AND reversal IS NOT NULL").selectExpr(
        "side",
        "booking.raw_id AS booking_id",
        "reversal.raw_id AS reversal_id",
        "amount",
        "unix_seconds(reversal.date) - unix_seconds(booking.date) AS gap_seconds",
    )


def _select_side(orphans: DataFrame, side: str) -> DataFrame:
    return suffixed(orphans.filter(F.col("side") == side).drop("side"), side)


def _id_texts() -> list[Column]:
    return [F.col(f"raw_id_{side}").alias(f"id_{side}") for side in SIDES]
