"""Approximate metrics from sketches and samples, for when exact results are not worth the cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.comparison import field_diff
from tieout.functions.draws import uniform
from tieout.functions.measures import is_break
from tieout.functions.utc import utc_month
from tieout.labels import REASONS, SIDES
from tieout.operators.frames import (
    union_sides,
    split_sides,
    literal_table,
    explode_structs,
    make_struct,
)
from tieout.operators.reconciliation import reconcile
from tieout.operators.validation import (
    TRADE,
    empty_as_null,
    filter_valid_rows,
    with_trade,
)
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec

ALL_PERIODS = "ALL"

# One task merges all of a group's partial sketches, so cap the number of tasks that build them.
MAX_SKETCHING_TASKS = 8_192

# 2^18 registers: 256 KB per sketch and a standard error of about 0.2%.
ID_SKETCH_BITS = 18
# A rank error of at most 1/2000 of the rows.
QUANTILE_ACCURACY = 2_000
# With this many counters per possible hotspot, at most 1 in 64 rare combinations collides with a heavy counter.
COUNTERS_PER_HOTSPOT = 64


def gap_quantiles(
    reconciled: DataFrame, spec: ReconSpec, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of non-zero absolute amount and date differences, per ``date_a`` month and overall."""
    diff_structs = [
        make_struct(field=field.name, size=F.abs(field_diff(field)).cast("double"))
        for field in spec.pick("amount", "date")
    ]
    diffs = reconciled.select(
        utc_month("date_a").alias("month"), explode_structs(diff_structs)
    ).filter("size > 0")
    summaries = (
        _explode_periods(diffs)
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy("period", "field")
        .agg(
            F.count("*").alias("gaps"),
            F.percentile_approx(
                "size", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    estimates = [
        make_struct(percent=percent, estimate=F.col("estimates")[i])
        for i, percent in enumerate(percentiles)
    ]
    return summaries.select("*", explode_structs(estimates)).select(
        "period", "field", "percent", "gaps", "estimate"
    )


def id_sketches(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Compute the ``row_count`` and a HyperLogLog ``sketch`` of valid ids per side and arrival month."""
    valid_ids = filter_valid_rows(feeds, [spec.key], ["side", "received_at"]).coalesce(
        MAX_SKETCHING_TASKS
    )
    return valid_ids.groupBy("side", utc_month("received_at").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(spec.key.name, ID_SKETCH_BITS).alias("sketch"),
    )


def feed_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids for each side, their union and their intersection, per month and overall.

    Only the output of ``id_sketches`` is needed.
    """

    def estimate_distinct_ids(condition: str) -> Column:
        return F.expr(
            f"hll_sketch_estimate(hll_union_agg(sketch, true) FILTER (WHERE {condition}))"
        )

    # Merge all of a period's sketches in one task. There are only two per month, and merging an empty
    # partial aggregate would lower the precision to Spark's default.
    period_counts = (
        _explode_periods(sketches)
        .repartition("period")
        .groupBy("period")
        .agg(
            *[
                F.expr(f"sum(IF(side = '{side}', row_count, 0)) AS rows_{side}")
                for side in SIDES
            ],
            *[
                estimate_distinct_ids(f"side = '{side}'").alias(f"ids_{side}")
                for side in SIDES
            ],
            estimate_distinct_ids("true").alias("ids_either"),
        )
    )
    return period_counts.withColumn(
        "ids_both",
        F.expr("greatest(0, least(ids_a, ids_b, ids_a + ids_b - ids_either))"),
    )


def break_hotspots(reconciled: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find heavy hitters: client and merchant combinations with at least ``1 / one_in`` of all breaks.

    The first pass hashes combinations to a fixed number of counters, like one row of a count-min sketch.
    A hotspot's counter always reaches the threshold, and at most ``one_in`` counters can do so. The second
    pass computes exact counts only for combinations in those counters, so the long tail is never shuffled.
    """
    breaks = (
        reconciled.filter(is_break())
        .selectExpr("client_id_a AS client_id", "merchant_id_a AS merchant_id")
        .dropna()
        .withColumn(
            "counter",
            F.pmod(
                F.xxhash64("client_id", "merchant_id"), COUNTERS_PER_HOTSPOT * one_in
            ),
        )
    )
    counters = materialize(breaks.groupBy("counter").count(), "break-counters")
    counters_with_total = counters.withColumn(
        "all_breaks", counters.select(F.sum("count")).scalar()
    )
    heavy_counters = counters_with_total.filter(f"count * {one_in} >= all_breaks").drop(
        "count"
    )
    candidate_counts = (
        breaks.join(F.broadcast(heavy_counters), "counter")
        .groupBy("client_id", "merchant_id")
        .agg(
            F.count("*").alias("estimated_breaks"),
            F.max("all_breaks").alias("all_breaks"),
        )
    )
    return candidate_counts.filter(f"estimated_breaks * {one_in} >= all_breaks")


def sample_trades(
    feeds: DataFrame, spec: ReconSpec, one_in: int, seed: int
) -> DataFrame:
    """Sample ``1 / one_in`` of the trades from ``union_sides``, keeping all their rows on both sides.

    Rows without a valid id belong to no trade, and are sampled by a hash of their content.
    """
    keyed_df = with_trade(empty_as_null(feeds), spec)
    content_draw = uniform(
        seed, "row", F.to_json(F.struct(*feeds.columns), {"timeZone": "UTC"})
    )
    draw = F.when(F.col(TRADE).isNull(), content_draw).otherwise(
        uniform(seed, "trade", TRADE)
    )
    return keyed_df.filter(draw < 1 / one_in).drop(TRADE)


def sampled_outcome_counts(
    feed_a: DataFrame,
    feed_b: DataFrame,
    spec: ReconSpec,
    one_in: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Reconcile a sample of trades and return the sampled and extrapolated row counts for every outcome.

    The sample is materialized, so that the full feeds are scanned only once.
    """
    sample_df = sample_trades(union_sides(feed_a, feed_b), spec, one_in, seed)
    outcomes = reconcile(
        *split_sides(
            materialize(sample_df.select("side", *spec.names), "sampled-trades")
        ),
        spec,
    )
    zero_rows = [(label, 0) for label in (*spec.statuses, *REASONS)]
    zero_counts = literal_table(feed_a.sparkSession, zero_rows, "outcome string, n int")
    padded_outcomes = outcomes.selectExpr("outcome", "1 AS n").unionByName(zero_counts)
    counts = padded_outcomes.groupBy("outcome").agg(F.sum("n").alias("sample_rows"))
    return counts.withColumn("estimated_rows", F.col("sample_rows") * one_in)


def audit_sample(ledger: DataFrame, sample_size: int = 25, seed: int = 42) -> DataFrame:
    """Take a stratified random sample of an ``outcome_ledger``: ``sample_size`` rows per outcome, with weights.

    Each row gets a random exponential sort key and the smallest keys are selected. Duplicate rows need
    independent keys but may be very numerous, so only their first ``sample_size`` order statistics are
    generated: with m duplicates remaining, the spacing to the next key is an exponential draw divided by m.
    """
    columns = ledger.columns
    distinct_df = materialize(
        ledger.groupBy(columns).agg(F.count("*").alias("copies")), "distinct-outcomes"
    )
    row_key = F.to_json(F.struct(*columns))

    def draw_spacing(copy_index: Column) -> Column:
        return -F.log1p(-uniform(seed, "audit", "identity", copy_index)) / (
            F.col("copies") - copy_index
        )

    candidates = distinct_df.withColumn("identity", row_key).withColumn(
        "turn", F.expr(f"explode(sequence(0, int(least(copies, {sample_size})) - 1))")
    )
    sort_key = F.aggregate(
        F.sequence(F.lit(0), "turn"), F.lit(0.0), lambda acc, i: acc + draw_spacing(i)
    )
    outcome_window = Window.partitionBy("outcome").orderBy("arrival", "identity")
    ranked_df = candidates.withColumn("arrival", sort_key).withColumn(
        "draw_no", F.row_number().over(outcome_window)
    )
    sample_df = ranked_df.filter(F.col("draw_no") <= sample_size)
    populations = distinct_df.groupBy("outcome").agg(
        F.sum("copies").alias("population")
    )
    return sample_df.join(F.broadcast(populations), "outcome").selectExpr(
        "outcome",
        "draw_no",
        *[name for name in columns if name not in ("outcome", "target")],
        "population",
        f"population / least(population, {sample_size}) AS weight",
    )


def _explode_periods(df: DataFrame) -> DataFrame:
    """Emit each row once for the ``ALL`` period, and again for its ``month`` if that is not null."""
    periods = F.array(F.lit(ALL_PERIODS), F.date_format("month", "yyyy-MM"))
    return df.withColumn("period", F.explode(periods)).filter("period IS NOT NULL")
