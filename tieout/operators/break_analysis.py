"""Pattern and root cause analysis of breaks in a stored ``reconciled`` table of trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.comparison import differs, field_diff
from tieout.functions.digits import is_typo
from tieout.functions.measures import (
    TOTAL_TYPE,
    break_amount,
    attributed_client,
    is_break,
    total_usd,
)
from tieout.functions.utc import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day, utc_month
from tieout.functions.values import to_base_units
from tieout.operators.frames import explode_structs, make_struct
from tieout.operators.graph import explode_edge_directions, connected_components
from tieout.operators.ordered import with_running_aggregates
from tieout.operators.skew import lookup_join, salted_join
from tieout.sources.scratch import materialize, materialize_with_count
from tieout.spec import FieldSpec, ReconSpec

_CENT_DIGITS = 12


def daily_break_trend(
    reconciled: DataFrame, baseline_days: int = 28, spike_factor: int = 2
) -> DataFrame:
    """Return daily breaks and exposure, comparing the break rate with a trailing calendar-day baseline."""
    dated = reconciled.withColumn(
        "day", utc_day(F.coalesce("date_a", "date_b"))
    ).filter("day IS NOT NULL")
    daily_totals = dated.groupBy("day").agg(
        F.count("*").alias("trades"),
        F.count_if(is_break()).alias("breaks"),
        total_usd(break_amount()).alias("exposure_usd"),
    )
    # Replicate each day's totals to the day itself and to every later day whose baseline includes it.
    exploded = daily_totals.withColumn(
        "ago", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    trend = exploded.groupBy(F.date_add("day", "ago").alias("trade_day")).agg(
        *[
            F.expr(f"sum({name}) FILTER (WHERE ago = 0) AS {name}")
            for name in ("trades", "breaks", "exposure_usd")
        ],
        *[
            F.expr(f"sum({name}) FILTER (WHERE ago > 0) AS past_{name}")
            for name in ("trades", "breaks")
        ],
    )
    decimal_type = "decimal(19,0)"
    return trend.filter("trades IS NOT NULL").selectExpr(
        "trade_day",
        "trades",
        "breaks",
        "exposure_usd",
        "breaks / trades AS break_rate",
        "past_breaks / past_trades AS baseline_rate",
        f"(breaks::{decimal_type} * past_trades > trades::{decimal_type} * past_breaks * {spike_factor}) IS TRUE AS spike",
    )


def break_patterns(reconciled: DataFrame, spec: ReconSpec) -> DataFrame:
    """Classify the likely cause of each amount or date mismatch, regardless of status."""
    amount, date = spec["amount"], spec["date"]
    date_pattern = (
        F.when(field_diff(date) % SECONDS_PER_DAY == 0, "WHOLE_DAYS")
        .when(field_diff(date) % SECONDS_PER_HOUR == 0, "WHOLE_HOURS")
        .otherwise("OTHER")
    )
    mismatches = [
        F.when(
            differs(field),
            make_struct(
                field=field.name,
                pattern=pattern,
                gap=field_diff(field).cast("decimal(18,2)"),
            ),
        )
        for field, pattern in ((amount, _amount_pattern(amount)), (date, date_pattern))
    ]
    return reconciled.select(spec.key.name, explode_structs(mismatches)).filter(
        "field IS NOT NULL"
    )


def _amount_pattern(amount: FieldSpec) -> Column:
    a = to_base_units(amount, "amount_a")
    b = to_base_units(amount, "amount_b")
    digits_a, digits_b = (
        F.lpad(F.abs(cents).cast("string"), _CENT_DIGITS, "0") for cents in (a, b)
    )
    return (
        F.when(a == -b, "SIGN_FLIP")
        .when(a.isin(b * 10, b * 100) | b.isin(a * 10, a * 100), "DECIMAL_SHIFT")
        .when(
            (F.signum(a) == F.signum(b)) & is_typo("SWAPPED", digits_a, digits_b),
            "DIGIT_SWAP",
        )
        .otherwise("OTHER")
    )


def exposure_cube(reconciled: DataFrame) -> DataFrame:
    """Return totals for every grouping set of month, client and status. Rows are pre-aggregated before the cube."""
    dimensions_by_flag = {
        "all_months": "trade_month",
        "all_clients": "client_id",
        "all_statuses": "status",
    }
    base_totals = reconciled.groupBy(
        utc_month("date_a").alias("trade_month"),
        attributed_client().alias("client_id"),
        "status",
    ).agg(
        F.count("*").alias("trades"),
        F.count_if(is_break()).alias("breaks"),
        F.sum(break_amount()).alias("exposure_usd"),
        F.expr("sum(coalesce(amount_a, 0) - coalesce(amount_b, 0)) AS net_usd"),
    )
    cube = base_totals.cube(*dimensions_by_flag.values()).agg(
        *[
            (F.grouping(column) == 1).alias(flag)
            for flag, column in dimensions_by_flag.items()
        ],
        *[F.sum(name).alias(name) for name in ("trades", "breaks")],
        *[total_usd(name).alias(name) for name in ("exposure_usd", "net_usd")],
    )
    return cube.select(*dimensions_by_flag, *base_totals.columns)


def exposure_concentration(reconciled: DataFrame) -> DataFrame:
    """Rank pairs with non-zero exposure in descending order, with their cumulative sum and share.

    Ties share the same metrics, so the ranking is computed over distinct amounts and joined back.
    """
    exposures = reconciled.select(
        F.col("id").alias("trade_id"), break_amount().alias("break_amount_usd")
    ).filter("break_amount_usd > 0")
    amount_totals = exposures.groupBy("break_amount_usd").agg(
        F.count("*").alias("pairs"), F.sum("break_amount_usd").alias("usd")
    )
    ranked = with_running_aggregates(
        amount_totals.withColumn("descending", -F.col("break_amount_usd")),
        [],
        ["descending"],
        sums=["pairs", "usd"],
    )
    metrics = ranked.selectExpr(
        "break_amount_usd",
        "running_pairs - pairs + 1 AS place",
        f"CAST(running_usd AS {TOTAL_TYPE}) AS cumulative_usd",
        "double(running_usd) / double(total_usd) AS cumulative_share",
    )
    return salted_join(exposures, metrics, ["break_amount_usd"]).select(
        "trade_id", *metrics.columns
    )


def client_break_worklist(reconciled: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each client's ``top_n`` largest breaks, with its total break count.

    Spark limits each client to ``top_n`` rows per input partition before the shuffle.
    """
    breaks = reconciled.filter(is_break()).select(
        attributed_client().alias("client_id"),
        F.col("id").alias("trade_id"),
        "status",
        break_amount().alias("break_amount_usd"),
    )
    rank_window = Window.partitionBy("client_id").orderBy(
        F.desc("break_amount_usd"), "trade_id", "status"
    )
    top_breaks = breaks.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    counts = breaks.groupBy(F.col("client_id").alias("counted")).agg(
        F.count("*").alias("open_breaks")
    )
    worklist = top_breaks.join(counts, F.expr("client_id <=> counted"))
    return worklist.select(
        "client_id", "place", "trade_id", "status", "break_amount_usd", "open_breaks"
    )


def card_break_streaks(reconciled: DataFrame, min_length: int = 3) -> DataFrame:
    """Return each card's streaks of at least ``min_length`` consecutive breaks.

    Uses gaps and islands: breaks in the same streak share the card's running count of matches.
    """
    events = (
        reconciled.filter("card_id_a IS NOT NULL AND date_a IS NOT NULL")
        .groupBy(
            F.col("card_id_a").alias("card_id"),
            "date_a",
            "id",
            is_break().alias("broke"),
        )
        .agg(F.count("*").alias("copies"), F.sum(break_amount()).alias("exposure"))
        .withColumn("matches", F.expr("int(NOT broke)"))
    )
    breaks = with_running_aggregates(
        events, ["card_id"], ["date_a", "id", "broke"], sums=["matches"]
    ).filter("broke")
    all_streaks = breaks.groupBy("card_id", "running_matches").agg(
        F.min("date_a").alias("first_date"),
        F.max("date_a").alias("last_date"),
        F.sum("copies").alias("breaks"),
        total_usd("exposure").alias("exposure_usd"),
        F.expr("bool_or(running_matches = total_matches) AS ongoing"),
    )
    streaks = all_streaks.filter(F.col("breaks") >= min_length).withColumn(
        "streaks", F.lit(1)
    )
    return with_running_aggregates(
        streaks, ["card_id"], ["running_matches"], sums=["streaks"]
    ).selectExpr(
        "card_id",
        "running_streaks AS streak_no",
        "first_date",
        "last_date",
        "breaks",
        "exposure_usd",
        "ongoing",
    )


def merchant_alias_groups(reconciled: DataFrame) -> DataFrame:
    """Group merchant ids into connected components, linking ids mismatched with each other in two or more trades."""
    mismatched_pairs = (
        reconciled.filter("merchant_id_a <> merchant_id_b")
        .groupBy(
            F.expr("least(merchant_id_a, merchant_id_b) AS u"),
            F.expr("greatest(merchant_id_a, merchant_id_b) AS v"),
        )
        .agg(F.expr("min(id) < max(id) AS repeated"))
    )
    edges = materialize(
        mismatched_pairs.filter("repeated").select("u", "v"), "merchant-links"
    )
    members, merchant_count = materialize_with_count(
        connected_components(edges), "merchant-groups"
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    degrees = (
        edges.select(explode_edge_directions())
        .groupBy("node")
        .agg(F.count("*").alias("links"))
    )
    enriched = lookup_join(members, groups, ["component"], size=merchant_count).join(
        degrees, "node"
    )
    return enriched.selectExpr("node AS merchant_id", "group_id", "group_size", "links")
