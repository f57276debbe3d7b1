"""Check the feeds against the book of record, called ``source`` here.

``feeds`` is the output of ``union_sides``, and ``pairs`` is the output of ``compare_pairs``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.comparison import differs
from tieout.functions.measures import break_amount, is_break, total_usd
from tieout.functions.values import all_in_domain, null_if_invalid, in_domain
from tieout.labels import SIDES
from tieout.operators.frames import explode_structs, make_struct, union_all
from tieout.operators.ordered import exact_quantiles, with_running_aggregates
from tieout.operators.skew import join_per_id
from tieout.operators.validation import (
    empty_as_null,
    filter_pairable_rows,
    parse_feed,
    parse_values,
    filter_valid_rows,
)
from tieout.sources.scratch import materialize
from tieout.spec import FieldSpec, ReconSpec

BREAK_ATTRIBUTES = ("channel", "category_code", "merchant_region")


def three_way_attribution(
    pairs: DataFrame, source: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Report which side disagrees with the source for each mismatched field of each pair."""
    key = spec.key.name
    breaks_with_source = _with_source(
        pairs.filter(is_break("outcome")), source, spec, "left"
    )

    def build_attribution(field: FieldSpec) -> Column:
        a_wrong = differs(field, ("{}_a", "{}"))
        b_wrong = differs(field, ("{}_b", "{}"))
        verdict = (
            F.when(~in_domain(field), "NO_SOURCE")
            .when(a_wrong & b_wrong, "BOTH_WRONG")
            .when(a_wrong, "A_WRONG")
            .when(b_wrong, "B_WRONG")
            .otherwise("UNDECIDED")
        )
        source_value = F.when(
            in_domain(field), F.col(f"raw_{field.name}").cast("string")
        )
        return make_struct(
            field=field.name,
            verdict=verdict,
            source_value=source_value,
            differs=differs(field),
        )

    id_columns = [F.col(f"raw_{key}_{side}").alias(f"{key}_{side}") for side in SIDES]
    attributions = parse_values(breaks_with_source, spec.fields).select(
        *id_columns, explode_structs(map(build_attribution, spec.fields))
    )
    return attributions.filter("differs").drop("differs")


def break_rates_by_attribute(
    pairs: DataFrame,
    source: DataFrame,
    spec: ReconSpec,
    attributes: tuple[str, ...] = BREAK_ATTRIBUTES,
) -> DataFrame:
    """Compute breaks, exposure and lift over the overall break rate for each value of the source ``attributes``."""
    attribute_structs = [
        make_struct(attribute=name, attribute_value=F.col(name).cast("string"))
        for name in attributes
    ]
    exploded = _with_source(
        pairs, empty_as_null(source), spec, "inner", attributes
    ).select(
        is_break("outcome").alias("broke"),
        break_amount().alias("exposure"),
        explode_structs(attribute_structs),
    )
    totals = exploded.groupBy("attribute", "attribute_value").agg(
        F.count("*").alias("trades"),
        F.count_if("broke").alias("breaks"),
        total_usd("exposure").alias("exposure_usd"),
    )
    rates = materialize(totals, "attribute-rates").withColumn(
        "break_rate", F.expr("breaks / trades")
    )
    overall_rate = rates.selectExpr("sum(breaks) / sum(trades)").scalar()
    return rates.withColumn("lift", F.try_divide("break_rate", overall_rate))


def find_delivery_outages(
    feeds: DataFrame, source: DataFrame, spec: ReconSpec, min_gap_size: int = 5
) -> DataFrame:
    """Find gaps of at least ``min_gap_size`` consecutive source ids that a side never delivered.

    Uses gaps-and-islands grouping: missing ids in the same gap share a running count of delivered ids.
    """
    key = spec.key.name
    source_rows = parse_feed(source, spec.pick(key, "date")).filter(in_domain(spec.key))
    all_ids = union_all(
        [
            source_rows.select(key, null_if_invalid(spec["date"]).alias("date")),
            filter_valid_rows(feeds, [spec.key], ["side"]).select(key, "side"),
        ]
    )
    delivery_flags = (
        all_ids.groupBy(key)
        .agg(
            F.expr("bool_or(side IS NULL) AS booked"),
            *[F.expr(f"max(int(side <=> '{side}')) AS {side}") for side in SIDES],
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter("booked")
    )
    side_structs = [
        make_struct(side=side, delivered=F.col(side), stretch=F.col(f"running_{side}"))
        for side in SIDES
    ]
    running_counts = with_running_aggregates(
        delivery_flags, [], [key], sums=SIDES
    ).select(key, "first_date", "last_date", explode_structs(side_structs))
    gaps = (
        running_counts.filter("delivered = 0")
        .groupBy("side", "stretch")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.count("*").alias("lost_trades"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return gaps.filter(F.col("lost_trades") >= min_gap_size).drop("stretch")


def find_card_owner_conflicts(
    feeds: DataFrame, source: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Find cards that a feed books to a client other than the one with the most source rows for that card."""
    cardholder_fields = spec.pick("card_id", "client_id")
    usage_counts = (
        filter_valid_rows(source, cardholder_fields)
        .groupBy("card_id", "client_id")
        .count()
    )
    owners = usage_counts.groupBy("card_id").agg(
        F.expr("min_by(client_id, struct(-count, client_id)) AS owner_id")
    )
    valid_rows = parse_feed(
        feeds, (*cardholder_fields, spec["amount"]), ["side"]
    ).filter(all_in_domain(cardholder_fields))
    bookings = valid_rows.groupBy("side", "card_id", "client_id").agg(
        F.count("*").alias("row_count"),
        total_usd(F.abs(null_if_invalid(spec["amount"]))).alias("gross_usd"),
    )
    conflicts = join_per_id(bookings, owners, spec["card_id"], "left").filter(
        "NOT client_id <=> owner_id"
    )
    return conflicts.select(
        "side", "card_id", "client_id", "owner_id", "row_count", "gross_usd"
    )


def compute_merchant_limits(
    source: DataFrame, spec: ReconSpec, min_rows: int = 20
) -> DataFrame:
    """Compute the outlier limit, Q3 + 3 * IQR of absolute amounts, per merchant with at least ``min_rows`` trades."""
    magnitudes = filter_valid_rows(source, spec.columns).selectExpr(
        "merchant_id", "abs(amount) AS magnitude"
    )
    quartiles = exact_quantiles(
        magnitudes,
        ["merchant_id"],
        "magnitude",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    limit = F.expr("q3 + 3 * (q3 - q1)").try_cast(spec["amount"].sql_type)
    return quartiles.filter(F.col("row_count") >= min_rows).withColumn(
        "limit_usd", limit
    )


def find_amount_outliers(
    feeds: DataFrame, limits: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Return valid rows whose absolute amount exceeds their merchant's limit from ``compute_merchant_limits``."""
    columns = ["side", f"raw_{spec.key.name}", "merchant_id", "amount"]
    valid_rows = filter_valid_rows(feeds, spec.columns, ["side"]).select(columns)
    with_limits = join_per_id(
        valid_rows, limits.select("merchant_id", "limit_usd"), spec["merchant_id"]
    )
    return with_limits.filter("abs(amount) > limit_usd").select(*columns, "limit_usd")


def _with_source(
    pairs: DataFrame,
    source: DataFrame,
    spec: ReconSpec,
    how: str,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Join each pair to the unique source row with its id, without reshuffling the pairs."""
    unique_source = filter_pairable_rows(source, spec.by_value(), keep)
    return pairs.hint("merge").join(unique_source, F.expr("slot_a = slot"), how)
