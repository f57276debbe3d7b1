"""Data quality reports on each feed, without matching. ``feeds`` is the output of ``union_sides``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.measures import TOTAL_TYPE
from tieout.functions.utc import SECONDS_PER_DAY, utc_day
from tieout.functions.values import (
    all_in_domain,
    first_issue,
    validation_issue,
    to_base_units,
)
from tieout.labels import DUPLICATE_ID, ISSUE_COUNTERS, SIDES
from tieout.operators.frames import (
    literal_table,
    explode_structs,
    make_struct,
    union_all,
)
from tieout.operators.ordered import sessionize_buckets, exact_quantiles, time_cell
from tieout.operators.skew import lookup_join
from tieout.operators.validation import check_keys, parse_feed, filter_valid_rows
from tieout.sources.scratch import materialize, materialize_with_count
from tieout.spec import MONEY, ReconSpec

# Columns shared by all bookings of one purchase. Spark sorts fastest with the most selective column first.
PURCHASE_KEYS = ("amount", "card_id", "merchant_id", "client_id", "side")


def find_field_issues(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return one row per invalid value, with its full raw text and whether it is the row's first issue."""
    invalid_df = parse_feed(feeds, spec.columns, ["side"]).filter(
        ~all_in_domain(spec.columns)
    )
    field_structs = [
        make_struct(
            column_name=field.name,
            raw_value=F.col(f"raw_{field.name}").cast("string"),
            issue=validation_issue(field),
        )
        for field in spec.columns
    ]
    unpivoted_df = invalid_df.withColumn(
        "first", first_issue(spec.columns)["column"]
    ).select("side", f"raw_{spec.key.name}", "first", explode_structs(field_structs))
    return (
        unpivoted_df.filter("issue IS NOT NULL")
        .withColumn("is_first", F.expr("column_name = first"))
        .drop("first")
    )


def profile_feeds(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Profile each side and column: issue counts, exact distinct count, min, max and maximum raw length."""
    field_structs = [
        make_struct(
            position=position,
            value=to_base_units(field, field.name),
            issue=validation_issue(field),
            length=F.length(f"raw_{field.name}"),
        )
        for position, field in enumerate(spec.columns)
    ]
    unpivoted_df = parse_feed(feeds, spec.columns, ["side"]).select(
        "side", explode_structs(field_structs)
    )
    count_exprs = {
        "row_count": "count(*)",
        **{
            name: f"count_if(issue = '{issue}')"
            for issue, name in ISSUE_COUNTERS.items()
        },
    }
    value_counts = unpivoted_df.groupBy("side", "position", "value").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()],
        F.max("length").alias("length"),
    )
    # These rows supply the column names and ensure that an empty feed still appears in the report.
    column_metadata = literal_table(
        feeds.sparkSession,
        [
            (side, position, field.name, 100 if field.kind == MONEY else 1)
            for side in SIDES
            for position, field in enumerate(spec.columns)
        ],
        "side string, position int, column_name string, scale int",
    )
    return (
        union_all([value_counts, column_metadata])
        .groupBy("side", "position")
        .agg(
            F.max("column_name").alias("column_name"),
            *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs],
            F.count("value").alias("distinct_values"),
            *[
                F.expr(
                    f"CAST(CAST({agg_func}(value) AS decimal(19,0)) / max(scale) AS decimal(21,2)) AS {agg_func}_value"
                )
                for agg_func in ("min", "max")
            ],
            F.expr("bigint(coalesce(max(length), 0)) AS max_length"),
        )
        .drop("position")
    )


def find_duplicate_ids(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Summarize duplicate parsed ids per side: counts of rows, raw spellings and versions, and arrival times.

    Only duplicate rows are kept after the single shuffle in ``check_keys``. They are counted per spelling
    and per version in one pass, so a hot key is pre-aggregated before any further shuffle.
    """
    key = spec.key.name
    raw_key = f"raw_{spec.key.name}"
    raw_columns = [f"raw_{field.name}" for field in spec.fields]
    checked_df = check_keys(
        feeds, spec.by_value(), keep=["received_at"], within=["side"]
    )
    variants = (
        checked_df.filter(f"key_issue = '{DUPLICATE_ID}'")
        .groupingSets(
            [["side", key, raw_key], ["side", key, *raw_columns]],
            "side",
            key,
            raw_key,
            *raw_columns,
        )
        .agg(
            F.count("*").alias("n"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    is_raw_key_group = f"{raw_key} IS NOT NULL"
    return variants.groupBy("side", key).agg(
        F.expr(f"sum(IF({is_raw_key_group}, n, 0)) AS copies"),
        F.expr(f"count_if({is_raw_key_group}) AS spellings"),
        F.expr(f"count_if(NOT {is_raw_key_group}) AS versions"),
        F.expr(f"sum(IF({is_raw_key_group} AND n > 1, n, 0)) AS flagged"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )


def find_double_bookings(
    feeds: DataFrame, spec: ReconSpec, pause: int = 60
) -> DataFrame:
    """Sessionize identical purchases at most ``pause`` seconds apart; return sessions with multiple distinct ids."""
    valid_df = filter_valid_rows(feeds, spec.columns, ["side"]).select(
        *PURCHASE_KEYS, "date", "id"
    )
    bookings = materialize(valid_df, "bookings")
    session_window = Window.partitionBy(*PURCHASE_KEYS, "first_date")
    duplicate_buckets = (
        sessionize_buckets(
            bookings,
            PURCHASE_KEYS,
            "date",
            pause,
            [F.min("id").alias("low"), F.max("id").alias("high")],
        )
        .withColumn(
            "several",
            F.min("low").over(session_window) < F.max("high").over(session_window),
        )
        .filter("several")
        .select(*PURCHASE_KEYS, "cell", "first_date", "last_date")
    )
    bucket_lookup, bucket_count = materialize_with_count(
        duplicate_buckets, "suspect-cells"
    )
    bucketed_df = bookings.withColumn("cell", time_cell("date", pause))
    session_bookings = lookup_join(
        bucketed_df, bucket_lookup, [*PURCHASE_KEYS, "cell"], size=bucket_count
    )
    sessions = session_bookings.groupBy(*PURCHASE_KEYS, "first_date", "last_date").agg(
        F.count_distinct("id").alias("bookings"), F.min("id").alias("first_id")
    )
    summary_columns = ["first_date", "last_date", "bookings", "first_id"]
    excess_usd = F.expr("amount * (bookings - 1)").cast(TOTAL_TYPE).alias("excess_usd")
    return sessions.select(
        "side",
        "client_id",
        "card_id",
        "merchant_id",
        "amount",
        *summary_columns,
        excess_usd,
    )


def delivery_lateness(
    feeds: DataFrame, spec: ReconSpec, late_after: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute exact statistics on trade-to-arrival lag in seconds, per side and trade day."""
    lags = filter_valid_rows(feeds, spec.pick("date"), ["side", "received_at"]).select(
        "side",
        utc_day("date").alias("trade_day"),
        F.expr("unix_seconds(received_at) - unix_seconds(date) AS lag"),
    )
    extra_aggs = [
        F.expr("sum(IF(lag < 0, copies, 0)) AS early_rows"),
        F.expr(f"sum(IF(lag > {late_after}, copies, 0)) AS late_rows"),
        F.max("lag").alias("max_lag"),
    ]
    quantiles = {"median_lag": Fraction(1, 2), "p95_lag": Fraction(95, 100)}
    daily_stats = exact_quantiles(
        lags, ["side", "trade_day"], "lag", quantiles, extra_aggs
    )
    return daily_stats.select(
        "side",
        "trade_day",
        "row_count",
        "early_rows",
        "late_rows",
        *quantiles,
        "max_lag",
    )
