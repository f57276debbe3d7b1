"""Compute a daily roll-forward of open exceptions without reconciling the feeds once per day.

Each outcome row is valid for one interval of arrival days, determined by when its records and their
duplicates arrived. The feeds are therefore paired once, and each interval emits a delta at its start and end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.measures import TOTAL_TYPE
from tieout.functions.utc import utc_day
from tieout.functions.values import null_if_invalid, validation_issue
from tieout.labels import (
    DUPLICATE_ID,
    MISSING_IN_A,
    MISSING_IN_B,
    MULTI_BREAK,
    REASONS,
    SIDES,
)
from tieout.operators.frames import split_sides, suffixed, union_all
from tieout.operators.reconciliation import SIDE_SUFFIXES, classify_pairs
from tieout.operators.skew import tiled_join
from tieout.operators.validation import (
    dedup_key_column,
    parse_values,
    select_raw_values,
)
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec

_INTERVAL_DELTAS_SQL = "stack(2, day, 1, until, -1) AS (day, change)"


def roll_forward(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return opening, opened, cleared and closing counts per arrival day and outcome, excluding ``MATCHED``.

    ``feeds`` is the output of ``union_sides``. A day's state is the reconciliation of all rows received by the
    end of that day. ``closing_usd`` sums the state's absolute amounts, using A's if valid and B's otherwise.
    """
    arrivals = materialize(_aggregate_daily_arrivals(feeds, spec), "arrivals")
    unique_records = arrivals.filter("key_issue IS NULL AND copies = 1")
    pairs = materialize(_build_pair_intervals(unique_records, spec), "pairs")
    deltas = union_all(
        [
            arrivals.filter("key_issue IS NOT NULL OR copies > 1").selectExpr(
                "day",
                f"coalesce(key_issue, '{DUPLICATE_ID}') AS outcome",
                "rows AS change",
                "usd",
            ),
            unique_records.selectExpr(
                "until AS day", f"'{DUPLICATE_ID}' AS outcome", "1 AS change", "usd"
            ),
            pairs.selectExpr(
                "outcome", "coalesce(usd_a, usd_b) AS usd", _INTERVAL_DELTAS_SQL
            ),
            _compute_orphan_deltas(unique_records, pairs),
        ]
    )
    totals = deltas.groupBy("day", "outcome").agg(
        F.expr("sum(greatest(change, 0)) AS opened"),
        F.expr("sum(greatest(-change, 0)) AS cleared"),
        F.expr("sum(IF(change > 0, usd, -usd)) AS usd"),
    )
    outcomes = [*[field.break_label for field in spec.fields], MULTI_BREAK, *REASONS]
    calendar = (
        arrivals.select("day")
        .distinct()
        .withColumn("outcome", F.explode(F.lit(outcomes)))
    )
    running_window = Window.partitionBy("outcome").orderBy("day")
    net_change = F.col("opened") - F.col("cleared")
    return (
        calendar.join(totals, ["day", "outcome"], "left")
        .fillna(0, ["opened", "cleared"])
        .select(
            F.col("day").alias("arrival_day"),
            "outcome",
            (F.sum(net_change).over(running_window) - net_change).alias("opening"),
            "opened",
            "cleared",
            F.sum(net_change).over(running_window).alias("closing"),
            F.coalesce(F.sum("usd").over(running_window), F.lit(0))
            .cast(TOTAL_TYPE)
            .alias("closing_usd"),
        )
    )


def _aggregate_daily_arrivals(feeds: DataFrame, spec: ReconSpec) -> DataFrame:
    """Aggregate arrivals by ``side``, ``record`` and ``day``.

    ``rows`` is the daily count, ``copies`` the cumulative count, and ``until`` the record's next arrival day.
    Rows are pre-aggregated, so the window sees one row per day however often an id is sent.
    """
    parsed = parse_values(
        select_raw_values(feeds, spec.columns, ["side", "received_at"]),
        [spec.key, spec["amount"]],
    )
    key_columns = [
        F.col(dedup_key_column(spec)).alias("record"),
        spec.key.name,
        validation_issue(spec.key).alias("key_issue"),
    ]
    daily = parsed.groupBy(
        "side", *key_columns, utc_day("received_at").alias("day")
    ).agg(
        F.count("*").alias("rows"),
        F.sum(F.abs(null_if_invalid(spec["amount"]))).alias("usd"),
        *[
            F.first(f"raw_{field.name}").alias(f"raw_{field.name}")
            for field in spec.fields
        ],
    )
    record_window = Window.partitionBy("side", "record").orderBy("day")
    return daily.withColumns(
        {
            "copies": F.sum("rows").over(record_window),
            "until": F.lead("day").over(record_window),
        }
    )


def _build_pair_intervals(unique_records: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return classified pairs, valid from the ``day`` both records are present ``until`` either is duplicated."""
    key = spec.key.name
    joined = tiled_join(
        *[
            suffixed(df, side, [key])
            for df, side in zip(split_sides(unique_records), SIDES)
        ],
        [key],
    )
    intervals = joined.selectExpr(
        "*", "greatest(day_a, day_b) AS day", "least(until_a, until_b) AS until"
    )
    classified = classify_pairs(
        parse_values(
            intervals.filter("until IS NULL OR day < until"), spec.fields, SIDE_SUFFIXES
        ),
        spec,
    )
    return classified.select(
        "day", "until", "outcome", "record_a", "record_b", "usd_a", "usd_b"
    )


def _compute_orphan_deltas(unique_records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Emit +1 when a record becomes an orphan and -1 when it stops being one.

    A record is an orphan while it is unique and unpaired, i.e. while its open uniqueness intervals
    outnumber its open pair intervals by one.
    """
    pair_deltas = [
        pairs.selectExpr(
            f"'{side}' AS side", f"record_{side} AS record", _INTERVAL_DELTAS_SQL
        )
        for side in SIDES
    ]
    record_deltas = unique_records.selectExpr(
        "side", "record", "usd", _INTERVAL_DELTAS_SQL
    )
    deltas = [
        record_deltas,
        union_all(pair_deltas).withColumn("change", -F.col("change")),
    ]
    daily = union_all(deltas).filter("day IS NOT NULL").groupBy("side", "record", "day")
    record_window = Window.partitionBy("side", "record").orderBy("day")
    balance = F.sum("change").over(record_window)
    orphan_deltas = daily.agg(
        F.sum("change").alias("change"), F.max("usd").alias("usd")
    ).select(
        "day",
        F.expr(f"IF(side = 'a', '{MISSING_IN_B}', '{MISSING_IN_A}') AS outcome"),
        (
            (balance == 1).cast("int") - (balance - F.col("change") == 1).cast("int")
        ).alias("change"),
        F.max("usd").over(record_window).alias("usd"),
    )
    return orphan_deltas.filter("change <> 0")
