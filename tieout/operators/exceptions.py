"""Exception reports for one reconciliation: orphans, field-level breaks, ageing and tolerances.

``pairs`` is the output of ``compare_pairs``, and ``outcomes`` is the output of ``reconcile``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.comparison import differs, field_diff
from tieout.functions.measures import is_break, total_usd
from tieout.functions.utc import utc_day
from tieout.functions.values import null_if_invalid
from tieout.labels import DUPLICATE_ID, MISSING_IN_A, MISSING_IN_B, SIDES
from tieout.operators.frames import (
    literal_table,
    explode_structs,
    make_struct,
    union_all,
)
from tieout.operators.reconciliation import join_feeds, select_unmatched_rows
from tieout.operators.validation import parse_values
from tieout.sources.scratch import materialize
from tieout.spec import INTEGER, FieldSpec, ReconSpec

DATE_TOLERANCES = (0, 60, 300, 3_600, 86_400)
AMOUNT_TOLERANCES = tuple(map(Decimal, ("0.00", "0.01", "1.00", "10.00")))

# Maps each band's label to its maximum age in days, inclusive.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_BAND = "91+"


def classify_orphans(
    feed_a: DataFrame, feed_b: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Classify each orphan by whether its counterpart is ``ABSENT`` or was quarantined as ``DUPLICATED``."""
    key = spec.key.name
    has_valid_id = f"key_issue IS NULL OR key_issue = '{DUPLICATE_ID}'"
    unmatched_df = materialize(
        select_unmatched_rows(
            join_feeds(feed_a, feed_b, spec), spec, ["key_issue"]
        ).filter(has_valid_id),
        "unpaired",
    )
    duplicate_counts = (
        unmatched_df.filter("key_issue IS NOT NULL")
        .groupBy(F.expr("IF(side = 'a', 'b', 'a') AS side"), key)
        .count()
    )
    return (
        parse_values(unmatched_df.filter("key_issue IS NULL"), spec.fields)
        .join(duplicate_counts, ["side", key], "left")
        .selectExpr(
            f"IF(side = 'a', '{MISSING_IN_B}', '{MISSING_IN_A}') AS reason",
            f"raw_{key}",
            key,
            "date",
            "amount",
            "coalesce(count, 0) AS other_rows",
            "IF(count IS NULL, 'ABSENT', 'DUPLICATED') AS cause",
        )
    )


def field_breaks(pairs: DataFrame, spec: ReconSpec) -> DataFrame:
    """Return one row per pair and mismatched field, with both raw values and, for dates and money, B minus A."""
    key = spec.key.name

    def build_diff_struct(field: FieldSpec) -> Column:
        raw_values = {
            f"value_{side}": F.expr(f"string(raw_{field.name}_{side})")
            for side in SIDES
        }
        diff = F.lit(None) if field.kind == INTEGER else field_diff(field)
        return make_struct(
            field=field.name,
            differs=differs(field),
            gap=diff.cast("decimal(13,2)"),
            **raw_values,
        )

    diffs = pairs.filter(is_break("outcome")).select(
        "*", explode_structs(map(build_diff_struct, spec.fields))
    )
    id_exprs = [f"raw_{key}_{side} AS {key}_{side}" for side in SIDES]
    return diffs.filter("differs").selectExpr(
        *id_exprs, "field", "outcome AS status", "value_a", "value_b", "gap"
    )


def exception_ageing(
    outcomes: DataFrame, spec: ReconSpec, as_of_date: date
) -> DataFrame:
    """Aggregate row counts and gross amounts by outcome and age band, excluding matches.

    Age is the number of days since the first side arrived. ``outcomes`` must retain ``received_at``.
    """
    age = F.datediff(
        F.lit(as_of_date), utc_day(F.least("received_at_a", "received_at_b"))
    )
    band = F.coalesce(
        *[F.when(F.col("age") <= days, label) for label, days in AGE_BANDS.items()],
        F.lit(OLDEST_BAND),
    )
    amount = F.coalesce(
        null_if_invalid(spec["amount"], "_a"), null_if_invalid(spec["amount"], "_b")
    )
    exceptions = outcomes.filter(is_break("outcome")).withColumn(
        "age", age.cast("bigint")
    )
    return exceptions.groupBy("outcome", band.alias("age_band")).agg(
        F.count("*").alias("row_count"),
        F.max("age").alias("oldest_days"),
        total_usd(F.abs(amount)).alias("gross_usd"),
    )


def tolerance_sweep(
    pairs: DataFrame,
    spec: ReconSpec,
    date_tolerances: Sequence[int] = DATE_TOLERANCES,
    amount_tolerances: Sequence[Decimal] = AMOUNT_TOLERANCES,
) -> DataFrame:
    """Count matches and breaks for each combination of date and amount tolerance.

    Pairs are pre-aggregated into buckets by the smallest tolerances they satisfy. Only those few
    buckets are then evaluated against every combination.
    """

    def find_min_tolerance(
        field: FieldSpec, tolerances: Sequence[int | Decimal]
    ) -> Column:
        abs_diff = F.abs(field_diff(field))
        return F.coalesce(
            *[
                F.when(abs_diff <= tolerance, tolerance)
                for tolerance in sorted(tolerances)
            ]
        )

    other_fields = [
        field for field in spec.fields if field.name not in ("date", "amount")
    ]
    buckets = pairs.groupBy(
        find_min_tolerance(spec["date"], date_tolerances).alias("date_needs"),
        find_min_tolerance(spec["amount"], amount_tolerances).alias("amount_needs"),
        sum((differs(field).cast("int") for field in other_fields), F.lit(0)).alias(
            "ids_off"
        ),
    ).agg(
        F.count("*").alias("pairs"),
        F.sum(F.abs(field_diff(spec["amount"]))).alias("gap_usd"),
    )
    empty_bucket = literal_table(
        pairs.sparkSession, [(0, 0)], "ids_off int, pairs bigint"
    )
    combinations = [
        F.expr(
            f"struct(bigint({seconds}) AS date_tolerance, CAST({dollars} AS decimal(12,2)) AS amount_tolerance)"
        )
        for seconds, dollars in product(date_tolerances, amount_tolerances)
    ]
    evaluated_df = (
        union_all([buckets, empty_bucket])
        .select("*", explode_structs(combinations))
        .selectExpr(
            "*",
            "IF(date_needs <= date_tolerance, 0, 1) AS date_off",
            "IF(amount_needs <= amount_tolerance, 0, 1) AS amount_off",
        )
        .withColumn("off", F.expr("date_off + amount_off + ids_off"))
    )
    count_conditions = {
        "matched": "off = 0",
        "date_breaks": "off = 1 AND date_off = 1",
        "amount_breaks": "off = 1 AND amount_off = 1",
        "id_breaks": "off = 1 AND ids_off = 1",
        "multi_breaks": "off > 1",
    }
    return evaluated_df.groupBy("date_tolerance", "amount_tolerance").agg(
        *[
            F.expr(f"sum(IF({condition}, pairs, 0)) AS {name}")
            for name, condition in count_conditions.items()
        ],
        total_usd(F.expr("IF(off = 0, gap_usd, NULL)")).alias("waived_usd"),
    )
