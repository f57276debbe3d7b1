"""Reprocess a stored ``quarantine`` table: resolve earlier orphans and repair non-standard formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.labels import (
    DUPLICATE_ID,
    MISSING,
    MISSING_IN_A,
    RECONCILED,
    SIDES,
    UNPARSEABLE,
)
from tieout.operators.frames import with_computed
from tieout.operators.reconciliation import SIDE_SUFFIXES, classify_pairs, side_columns
from tieout.operators.skew import salted_join, semi_join
from tieout.operators.validation import TRADE, parse_values, with_trade
from tieout.spec import INTEGER, MONEY, TIMESTAMP, FieldSpec, ReconSpec

STILL_OPEN = "STILL_OPEN"

# (pattern, replacement) pairs that normalize unambiguous non-standard formats.
REPAIRS = {
    TIMESTAMP: (
        (r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$2-$1 $4:00"),
        (r"^(\d{4}-\d\d-\d\d)T", "$1 "),
    ),
    MONEY: ((r"^-\$", r"\$-"),),
    INTEGER: ((r"^(\d+)\.0\z", "$1"),),
}


def settle_orphans(
    quarantine: DataFrame, feeds: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Match quarantined orphans against late-arriving rows from the missing side.

    ``feeds`` is the output of ``union_sides``. Adds ``arrivals``, ``first_received``, the new
    ``outcome`` and, for an invalid value, its ``outcome_column``.
    """
    orphans = with_trade(quarantine.filter(F.col("reason").isin(*MISSING)), spec)
    orphans = orphans.withColumn(
        "side", F.expr(f"IF(reason = '{MISSING_IN_A}', 'a', 'b')")
    )
    join_keys = ["side", TRADE]
    late_rows = semi_join(with_trade(feeds, spec), orphans.select(join_keys))
    arrivals = late_rows.groupBy(join_keys).agg(
        F.count("*").alias("arrivals"),
        F.min("received_at").alias("first_received"),
        F.max(F.struct(*[field.name for field in spec.fields])).alias("arrived"),
    )
    raw_value_exprs = [
        f"nullif(IF(side = '{side}', arrived.{field.name}, {field.name}_{side}), '') AS raw_{field.name}_{side}"
        for field in spec.fields
        for side in SIDES
    ]
    pairs = salted_join(orphans, arrivals, join_keys, "left").selectExpr(
        f"struct({', '.join(quarantine.columns)}) AS stored",
        "coalesce(arrivals, 0) AS arrivals",
        "first_received",
        *raw_value_exprs,
    )
    return classify_pairs(
        parse_values(pairs, spec.fields, SIDE_SUFFIXES), spec
    ).selectExpr(
        "stored.*",
        "arrivals",
        "first_received",
        f"CASE arrivals WHEN 0 THEN '{STILL_OPEN}' WHEN 1 THEN outcome ELSE '{DUPLICATE_ID}' END AS outcome",
        "IF(arrivals = 1, reason_column, NULL) AS outcome_column",
    )


def is_repairable(spec: ReconSpec) -> Column:
    """Return a predicate matching pairs quarantined for an unparseable non-key field."""
    key_columns = [f"{spec.key.name}_{side}" for side in SIDES]
    return (F.col("reason") == UNPARSEABLE) & ~F.coalesce(
        F.col("reason_column").isin(key_columns), F.lit(False)
    )


def repair_pairs(quarantine: DataFrame, spec: ReconSpec) -> DataFrame:
    """Reclassify the repairable pairs after normalizing the formats in ``REPAIRS``.

    Returns outcome rows with the original row as ``stored``, the number of ``repairs`` that made a
    value parseable, and whether the pair is ``released`` from quarantine.
    """
    fields = {
        field.name + suffix: field for field in spec.fields for suffix in SIDE_SUFFIXES
    }
    repairable = with_trade(quarantine.filter(is_repairable(spec)), spec).select(
        F.struct(*quarantine.columns).alias("stored"),
        F.col(TRADE).alias(f"{spec.key.name}_a"),
    )
    normalized = with_computed(
        repairable,
        {
            f"raw_{name}": _apply_repairs(fields[name], f"stored.{name}")
            for name in fields
        },
    )
    repair_flags = [
        f"int({name} IS NOT NULL AND raw_{name} <> stored.{name})"
        for name in side_columns(spec)
    ]
    classified = classify_pairs(
        parse_values(normalized, spec.fields, SIDE_SUFFIXES), spec
    )
    return classified.selectExpr(
        "*",
        f"{' + '.join(repair_flags)} AS repairs",
        f"target = '{RECONCILED}' AS released",
    )


def _apply_repairs(field: FieldSpec, column: str) -> Column:
    text = F.expr(f"nullif({column}, '')")
    for pattern, replacement in REPAIRS[field.kind]:
        text = F.regexp_replace(text, pattern, replacement)
    return text
