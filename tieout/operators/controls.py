"""Controls on a run's results: outcome counts, control totals and data tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.comparison import pair_status
from tieout.functions.measures import is_break, total_usd
from tieout.functions.utc import utc_month
from tieout.functions.values import null_if_invalid, in_domain
from tieout.labels import MISSING, QUARANTINE, REASONS, RECONCILED, SIDES
from tieout.operators.frames import explode_structs, make_struct, union_all
from tieout.operators.reconciliation import SIDE_SUFFIXES, side_columns
from tieout.operators.skew import salted_join
from tieout.operators.validation import parse_feed, filter_valid_rows
from tieout.spec import ReconSpec

DATA_TESTS = {
    RECONCILED: (
        "null_value",
        "out_of_range",
        "repeated_id",
        "unknown_status",
        "wrong_status",
        "also_quarantined",
    ),
    QUARANTINE: ("unknown_reason", "wrong_reason_column"),
}


def union_stored_outcomes(reconciled: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Union the reconciled statuses and quarantine reasons into a single ``outcome`` column."""
    return union_all(
        [
            reconciled.selectExpr("status AS outcome"),
            quarantine.selectExpr("reason AS outcome"),
        ]
    )


def outcome_counts(reconciled: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each ``outcome`` across the two result tables."""
    return (
        union_stored_outcomes(reconciled, quarantine)
        .groupBy("outcome")
        .agg(F.count("*").alias("row_count"))
    )


def balance_bridge(outcomes: DataFrame, spec: ReconSpec) -> DataFrame:
    """Break down the difference between A's and B's totals by outcome, using only valid amounts."""
    a, b = (
        F.coalesce(null_if_invalid(spec["amount"], suffix), F.lit(0))
        for suffix in SIDE_SUFFIXES
    )
    totals = {
        "total_a_usd": a,
        "total_b_usd": b,
        "gap_usd": b - a,
        "gross_gap_usd": F.abs(b - a),
    }
    return outcomes.groupBy("outcome").agg(
        F.count("*").alias("row_count"),
        *[total_usd(amount).alias(name) for name, amount in totals.items()],
    )


def cutoff_differences(reconciled: DataFrame) -> DataFrame:
    """Aggregate pairs that the sides book in different months, causing month-end balance differences.

    ``matched_trades`` counts the pairs that are within tolerance and so appear in no break report.
    """
    with_months = reconciled.withColumns(
        {f"month_{side}": utc_month(f"date_{side}") for side in SIDES}
    )
    cross_month_pairs = with_months.filter("month_a <> month_b")
    return cross_month_pairs.groupBy("month_a", "month_b").agg(
        F.count("*").alias("trades"),
        F.count_if(~is_break()).alias("matched_trades"),
        *[total_usd(f"amount_{side}").alias(f"total_{side}_usd") for side in SIDES],
    )


def control_totals(feeds: DataFrame, outcomes: DataFrame, spec: ReconSpec) -> DataFrame:
    """Compare row counts and amounts of the input (from ``union_sides``) and the outcomes, per side and month.

    Input totals come directly from the feeds, so rows dropped during reconciliation are detected.
    """

    def build_entry(side: Column | str, stage: Column | str, suffix: str) -> Column:
        month = utc_month(null_if_invalid(spec["date"], suffix))
        amount = null_if_invalid(spec["amount"], suffix)
        return make_struct(side=side, stage=stage, trade_month=month, amount=amount)

    parsed_feeds = parse_feed(feeds, spec.pick("date", "amount"), ["side"])
    outcome_entries = [
        build_entry(side, F.when(F.col(f"in_{side}"), F.col("target")), f"_{side}")
        for side in SIDES
    ]
    entries = union_all(
        [
            parsed_feeds.select(
                explode_structs([build_entry(F.col("side"), "input", "")])
            ),
            outcomes.select(explode_structs(outcome_entries)).filter(
                "stage IS NOT NULL"
            ),
        ]
    )
    signs = {
        "input": "int(stage = 'input')",
        "reconciled": f"int(stage = '{RECONCILED}')",
        "quarantined": f"int(stage = '{QUARANTINE}')",
        "surplus": "IF(stage = 'input', -1, 1)",
    }
    totals = []
    for name, sign in signs.items():
        totals += [
            F.expr(f"sum({sign}) AS {name}_rows"),
            total_usd(F.expr(f"{sign} * amount")).alias(f"{name}_usd"),
        ]
    return entries.groupBy("side", "trade_month").agg(*totals)


def find_reconciled_failures(
    reconciled: DataFrame, quarantine: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Return each row of ``reconciled`` once per data test it fails, with the ``test_name``."""
    key = spec.key.name
    id_occurrences = union_all(
        [
            reconciled.selectExpr(key, "false AS quarantined"),
            filter_valid_rows(quarantine, [spec.key]).selectExpr(
                key, "true AS quarantined"
            ),
        ]
    )
    duplicate_ids = (
        id_occurrences.groupBy(key)
        .agg(
            F.expr("count_if(NOT quarantined) AS copies"),
            F.expr("bool_or(quarantined) AS quarantined"),
        )
        .filter("copies > 1 OR (copies = 1 AND quarantined)")
    )
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in side_columns(spec))
    )
    columns = [
        (spec.key, ""),
        *[(field, suffix) for field in spec.fields for suffix in SIDE_SUFFIXES],
    ]
    out_of_range = [
        F.col(field.name + suffix).isNotNull() & ~in_domain(field, suffix)
        for field, suffix in columns
    ]
    tests = {
        "null_value": ~is_complete,
        "out_of_range": F.greatest(*out_of_range),
        "repeated_id": F.col("copies") > 1,
        "unknown_status": ~F.col("status").isin(*spec.statuses),
        "wrong_status": is_complete & (pair_status(spec.fields) != F.col("status")),
        "also_quarantined": F.col("quarantined"),
    }
    return _explode_failed_tests(
        salted_join(reconciled, duplicate_ids, [key], "left"), tests
    ).drop("copies", "quarantined")


def find_quarantine_failures(quarantine: DataFrame) -> DataFrame:
    """Return each row of ``quarantine`` once per data test it fails, with the ``test_name``."""
    reason = F.col("reason")
    tests = {
        "unknown_reason": ~reason.isin(*REASONS),
        "wrong_reason_column": reason.isin(*MISSING)
        == F.col("reason_column").isNotNull(),
    }
    return _explode_failed_tests(quarantine, tests)


def data_test_report(target: str, table: DataFrame, failures: DataFrame) -> DataFrame:
    """Return one summary row per data test of a result table, including tests with no failures."""
    test_names = DATA_TESTS[target]
    failure_counts = [
        f"count_if(test_name = '{name}') AS {name}" for name in test_names
    ]
    combined = union_all(
        [table.selectExpr("true AS checked"), failures.select("test_name")]
    )
    report = combined.selectExpr("count(checked) AS checked_rows", *failure_counts)
    by_test = report.unpivot("checked_rows", test_names, "test_name", "failing_rows")
    return by_test.selectExpr(
        "test_name", "checked_rows", "failing_rows", "failing_rows = 0 AS passed"
    )


def _explode_failed_tests(df: DataFrame, tests: Mapping[str, Column]) -> DataFrame:
    failed_tests = F.array(
        *[F.when(failure_condition, name) for name, failure_condition in tests.items()]
    )
    return df.select(F.explode(failed_tests).alias("test_name"), "*").filter(
        "test_name IS NOT NULL"
    )
