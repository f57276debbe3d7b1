"""Test sketch-based and sample-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.helpers import assert_same_rows, to_multiset, run_sql
from tieout.operators import estimates as operators
from tieout.operators.frames import literal_table
from tieout.queries import estimates, reconciliation_sql
from tieout.queries.tables import SPEC, read_feeds, read_table
from tieout.queries.tables_sql import FEEDS, OUTCOMES

ALL_TABLES = pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])


@ALL_TABLES
def test_gap_quantiles_are_within_rank_tolerance(spark, data_dirs, tables):
    gaps = defaultdict(list)
    for row in read_table(spark, data_dirs[tables], "prior_reconciled").collect():
        epoch_seconds = [
            dt and math.floor(dt.timestamp()) for dt in (row.date_a, row.date_b)
        ]
        for field, (a, b) in {
            "amount": (row.amount_a, row.amount_b),
            "date": epoch_seconds,
        }.items():
            if a is not None and b is not None and a != b:
                for period in ["ALL", f"{row.date_a:%Y-%m}"] if row.date_a else ["ALL"]:
                    gaps[period, field].append(float(abs(a - b)))
    rows = estimates.approx_gap_quantiles(spark, data_dirs[tables]).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, percentile) for group in gaps for percentile in (50, 90, 99)
    )
    for period, field, percentile, count, estimate in rows:
        sorted_gaps = sorted(gaps[period, field])
        tolerance = 0.002 * count + 1
        assert count == len(sorted_gaps) and estimate in sorted_gaps
        assert (
            bisect_left(sorted_gaps, estimate) + 1 - tolerance
            <= percentile * count / 100
            <= bisect_right(sorted_gaps, estimate) + tolerance
        )


def assert_close_overlap(row, distinct_a, distinct_b, union_size):
    for estimate, exact in (
        (row.ids_a, distinct_a),
        (row.ids_b, distinct_b),
        (row.ids_either, union_size),
    ):
        assert abs(estimate - exact) <= 0.01 * exact + 1
    assert (
        abs(row.ids_both - (distinct_a + distinct_b - union_size))
        <= 0.02 * union_size + 2
    )


@ALL_TABLES
def test_feed_overlap_is_within_tolerance_for_every_period(spark, data_dirs, tables):
    reference_sql = f"""WITH {FEEDS}
        SELECT period, count(*) FILTER (side = 'a'), count(*) FILTER (side = 'b'),
               count(DISTINCT id) FILTER (side = 'a'), count(DISTINCT id) FILTER (side = 'b'), count(DISTINCT id)
        FROM (SELECT *, unnest(['ALL', strftime(received_at, '%Y-%m')]) AS period FROM records WHERE id >= 1)
        GROUP BY 1"""
    exact = {
        period: counts
        for period, *counts in run_sql(data_dirs[tables], reference_sql)[1]
    }
    rows = estimates.approx_feed_overlap(spark, data_dirs[tables]).collect()
    assert {row.period: [row.rows_a, row.rows_b] for row in rows} == {
        period: exact[period][:2] for period in exact
    }
    for row in rows:
        assert_close_overlap(row, *exact[row.period][2:])


def test_id_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    feeds = spark.range(1, 1_200_001).selectExpr(
        "IF(id <= 600000, 'a', 'b') AS side",
        "timestamp_seconds(id * 5) AS received_at",
        "string(id % 900000 + 1) AS id",
    )
    sketches = operators.id_sketches(feeds, SPEC)
    assert max(len(row.sketch) for row in sketches.collect()) < 300_000
    overlap = {row.period: row for row in operators.feed_overlap(sketches).collect()}
    assert_close_overlap(overlap["ALL"], 600_000, 600_000, 900_000)
    assert (overlap["1970-01"].ids_b, overlap["1970-01"].ids_both) == (0, 0)


def assert_hotspots(reconciled_df):
    breaks_df = (
        reconciled_df.filter("status <> 'MATCHED'")
        .select("client_id_a", "merchant_id_a")
        .dropna()
    )
    exact_counts = to_multiset(breaks_df)
    rows = operators.break_hotspots(reconciled_df).collect()
    total_breaks = exact_counts.total()
    assert {row[:2] for row in rows} >= {
        pair for pair, count in exact_counts.items() if count >= 0.001 * total_breaks
    }
    for row in rows:
        assert (
            row.all_breaks == total_breaks
            and exact_counts[row[:2]] >= 0.0005 * row.all_breaks
        )
        assert (
            abs(row.estimated_breaks - exact_counts[row[:2]]) <= 0.0005 * row.all_breaks
        )


@ALL_TABLES
def test_hotspot_estimates_are_within_tolerance(spark, data_dirs, tables):
    assert_hotspots(read_table(spark, data_dirs[tables], "prior_reconciled"))


def test_hotspots_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    merchant_expr = (
        "IF(id % 10 = 0, id % 1000, IF(id % 10 = 1, id % 2500, id)) AS merchant_id_a"
    )
    assert_hotspots(
        spark.range(200_000, numPartitions=3).selectExpr(
            "1L AS client_id_a", merchant_expr, "'CARD_BREAK' AS status"
        )
    )


@ALL_TABLES
def test_sampled_counts_are_within_tolerance_and_independent_of_row_order(
    spark, data_dirs, tables
):
    reference_sql = f"""WITH {OUTCOMES} SELECT outcome, sum(n)::BIGINT, sum(n * n)::BIGINT FROM (
        SELECT outcome, count(*) AS n FROM (SELECT outcome, coalesce(a, b) AS r FROM outcomes)
        GROUP BY outcome, if(r.id >= 1, r.id::VARCHAR, r::VARCHAR)) GROUP BY outcome"""
    exact = {
        outcome: stats
        for outcome, *stats in run_sql(data_dirs[tables], reference_sql)[1]
    }
    rows = estimates.sampled_outcome_counts(spark, data_dirs[tables]).collect()
    assert len(rows) == 13
    for outcome, sampled_count, estimated_count in rows:
        exact_count, sum_of_squares = exact.get(outcome, (0, 0))
        assert estimated_count == 10 * sampled_count and sampled_count <= exact_count
        assert abs(estimated_count - exact_count) <= 30 + 15 * math.sqrt(sum_of_squares)
    repartitioned_feeds = [
        feed.repartition(5, "amount") for feed in read_feeds(spark, data_dirs[tables])
    ]
    assert_same_rows(operators.sampled_outcome_counts(*repartitioned_feeds, SPEC), rows)


@ALL_TABLES
def test_audit_sample_draws_ledger_rows_without_replacement(spark, data_dirs, tables):
    _, ledger = run_sql(data_dirs[tables], reconciliation_sql.RECONCILE_FEEDS)
    rows = estimates.audit_sample(spark, data_dirs[tables]).collect()
    stratum_sizes = Counter(row[3] for row in ledger)
    expected = [
        (outcome, n + 1, size, size / min(size, 25))
        for outcome, size in stratum_sizes.items()
        for n in range(min(size, 25))
    ]
    assert_same_rows(
        [(row.outcome, row.draw_no, row.population, row.weight) for row in rows],
        expected,
    )
    sampled_rows = to_multiset(
        (row.id_a, row.id_b, row.outcome, row.reason_column) for row in rows
    )
    assert not sampled_rows - to_multiset(row[:2] + row[3:] for row in ledger)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    rows = [
        (f"outcome {group}", "copy" if i < 60 else str(i))
        for group in range(200)
        for i in range(180)
    ]
    ledger = literal_table(spark, rows, "outcome string, id_a string")
    sample = operators.audit_sample(ledger).collect()
    duplicate_counts = Counter(row.outcome for row in sample if row.id_a == "copy")
    assert duplicate_counts.total() / len(sample) == pytest.approx(1 / 3, abs=0.025)
    assert len(duplicate_counts) == 200 and max(duplicate_counts.values()) < 18
    assert_same_rows(operators.audit_sample(ledger.repartition(7)), sample)
