"""Fault injection and round-trip tests: reconciliation must detect exactly the injected faults."""

import json
import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows, to_multiset, get_executed_plan, feed, trade
from tieout import TRADE_FAULTS, Fault, FaultPlan, SpecError, inject_faults
from tieout.functions.mutations import ReplaceWithText
from tieout.plans.build_feeds import build_feeds
from tieout.queries import faults
from tieout.queries.tables import SPEC, export_source, read_table
from tieout.sources.feeds import FeedPaths, read_feed

COLUMN_BY_FAULT = {fault.name: fault.column for fault in TRADE_FAULTS.faults}


def diff_seconds(old, new):
    return (datetime.fromisoformat(new) - datetime.fromisoformat(old)).total_seconds()


def diff_dollars(old, new):
    assert new == f"${Decimal(new[1:]):.2f}"
    return Decimal(new[1:]) - Decimal(old[1:])


# Per-fault predicates on the target column's string value before and after injection.
FAULT_CHECKS = {
    "id_shift": lambda old, new: int(new) - int(old) == 100_000_000,
    **{f"null_{field.name}": lambda old, new: new is None for field in SPEC.fields},
    "date_jitter": lambda old, new: 1 <= abs(diff_seconds(old, new)) <= 59,
    "date_shift": lambda old, new: 120 <= diff_seconds(old, new) <= 10_799,
    "date_future": lambda old, new: new == f"{int(old[:4]) + 100}{old[4:]}",
    "date_malformed": lambda old, new: new
    == datetime.fromisoformat(old).strftime("%d/%m/%Y %H:%M"),
    "amount_rounding": lambda old, new: abs(diff_dollars(old, new)) == Decimal("0.01"),
    "amount_change": lambda old, new: 1 <= abs(diff_dollars(old, new)) <= 100,
    "amount_fat_finger": lambda old, new: diff_dollars(old, new) == 1_000_000,
    "amount_malformed": lambda old, new: new == "#VALUE!",
    "client_change": lambda old, new: new != old and 0 <= int(new) <= 1998,
    "client_out_of_range": lambda old, new: int(new) - int(old) == 100_000,
    "card_change": lambda old, new: new != old and 0 <= int(new) <= 6144,
    "card_out_of_range": lambda old, new: int(new) - int(old) == 1_000_000,
    "merchant_change": lambda old, new: new != old and 0 <= int(new) <= 100_342,
    "merchant_out_of_range": lambda old, new: int(new) - int(old) == 1_000_000,
}


def assert_fault_distribution(labels, plan):
    counts = Counter(labels)
    for fault, weight in plan.weights.items():
        expected_count = weight * len(labels)
        assert abs(counts[fault] - expected_count) <= 3 + 5 * math.sqrt(
            expected_count
        ), fault


def make_single_fault_plan(name):
    return TRADE_FAULTS.adjusted(
        weights={fault: float(fault == name) for fault in COLUMN_BY_FAULT}
    )


@pytest.fixture(scope="module")
def source(spark, data_dirs):
    return read_table(spark, data_dirs["typical"], "source_txns")


@pytest.fixture(scope="module")
def labelled(spark, data_dirs):
    return faults.inject_labelled_faults(spark, data_dirs["typical"]).collect()


def test_each_fault_mutates_only_its_target_column(source, labelled):
    source_by_id = {row.id: row for row in source.collect()}
    assert sorted(row.source_id for row in labelled) == sorted(source_by_id)
    for row in labelled:
        for name in SPEC.names:
            old = source_by_id[row.source_id][name]
            new = row[name]
            assert (
                FAULT_CHECKS[row.fault](old, new)
                if COLUMN_BY_FAULT.get(row.fault) == name
                else new == old
            ), row
    assert_fault_distribution([row.fault for row in labelled], TRADE_FAULTS)


def test_injection_depends_on_seed_but_not_row_order(source, labelled):
    assert_same_rows(
        inject_faults(source.repartition(7, "amount"), TRADE_FAULTS, SPEC), labelled
    )
    assert to_multiset(
        inject_faults(source, TRADE_FAULTS.adjusted(seed=43), SPEC)
    ) != to_multiset(labelled)


def test_injection_does_not_shuffle(source):
    assert "Exchange" not in get_executed_plan(
        inject_faults(source, TRADE_FAULTS, SPEC)
    )


# The malformed values are synthetic.
@pytest.mark.parametrize(
    ("fault", "old", "new"),
    [
        ("amount_fat_finger", "n/a", "n/a"),
        ("amount_fat_finger", "", None),
        ("amount_fat_finger", "9999999999.99", "$10000999999.99"),
        ("amount_malformed", None, "#VALUE!"),
        ("null_amount", "n/a", None),
        ("date_future", "2000-02-29 10:00:00", "2100-02-28 10:00:00"),
        ("date_malformed", "yesterday", "yesterday"),
        ("date_malformed", None, None),
        ("date_malformed", "2024-03-10 02:30:59", "10/03/2024 02:30"),
        ("card_out_of_range", "9223372036854775807", "9223372036855775807"),
        ("card_out_of_range", " +07", "1000007"),
    ],
)
def test_faults_handle_edge_case_values(spark, fault, old, new):
    column = COLUMN_BY_FAULT[fault]
    # Without the shuffle, Spark would evaluate the literal row during planning and skip codegen.
    input_df = feed(spark, trade(1, **{column: old})).repartition(1)
    assert (
        inject_faults(input_df, make_single_fault_plan(fault), SPEC).first()[column]
        == new
    )


def test_text_replacement_rejects_non_string_column(spark, data_dirs):
    plan = FaultPlan((Fault("garbled", 0.5, "o_totalprice", ReplaceWithText("?")),))
    with pytest.raises(SpecError, match="only text"):
        inject_faults(
            read_table(spark, data_dirs["awkward"], "orders"), plan, faults.ORDERS
        )


def test_built_feeds_and_manifest_match_injected_faults(spark, data_dirs, tmp_path):
    paths = FeedPaths.under(str(tmp_path))
    source_path = export_source(spark, data_dirs["awkward"])
    build_feeds(spark, source_path, paths, TRADE_FAULTS.adjusted(seed=1))
    injected_df = build_feeds(spark, source_path, paths)
    assert_same_rows(
        read_feed(spark, paths.feed_a), read_feed(spark, source_path, SPEC.names)
    )
    assert_same_rows(read_feed(spark, paths.feed_b), injected_df.select(SPEC.names))
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert list(manifest) == ["seed", "weights", "rows", "errors", "expected"]
    assert +Counter(manifest["errors"]) == Counter(
        row.fault for row in injected_df.collect()
    )
    assert (
        sum(manifest["expected"].values())
        == manifest["rows"] + manifest["errors"]["id_shift"]
    )
    assert TRADE_FAULTS.adjusted(manifest["seed"], manifest["weights"]) == TRADE_FAULTS


@pytest.mark.parametrize("tables", ["typical", "empty"])
def test_manifest_report_lists_every_fault(spark, data_dirs, labelled, tables):
    counts = Counter(row.fault for row in labelled if tables == "typical")
    report = faults.fault_manifest(spark, data_dirs[tables]).collect()
    assert len(report) == 22
    for row in report:
        assert (row.fault_rows, row.source_rows, row.weight) == (
            counts[row.fault],
            counts.total(),
            TRADE_FAULTS.weights[row.fault],
        )
        assert row.expected_rows == sum(
            other.fault_rows for other in report if other.outcome == row.outcome
        )


def test_every_fault_produces_expected_outcome(spark, data_dirs, labelled):
    counts = Counter(row.fault for row in labelled)
    issues = ("NULL_VALUE", "UNPARSEABLE", "OUT_OF_DOMAIN")
    expected = [
        (
            fault,
            outcome,
            f"{COLUMN_BY_FAULT[fault]}_b" if outcome in issues else None,
            counts[fault],
            True,
        )
        for fault, outcomes in TRADE_FAULTS.outcomes.items()
        for outcome in outcomes
    ]
    assert_same_rows(
        faults.fault_detection_matrix(spark, data_dirs["typical"]), expected
    )


def test_remix_preserves_pool_totals_and_is_deterministic_per_seed():
    plan, same_seed_plan, other_seed_plan = (
        TRADE_FAULTS.adjusted(seed).remixed() for seed in (1, 1, 2)
    )
    assert plan == same_seed_plan and plan.weights != other_seed_plan.weights
    totals = Counter()
    for fault in plan.faults:
        totals[fault.pool] += fault.weight
    assert totals == pytest.approx({"keys": 0.005, "nulls": 0.02, "values": 0.725})


def test_every_fault_produces_expected_outcome_with_random_weights(
    spark, data_dirs, source
):
    rows = faults.remixed_fault_detection(
        spark, data_dirs["typical"], seed=11
    ).collect()
    assert all(row.as_expected for row in rows)
    labels = [
        row.fault
        for row in rows
        if row.outcome != "MISSING_IN_A"
        for _ in range(row.row_count)
    ]
    assert len(labels) == source.count()
    assert_fault_distribution(labels, TRADE_FAULTS.adjusted(11).remixed())


@pytest.mark.parametrize(
    "query", [faults.inject_labelled_faults, faults.inject_reconcile_publish]
)
def test_empty_source_produces_empty_feeds(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).collect() == []


@pytest.mark.parametrize(
    ("tables", "published"), [("typical", True), ("awkward", False)]
)
def test_full_run_publishes_only_when_source_is_clean(
    spark, data_dirs, tables, published
):
    rows = faults.inject_reconcile_publish(spark, data_dirs[tables]).collect()
    detected_df = (
        faults.fault_detection_matrix(spark, data_dirs[tables])
        .groupBy("outcome")
        .sum("row_count")
    )
    assert {row.outcome: row.found for row in rows if row.found} == dict(
        detected_df.collect()
    )
    assert {row.published for row in rows} == {published}
    assert any(row.mismatch for row in rows) != published


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_fault_round_trip_on_typed_table(spark, data_dirs, tables):
    orders = (
        read_table(spark, data_dirs[tables], "orders")
        .select(faults.ORDERS.names)
        .collect()
    )
    keys_with_nulls = {row.o_orderkey for row in orders if None in tuple(row)}
    rows = faults.orders_fault_round_trip(spark, data_dirs[tables]).collect()
    assert sorted(row.o_orderkey for row in rows) == sorted(
        row.o_orderkey for row in orders
    )
    for key, fault, outcome in rows:
        masked_by_null = key in keys_with_nulls and fault != "dropped"
        assert (outcome,) == (
            ("NULL_VALUE",) if masked_by_null else faults.ORDER_FAULTS.outcomes[fault]
        )
    assert_fault_distribution([row.fault for row in rows], faults.ORDER_FAULTS)
