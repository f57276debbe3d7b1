"""Test reconciliation rules against manually derived cases. Malformed values are synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows, to_multiset, get_executed_plan, feed, trade
from tieout import (
    SpecError,
    outcome_ledger,
    quarantined_rows,
    reconcile,
    reconciled_rows,
    stamp_run,
)
from tieout.labels import QUARANTINE, RECONCILED
from tieout.operators.dashboard import counterparty_risk, pair_exposure
from tieout.queries.tables import RUN, SPEC, read_feeds
from tieout.sources.results import result_columns
from tieout.spec import TRADES

UPPER_BOUNDS = {
    "date": "2025-01-01 00:00:00",
    "client_id": "1998",
    "card_id": "6144",
    "amount": "$50000.00",
    "merchant_id": "100342",
}
LOWER_BOUNDS = {
    "date": "2010-01-01 00:00:00",
    "client_id": "0",
    "card_id": "0",
    "amount": "$-50000.00",
    "merchant_id": "0",
}

# Each case: (overrides to the default trade for A, overrides for B, expected outcome, expected reason column).
PAIR_CASES = [
    ({}, {}, "MATCHED", None),
    ({}, {"date": "2015-06-15 12:01:00"}, "MATCHED", None),
    ({}, {"date": "2015-06-15 12:01:01"}, "DATE_BREAK", None),
    ({}, {"date": "2015-06-15 11:58:59"}, "DATE_BREAK", None),
    ({}, {"amount": "$100.01"}, "MATCHED", None),
    ({}, {"amount": "$100.02"}, "AMOUNT_BREAK", None),
    ({}, {"client_id": "11"}, "CLIENT_BREAK", None),
    ({}, {"card_id": "21"}, "CARD_BREAK", None),
    ({}, {"merchant_id": "31"}, "MERCHANT_BREAK", None),
    ({}, {"amount": "$105.00", "card_id": "21"}, "MULTI_BREAK", None),
    ({"amount": "$-77.00"}, {"amount": "-77"}, "MATCHED", None),
    (UPPER_BOUNDS, UPPER_BOUNDS, "MATCHED", None),
    (LOWER_BOUNDS, LOWER_BOUNDS, "MATCHED", None),
    ({}, {"amount": None}, "NULL_VALUE", "amount_b"),
    ({}, {"amount": ""}, "NULL_VALUE", "amount_b"),
    ({}, {"date": "15/06/2015 12:00"}, "UNPARSEABLE", "date_b"),
    ({}, {"amount": "-$5.00"}, "UNPARSEABLE", "amount_b"),
    ({}, {"amount": "$50000.01"}, "OUT_OF_DOMAIN", "amount_b"),
    ({}, {"client_id": "1999"}, "OUT_OF_DOMAIN", "client_id_b"),
    ({}, {"date": "2025-01-01 00:00:01"}, "OUT_OF_DOMAIN", "date_b"),
    ({}, {"date": "2009-12-31 23:59:59", "amount": None}, "OUT_OF_DOMAIN", "date_b"),
    ({"merchant_id": "100343"}, {"date": None}, "OUT_OF_DOMAIN", "merchant_id_a"),
]


def ledger(spark, rows_a, rows_b, spec=SPEC):
    return to_multiset(
        outcome_ledger(
            reconcile(feed(spark, *rows_a), feed(spark, *rows_b), spec), spec
        ).drop("target")
    )


@pytest.fixture(scope="module")
def paired(spark):
    feed_dfs = [
        feed(
            spark,
            *[
                trade(trade_id, **case[side])
                for trade_id, case in enumerate(PAIR_CASES, 1)
            ]
        )
        for side in (0, 1)
    ]
    return stamp_run(reconcile(*feed_dfs, SPEC), RUN)


def test_assigns_expected_outcome_to_each_pair(paired):
    actual = {row.id_a: (row.outcome, row.reason_column) for row in paired.collect()}
    assert actual == {trade_id: case[2:] for trade_id, case in enumerate(PAIR_CASES, 1)}


def test_exposure_includes_matches_and_is_attributed_to_side_a(paired):
    risk_by_client = {
        row.client_id: row
        for row in counterparty_risk(
            pair_exposure(reconciled_rows(paired, SPEC))
        ).collect()
    }
    assert sorted(risk_by_client) == [0, 10, 1998]
    assert tuple(risk_by_client[10]) == (
        10,
        11,
        4,
        7,
        63.64,
        Decimal("5.03"),
        1,
        2,
        1,
        1,
        1,
        1,
    )


def test_result_tables_match_declared_schemas(paired):
    assert dict(reconciled_rows(paired, SPEC).dtypes) == result_columns(
        RECONCILED, SPEC
    )
    assert dict(quarantined_rows(paired, SPEC).dtypes) == result_columns(
        QUARANTINE, SPEC
    )
    assert set(to_multiset(paired.select("run_id", "loaded_at"))) == {
        ("20250101T000000Z", datetime(2025, 1, 1))
    }


def test_missing_counterpart_takes_precedence_over_field_errors(spark):
    assert ledger(spark, [trade(1, amount=None)], [trade(2, date="soon")]) == Counter(
        [("1", None, "MISSING_IN_B", None), (None, "2", "MISSING_IN_A", None)]
    )


def test_invalid_and_duplicate_ids_are_not_paired(spark):
    assert ledger(
        spark,
        [trade(1), trade(None), trade(None), trade(0)],
        [trade(1), trade(1), trade("abc"), trade(0)],
    ) == {
        ("1", None, "MISSING_IN_B", None): 1,
        (None, "1", "DUPLICATE_ID", "id_b"): 2,
        (None, None, "NULL_VALUE", "id_a"): 2,
        (None, "abc", "UNPARSEABLE", "id_b"): 1,
        ("0", None, "OUT_OF_DOMAIN", "id_a"): 1,
        (None, "0", "OUT_OF_DOMAIN", "id_b"): 1,
    }


def test_spec_controls_duplicate_detection_on_raw_or_parsed_ids(spark):
    feed_rows = [trade(30)], [trade(30), trade("030")]
    assert set(ledger(spark, *feed_rows)) == {
        ("30", "30", "MATCHED", None),
        ("30", "030", "MATCHED", None),
    }
    assert set(ledger(spark, *feed_rows, SPEC.by_value())) == {
        ("30", None, "MISSING_IN_B", None),
        (None, "30", "DUPLICATE_ID", "id_b"),
        (None, "030", "DUPLICATE_ID", "id_b"),
    }


def test_unpinned_spec_uses_current_time_as_upper_bound(spark):
    rows = [trade(1), trade(2, date="2999-01-01 00:00:00")]
    assert set(ledger(spark, rows, rows, TRADES)) == {
        ("1", "1", "MATCHED", None),
        ("2", "2", "OUT_OF_DOMAIN", "date_a"),
    }


def test_rejects_spec_referencing_missing_column(spark):
    with pytest.raises(SpecError, match="card_id"):
        reconcile(feed(spark), feed(spark).drop("card_id"), SPEC)


def test_swapping_feeds_preserves_statuses(spark, data_dirs):
    feed_a, feed_b = read_feeds(spark, data_dirs["awkward"])
    original_df, swapped_df = (
        reconciled_rows(reconcile(*feed_dfs, SPEC), SPEC, keep=())
        for feed_dfs in ((feed_a, feed_b), (feed_b.repartition(5), feed_a))
    )
    assert_same_rows(
        original_df.select("id", "amount_a", "status"),
        swapped_df.select("id", "amount_b", "status"),
    )


def test_plan_has_one_shuffle_per_feed_and_no_python_udfs(spark, data_dirs):
    plan = get_executed_plan(
        outcome_ledger(reconcile(*read_feeds(spark, data_dirs["typical"]), SPEC), SPEC)
    )
    shuffles = [line for line in plan.splitlines() if "- Exchange" in line]
    assert len(shuffles) == 2
    assert plan.count("SortMergeJoin") == 1
    assert "Python" not in plan and "received_at" not in plan
