"""Test reports on small synthetic trade datasets against manually calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import FEED_SCHEMA, assert_same_rows, trade
from tieout.queries import breaks, feeds, findings, matching, revisions, sign_off
from tieout.queries.tables import SCHEMAS

NOON = datetime(2024, 3, 10, 12)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on tables of tuple or dict rows. Omitted dict keys become nulls."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(name, FEED_SCHEMA)))
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def make_pair(
    trade_id, status="MATCHED", amounts=("100", "100"), dates=(NOON, NOON), card=1
):
    values = {
        "amount_a": Decimal(amounts[0]),
        "amount_b": Decimal(amounts[1]),
        "date_a": dates[0],
        "date_b": dates[1],
    }
    return {"id": trade_id, "status": status, "card_id_a": card, **values}


def test_outcome_drift_requires_large_and_statistically_significant_change(report):
    prior_pairs = [make_pair(n) for n in range(90)] + [
        make_pair(n, "AMOUNT_BREAK") for n in range(10)
    ]
    feed_b = [trade(n, amount="$100" if n <= 60 else "$5") for n in range(1, 101)]
    tables = {
        "feed_a": map(trade, range(1, 101)),
        "feed_b": feed_b,
        "prior_reconciled": prior_pairs,
        "prior_quarantine": [],
    }
    # The pooled proportion is 1/4, so the standard error is sqrt(3/16 * 2/100) and a 0.3 change gives z = sqrt(24).
    expected = [
        ("MATCHED", 90, 60, 0.9, 0.6, -(24**0.5)),
        ("AMOUNT_BREAK", 10, 40, 0.1, 0.4, 24**0.5),
    ]
    drift_rows = report(sign_off.outcome_drift, **tables).collect()
    assert_same_rows([row[:-1] for row in drift_rows], expected)
    assert next(row.drifted for row in drift_rows if row.outcome == "AMOUNT_BREAK")
    small_sample_df = report(sign_off.outcome_drift, prior_reconciled=prior_pairs[::10])
    assert not any(row.drifted for row in small_sample_df.collect())


def test_restated_trades_are_grouped_by_prior_and_current_status(report):
    prior_pairs = [
        make_pair(1, "AMOUNT_BREAK", ("100", "130")),
        make_pair(2, "AMOUNT_BREAK", ("100", "95")),
        make_pair(3),
        make_pair(4),
    ]
    feed_b = [
        trade(1),
        trade(2, amount="100.01"),
        trade(3, amount="$90"),
        trade(4, date=None),
        trade(5),
    ]
    restated_df = report(
        sign_off.restated_trades,
        prior_reconciled=prior_pairs,
        feed_a=map(trade, range(1, 6)),
        feed_b=feed_b,
    )
    expected = [
        ("AMOUNT_BREAK", "MATCHED", 2, 35, Decimal("0.01")),
        ("MATCHED", "AMOUNT_BREAK", 1, 0, 10),
    ]
    assert_same_rows(restated_df, expected)


def test_balance_bridge_accounts_for_full_difference_between_totals(report):
    feed_b = [
        trade(1),
        trade(2, amount="$110"),
        trade(3, amount="$96"),
        trade(4, amount="n/a"),
        trade(6, amount="$-7"),
    ]
    expected = [
        ("MATCHED", 1, 100, 100, 0, 0),
        ("AMOUNT_BREAK", 2, 200, 206, 6, 14),
        ("UNPARSEABLE", 1, 100, 0, -100, 100),
        ("MISSING_IN_B", 1, 100, 0, -100, 100),
        ("MISSING_IN_A", 1, 0, -7, -7, 7),
    ]
    assert_same_rows(
        report(sign_off.balance_bridge, feed_a=map(trade, range(1, 6)), feed_b=feed_b),
        expected,
    )


def test_month_end_cutoff_uses_utc_month_boundaries(report):
    feb_end = datetime(2024, 2, 29, 23, 59, 59)
    mar_start = datetime(2024, 3, 1)
    pairs = [
        make_pair(1, dates=(feb_end, mar_start)),
        make_pair(2, "MULTI_BREAK", ("1", "2"), (feb_end, NOON)),
    ]
    pairs += [
        make_pair(3, dates=(mar_start, feb_end)),
        make_pair(4, dates=(mar_start, NOON)),
    ]
    cutoff_df = report(sign_off.month_end_cutoff, prior_reconciled=pairs)
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    assert_same_rows(
        cutoff_df,
        [(february, march, 2, 1, 101, 102), (march, february, 1, 1, 100, 100)],
    )


def test_checksums_isolate_differences_to_small_id_ranges(report):
    overrides_by_id = {
        41: {"amount": "$100.01"},
        5_002: {"card_id": "21", "date": None},
        77: {"amount": " 100.0"},
    }
    feed_a = [
        trade(n, **overrides_by_id.get(n, {})) for n in range(1, 10_001) if n != 9_000
    ]
    feed_a += [trade(123), trade(20_000), trade(None), trade("0")]
    fields = ["date", "client_id", "card_id", "amount", "merchant_id"]
    expected = [
        (40, 43, 4, 4, ["amount"]),
        (120, 123, 4, 5, fields),
        (5_000, 5_003, 4, 4, ["date", "card_id"]),
        (9_000, 9_003, 4, 3, fields),
        (20_000, 20_000, 0, 1, fields),
        (None, None, 1, 2, ["id"]),
    ]
    source_rows = map(trade, [*range(1, 10_001), "x"])
    assert_same_rows(
        report(sign_off.differing_id_ranges, source_txns=source_rows, feed_a=feed_a),
        expected,
    )


def test_history_has_one_version_per_outcome_change(report):
    days = [NOON + timedelta(days=day) for day in range(5)]
    changes = [
        ("b", "AMEND", "$100"),
        ("b", "AMEND", "$100.01"),
        ("a", "CANCEL", None),
        ("b", "CANCEL", None),
    ]
    corrections = [
        (n, side, change_type, *trade(1, amount=amount)[:-1], days[n])
        for n, (side, change_type, amount) in enumerate(changes)
    ]
    tables = {
        "feed_a": [trade(1), trade(2)],
        "feed_b": [trade(1, amount="$5")],
        "feed_corrections": corrections,
    }
    expected = [
        (1, 1, "AMOUNT_BREAK", None, days[0]),
        (1, 2, "MATCHED", days[0], days[2]),
        (1, 3, "MISSING_IN_A", days[2], days[3]),
        (1, 4, "ABSENT", days[3], None),
    ]
    assert_same_rows(report(revisions.outcome_history, **tables), expected)


def test_streak_requires_at_least_three_consecutive_breaks_per_card(report):
    hours = [NOON + timedelta(hours=hour) for hour in range(11)]
    args_by_symbol = {"x": ("DATE_BREAK", ("3", "1")), ".": ("MATCHED", ("1", "1"))}
    pairs = [
        make_pair(n, *args_by_symbol[symbol], dates=(hours[n], NOON))
        for n, symbol in enumerate("xxx.xx.xxxx")
    ]
    streaks_df = report(
        breaks.card_break_streaks,
        prior_reconciled=[*pairs, make_pair(99, dates=(hours[1], NOON), card=2)],
    )
    assert_same_rows(
        streaks_df,
        [
            (1, 1, hours[0], hours[2], 3, 6, False),
            (1, 2, hours[7], hours[10], 4, 8, True),
        ],
    )


def test_outage_requires_at_least_five_consecutive_missing_source_trades(report):
    source_rows = [
        trade(10 * day, date=f"2024-07-{day:02} 00:00:00") for day in range(1, 12)
    ]
    delivered_feeds = {
        "feed_a": [trade(50), trade("0100")],
        "feed_b": [trade(60, date="?")],
    }
    outages_df = report(
        feeds.delivery_outages, source_txns=source_rows, **delivered_feeds
    )
    expected = [
        ("b", 10, 50, 5, datetime(2024, 7, 1), datetime(2024, 7, 5)),
        ("b", 70, 110, 5, datetime(2024, 7, 7), datetime(2024, 7, 11)),
    ]
    assert_same_rows(outages_df, expected)


def test_wider_tolerances_convert_breaks_to_matches_and_report_waived_amounts(report):
    overrides = [
        {},
        {"amount": "101"},
        {"date": "2015-06-15 12:05:00"},
        {"date": "2015-06-15 12:00:01", "amount": "90"},
    ]
    feed_b = [
        trade(trade_id, **override)
        for trade_id, override in enumerate([*overrides, {"card_id": "21"}], start=1)
    ]
    rows = report(
        findings.tolerance_sweep, feed_a=map(trade, range(1, 6)), feed_b=feed_b
    ).collect()
    results_by_tolerance = {row[:2]: row[2:] for row in rows}
    assert len(results_by_tolerance) == 20
    assert results_by_tolerance[0, 0] == (1, 1, 1, 1, 1, 0)
    assert results_by_tolerance[60, 1] == (2, 1, 1, 1, 0, 1)
    assert results_by_tolerance[300, 10] == (4, 0, 0, 1, 0, 11)


def test_three_way_attribution_identifies_incorrect_side(report):
    amounts_by_id = {
        1: ("100", "90"),
        2: ("90", "100.01"),
        3: ("80", "90"),
        4: ("99.99", "100.01"),
        5: ("80", "90"),
    }
    feed_a, feed_b = (
        [
            trade(trade_id, amount=amounts[side])
            for trade_id, amounts in amounts_by_id.items()
        ]
        for side in (0, 1)
    )
    attribution_df = report(
        findings.three_way_attribution,
        source_txns=map(trade, range(1, 5)),
        feed_a=feed_a,
        feed_b=feed_b,
    )
    expected = zip(
        "12345",
        ["B_WRONG", "A_WRONG", "BOTH_WRONG", "UNDECIDED", "NO_SOURCE"],
        ["$100.00"] * 4 + [None],
    )
    assert_same_rows(attribution_df.select("id_a", "verdict", "source_value"), expected)


def test_breaks_are_classified_by_first_matching_pattern(report):
    amount_pairs = [
        ("5", "-5"),
        ("1.50", "150"),
        ("12.34", "13.24"),
        ("12.34", "14.32"),
        ("1.00", "1.01"),
    ]
    offsets_seconds = [-172_800, 7_200, 61, 60]
    pairs = [
        make_pair(trade_id, amounts=amounts)
        for trade_id, amounts in enumerate(amount_pairs)
    ]
    pairs += [
        make_pair(9, dates=(NOON, NOON + timedelta(seconds=offset)))
        for offset in offsets_seconds
    ]
    expected = [
        (0, "amount", "SIGN_FLIP", -10),
        (1, "amount", "DECIMAL_SHIFT", Decimal("148.50")),
    ]
    expected += [
        (2, "amount", "DIGIT_SWAP", Decimal("0.90")),
        (3, "amount", "OTHER", Decimal("1.98")),
    ]
    expected += [
        (9, "date", "WHOLE_DAYS", -172_800),
        (9, "date", "WHOLE_HOURS", 7_200),
        (9, "date", "OTHER", 61),
    ]
    assert_same_rows(report(breaks.break_patterns, prior_reconciled=pairs), expected)


def test_bookings_and_reversals_are_offset_in_date_order(report):
    entries = {
        1: ("7", 30),
        2: ("7", 10),
        3: ("-7", 20),
        4: ("-7", 25),
        5: ("-7", 40),
        6: ("8", 0),
        7: ("-8", 1),
    }
    feed_a = [
        trade(n, amount=amount, date=f"2015-06-15 12:00:{second:02}")
        for n, (amount, second) in entries.items()
    ]
    cancelled_df = report(
        matching.cancel_offsetting_orphans,
        feed_a=feed_a,
        feed_b=[trade(6), trade(8, amount="$7")],
    )
    assert_same_rows(cancelled_df, [("a", "2", "3", 7, 10), ("a", "1", "4", 7, -5)])
