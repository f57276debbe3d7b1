from datetime import datetime
from decimal import Decimal

import pytest

from tieout.functions.values import parse, format_value
from tieout.operators.frames import literal_table
from tieout.spec import TIMESTAMP, TRADES, FieldSpec

# The malformed inputs are synthetic test data.
INTEGER_CASES = {
    **dict.fromkeys(["7", "+7", "007", " 7\t", "\n7\r\n"], 7),
    "-0": 0,
    "9223372036854775807": 2**63 - 1,
    **dict.fromkeys(
        [
            "9223372036854775808",
            "7.0",
            "1e3",
            "0x10",
            "1_000",
            "７",
            "7 7",
            "+",
            " ",
            "7 ",
            "7L",
        ]
    ),
}
AMOUNT_CASES = {
    "$-18.40": Decimal("-18.40"),
    "$ +3 ": Decimal("3.00"),
    "1.005": Decimal("1.01"),
    "-1.005": Decimal("-1.01"),
    ".5": Decimal("0.50"),
    "5.": Decimal("5.00"),
    "12E-1": Decimal("1.20"),
    "9999999999.994": Decimal("9999999999.99"),
    **dict.fromkeys(["0e99", "1e-2000000000", "-0.004"], Decimal("0.00")),
    **dict.fromkeys(
        [
            "9999999999.995",
            "1e2000000000",
            "-$5",
            " $5",
            "$$5",
            "5$",
            "1,000.00",
            "NaN",
            "$",
            ".",
            "1e",
        ]
    ),
}
TIMESTAMP_CASES = {
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-11-03 01:30:00": datetime(2024, 11, 3, 1, 30),
    "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    **dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:60",
            "2024-1-5 1:02:03",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-01-01T00:00:00",
            "2024-01-01 00:00:00.5",
            "2024-01-01 00:00:00\n",
            "2024-01-01",
        ]
    ),
}


def texts(spark, values):
    return literal_table(
        spark, [(value,) for value in values], "text string"
    ).repartition(2)


@pytest.mark.parametrize(
    ("name", "cases"),
    [("id", INTEGER_CASES), ("amount", AMOUNT_CASES), ("date", TIMESTAMP_CASES)],
)
def test_parse_is_strict_and_returns_null_for_malformed_input(spark, name, cases):
    assert (
        dict(texts(spark, cases).select("text", parse(TRADES[name], "text")).collect())
        == cases
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [("id", "42"), ("amount", "$-18.40"), ("date", "2024-03-10 02:30:00")],
)
def test_canonical_text_round_trips_through_parse_and_format(spark, name, text):
    field = TRADES[name]
    assert (
        texts(spark, [text])
        .select(format_value(field, parse(field, "text")))
        .first()[0]
        == text
    )


def test_custom_time_format_is_parsed_as_utc(spark):
    field = FieldSpec("booked", TIMESTAMP, time_format="dd.MM.yyyy HH:mm")
    cases = {
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00": None,
        "1.3.2024 2:30": None,
    }
    assert (
        dict(texts(spark, cases).select("text", parse(field, "text")).collect())
        == cases
    )
