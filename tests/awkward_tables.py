"""Small edge-case tables with low-cardinality IDs, cards and amounts, and values at every boundary.

All data, including the malformed text, is synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

FIELDS = ["date", "client_id", "card_id", "amount", "merchant_id"]
COLUMNS = ["id", *FIELDS]
SIDE_COLUMNS = [f"{field}_{side}" for field in FIELDS for side in "ab"]
INSTANT = pa.timestamp("us", "UTC")
MONEY = pa.decimal128(12, 2)
TEXT = pa.string()
NUMBER = pa.int64()
MAX_ID = 2**63 - 1

# Month ends, New York's DST gap and overlap, and the last minutes of the valid date range.
BASE_TIMESTAMPS = [
    datetime(2024, 7, 31, 23, 58),
    datetime(2024, 3, 10, 2, 20),
    datetime(2024, 11, 3, 5, 50),
    datetime(2024, 12, 31, 23, 45),
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    61,
    120,
    121,
    300,
    301,
    899,
    900,
    901,
    1_800,
    3_600,
    86_400,
]
AMOUNTS = [
    "0.00",
    "5.00",
    "5.01",
    "5.02",
    "10.00",
    "10.00",
    "-10.00",
    "15.00",
    "12.34",
    "13.24",
    "123.40",
    "50000.00",
]

JUNK_VALUES = [
    None,
    None,
    "",
    " ",
    "n/a",
    'say "no", twice',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "#1",
    "𝟙😀",
    "1_0",
]
INVALID_VALUES = {
    "id": ["0", "-4", "7.0", "1e3", "７", str(MAX_ID + 1)],
    "date": [
        "31/07/2024 23:58",
        "31/02/2024 10:00",
        "2024-07-31T23:58:00",
        "2124-07-31T23:58:00",
        "2024-02-30 00:00:00",
        "2024-07-31 24:00:00",
        "2024-07-31 23:58:60",
        "2024-07-31 23:58:00\n",
        "2024-7-31 23:58:00",
        "2009-12-31 23:59:59",
        "1500-03-01 00:00:00",
        "9999-12-31 23:59:59",
    ],
    "client_id": ["1999", "-1", "1.0", "+1.0", str(-MAX_ID - 1)],
    "card_id": ["6145", "2.0", "6145.0", str(MAX_ID)],
    "amount": [
        "-$10.00",
        "-$-1",
        " $5",
        "$$5",
        "1,000.00",
        "NaN",
        "$50000.005",
        "9999999999.99",
        "9999999999.995",
    ],
    "merchant_id": ["100343", "3.0", "3.00"],
}


def write_edge_case_tables(output_dir, size=500, seed=7):
    """Write all tables for about ``size`` trades. A size of 0 writes empty tables."""
    for name, (column_types, rows) in _TableGenerator(size, seed).build().items():
        table = pa.Table.from_pylist(
            rows if size else [], pa.schema(column_types.items())
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")


class _TableGenerator:
    def __init__(self, size, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids = [*range(1, size + 1), MAX_ID - 1, MAX_ID]
        self.trades = {trade_id: self.values() for trade_id in self.ids}

    def build(self):
        raw_types = dict.fromkeys(COLUMNS, TEXT)
        audit_types = {"run_id": TEXT, "loaded_at": INSTANT}
        side_types = {
            name: {"date": INSTANT, "amount": MONEY}.get(name[:-2], NUMBER)
            for name in SIDE_COLUMNS
        }
        message_types = {
            "correction_id": NUMBER,
            "side": TEXT,
            "change_type": TEXT,
            **raw_types,
            "issued_at": INSTANT,
        }
        order_types = {
            "o_orderkey": NUMBER,
            "o_custkey": NUMBER,
            "o_totalprice": pa.float64(),
            "o_orderdate": pa.timestamp("us"),
        }
        return {
            "source_txns": (
                dict.fromkeys(
                    [*COLUMNS, "channel", "category_code", "merchant_region"], TEXT
                ),
                self.source(),
            ),
            "feed_a": (
                {**raw_types, "received_at": INSTANT},
                self.feed(outage=range(1, 8)),
            ),
            "feed_b": (
                {**raw_types, "received_at": INSTANT},
                self.feed(outage=self.ids[-6:]),
            ),
            "feed_lines": (
                {"file_name": TEXT, "line_no": NUMBER, "line_text": TEXT},
                self.lines(),
            ),
            "feed_corrections": (message_types, self.corrections()),
            "id_changes": (
                {"old_id": TEXT, "new_id": TEXT, "changed_at": INSTANT},
                self.notices(),
            ),
            "prior_reconciled": (
                {"id": NUMBER, **side_types, "status": TEXT, **audit_types},
                self.pairs(),
            ),
            "prior_quarantine": (
                dict.fromkeys(["id", *SIDE_COLUMNS, "reason", "reason_column"], TEXT)
                | audit_types,
                self.held(),
            ),
            "orders": (order_types, self.orders()),
        }

    def chance(self, probability):
        return self.random.random() < probability

    def repeated(self, rows):
        return rows + [row for row in rows if self.chance(0.05)]

    def moment(self):
        return self.pick(BASE_TIMESTAMPS) + timedelta(
            seconds=self.pick(TIME_OFFSETS_SECONDS)
        )

    def arrival(self):
        return BASE_TIMESTAMPS[0] + timedelta(
            days=self.pick([0, 0, 1, 2]),
            minutes=self.pick([0, 2]),
            microseconds=self.pick([0, 0, 1, -1]),
        )

    def values(self):
        ids = {
            "client_id": self.pick([0, 1, 1998]),
            "card_id": self.pick([2, 6144]),
            "merchant_id": self.pick([3, 3, 100342]),
        }
        return {"date": self.moment(), "amount": Decimal(self.pick(AMOUNTS)), **ids}

    def drifted(self, trade_id):
        other = self.values()
        values = {
            name: other[name] if self.chance(0.1) else value
            for name, value in self.trades[trade_id].items()
        }
        return {
            **values,
            "date": values["date"]
            + timedelta(seconds=self.pick([0, 0, 0, 0, 40, -40, 60, -61])),
        }

    def text(self, column, value, dirt=0.03):
        if self.chance(dirt):
            return self.pick(
                JUNK_VALUES if self.chance(0.4) else INVALID_VALUES[column]
            )
        if column == "date":
            return str(value)
        alt_formats = (
            ["{}", "$\t{} ", "${}4", "{}e0"]
            if column == "amount"
            else ["0{}", "+{}", " {}\n"]
        )
        return (
            self.pick(alt_formats)
            if self.chance(0.1)
            else "${}" if column == "amount" else "{}"
        ).format(value)

    def texts(self, trade_id, dirt=0.03):
        return {
            name: self.text(name, value, dirt)
            for name, value in {"id": trade_id, **self.drifted(trade_id)}.items()
        }

    def source(self):
        rows = [self.texts(trade_id) for trade_id in self.ids + self.ids[::4]]
        for row in rows:
            row.update(
                {
                    name: self.pick(["x", "X", "x,\n", "", None])
                    for name in ("channel", "category_code", "merchant_region")
                }
            )
        return list({row["id"]: row for row in rows if row["id"]}.values())

    def feed(self, outage):
        delivered_ids = [
            trade_id
            for trade_id in self.ids
            if trade_id not in outage and self.chance(0.7)
        ]
        rows = [self.texts(trade_id) for trade_id in delivered_ids + delivered_ids[::8]]
        return self.repeated(
            [{**row, "received_at": self.arrival()} for row in rows + rows[:12] * 3]
        )

    def lines(self):
        headers = [
            COLUMNS,
            [name.upper() for name in reversed(COLUMNS)],
            ["memo", *COLUMNS, "ID"],
            COLUMNS[1:],
            [" id", *FIELDS],
        ]
        files = {
            "bare": [",".join(COLUMNS)],
            "blank header": ["", "1,2"],
            "headless": [None, "1,2,3,4,5,6"],
        }
        for file_index, header in enumerate(headers * 2):
            records = [header]
            for trade_id in self.ids[:30]:
                raw_row = self.texts(trade_id, dirt=0.3)
                cells = [raw_row.get(name.lower(), 'a, "b"') for name in header] + [
                    "surplus"
                ]
                records.append(
                    [
                        " ".join((cell or "").splitlines())
                        for cell in cells[: self.pick([0, 3, 6, 6, 9])]
                    ]
                )
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=csv.QUOTE_ALL if file_index % 2 else csv.QUOTE_MINIMAL
            ).writerows(records)
            files[f"file {file_index}"] = buffer.getvalue().splitlines()
        return [
            {"file_name": name, "line_no": line_no, "line_text": line}
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
            if line is not None
        ]

    def corrections(self):
        rows = [
            {
                "correction_id": correction_id,
                "side": self.pick([*"aaaabbbb", "A", None]),
                "change_type": self.pick(
                    [*["AMEND"] * 6, "CANCEL", "CANCEL", "amend", None]
                ),
                **self.texts(self.pick(self.ids[:60])),
                "issued_at": self.arrival(),
            }
            for correction_id in range(len(self.ids) // 2)
        ]
        return self.repeated(rows)

    def notices(self):
        id_changes = [
            (self.pick(self.ids), self.pick(self.ids)) for _ in self.ids[::2]
        ] + [
            (9, 9),
            (10, 11),
            (11, 10),
            (12, 10),
        ]
        id_changes += [(1_000 + step, 1_001 + step) for step in range(20)]
        rows = [
            {
                "old_id": self.text("id", old_id),
                "new_id": self.text("id", new_id),
                "changed_at": self.arrival(),
            }
            for old_id, new_id in id_changes
        ]
        return self.repeated(rows)

    def stamp(self):
        return {
            "run_id": self.pick(["20240702T031500Z", "20240703T000000Z"]),
            "loaded_at": self.arrival(),
        }

    def pairs(self):
        break_statuses = [
            f"{kind}_BREAK"
            for kind in ("DATE", "AMOUNT", "CLIENT", "CARD", "MERCHANT", "MULTI")
        ]
        edge_values = {
            "date": [
                None,
                datetime(1969, 12, 31, 23, 59, 59, 500_000),
                datetime(2025, 1, 1, 0, 0, 0, 1),
                self.arrival(),
            ],
            "client_id": [None, None, -1, MAX_ID, *range(4, 9)],
            "card_id": [None, 7, 6145],
            "amount": [
                None,
                Decimal("9999999999.99"),
                Decimal("-9999999999.99"),
                Decimal("0.50"),
                Decimal("0.05"),
            ],
            "merchant_id": [None, -5, 4, 5, 6],
        }
        rows = []
        for trade_id in [0, *self.ids, *self.ids[::9]]:
            row = {
                "id": trade_id,
                "status": self.pick([*["MATCHED"] * 4, *break_statuses, "matched"]),
                **self.stamp(),
            }
            for side in "ab":
                for name, value in self.drifted(trade_id or MAX_ID).items():
                    row[f"{name}_{side}"] = (
                        self.pick(edge_values[name]) if self.chance(0.2) else value
                    )
            rows.append(row)
        return self.repeated(rows + [{"id": 1, "status": "WAIVED", **self.stamp()}])

    def held(self):
        rows = []
        for trade_id in self.ids:
            row_a, row_b = self.texts(trade_id, dirt=0.08), self.texts(
                trade_id, dirt=0.15
            )
            row = {
                "id": row_a["id"],
                **{f"{name}_a": row_a[name] for name in FIELDS},
                **{f"{name}_b": row_b[name] for name in FIELDS},
            }
            reason = self.pick(
                [
                    "MISSING_IN_A",
                    "MISSING_IN_B",
                    "UNPARSEABLE",
                    "UNPARSEABLE",
                    "NULL_VALUE",
                    "unparseable",
                ]
            )
            rows.append(
                {
                    **row,
                    "reason": reason,
                    "reason_column": self.pick([None, "", "id_b", "date_b"]),
                    **self.stamp(),
                }
            )
        return self.repeated(rows)

    def orders(self):
        rows = []
        for key in [0, -1, *self.ids]:
            price = self.pick([0.005, -3.3, 1e9, 123_456.789])
            values = {
                "o_custkey": self.pick([0, 5, MAX_ID]),
                "o_totalprice": price,
                "o_orderdate": self.moment(),
            }
            rows.append(
                {
                    "o_orderkey": key,
                    **{
                        name: value
                        for name, value in values.items()
                        if self.chance(0.95)
                    },
                }
            )
        return rows
