"""DuckDB SQL equivalents of the queries in ``queries.reconciliation``."""

from tieout.queries.tables_sql import (
    COLUMNS,
    FIELDS,
    LEDGER_COLUMNS,
    OUTCOMES,
    RANGES,
    RUN_METADATA_COLUMNS,
    format_each,
    parsed,
    reconciliation_ctes,
)

RECONCILE_FEEDS = f"WITH {OUTCOMES} SELECT {LEDGER_COLUMNS} FROM outcomes"

RECONCILED_PAIRS = f"""WITH {OUTCOMES}
SELECT a.id AS id, {format_each("a.{} AS {}_a, b.{} AS {}_b", FIELDS)}, outcome AS status, {RUN_METADATA_COLUMNS}
FROM outcomes WHERE target = 'reconciled'"""

QUARANTINED_ROWS = f"""WITH {OUTCOMES}
SELECT coalesce(id_a, id_b) AS id, {format_each("a.raw_{} AS {}_a, b.raw_{} AS {}_b", FIELDS)},
       reason, reason_column, {RUN_METADATA_COLUMNS}
FROM outcomes WHERE target = 'quarantine'"""

_BOOK_RANGES = {
    "amount": "BETWEEN -10000 AND 10000",
    "merchant_id": RANGES["merchant_id"],
    "date": "BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-12-31 23:59:59'",
}
_BOOK_DIFFERENCES = {
    "amount": "abs({a} - {b}) > 1",
    "merchant_id": "{a} <> {b}",
    "date": "abs(epoch({a}) - epoch({b})) > 3600",
}

RECONCILE_WITH_SPEC = f"""WITH
sides AS (SELECT 'a' AS side, {", ".join(COLUMNS)} FROM source_txns
          UNION ALL SELECT 'b', {", ".join(COLUMNS)} FROM feed_b),
records AS ({parsed("sides", _BOOK_RANGES)}),
{reconciliation_ctes("records", copies_by="id", differences=_BOOK_DIFFERENCES)}
SELECT {LEDGER_COLUMNS} FROM outcomes"""
