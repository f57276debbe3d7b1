"""DuckDB SQL equivalents of ``queries.publishing``."""

from tieout.queries.dashboard_sql import client_risk
from tieout.queries.revisions_sql import CORRECTED
from tieout.queries.tables_sql import (
    FIELDS,
    OUTCOMES,
    PRIOR,
    RANGES,
    format_each,
    parsed,
    reconciliation_ctes,
    status_sql,
    typed,
)

LOAD_RESULT_TABLES = f"""WITH {PRIOR}
SELECT 'reconciled' AS table_name, date_trunc('month', date_a)::DATE AS trade_month, status AS outcome,
       count(*) AS row_count
FROM prior GROUP BY ALL
UNION ALL SELECT 'quarantine', NULL, reason, count(*) FROM prior_quarantine GROUP BY reason"""

RESUME_STOPPED_RUN = f"""WITH {OUTCOMES}
SELECT 'resumed' AS moment, target AS table_name, '20250101T000000Z' AS run_id, outcome, count(*) AS row_count
FROM outcomes GROUP BY ALL
UNION ALL
SELECT 'stopped', target, '20250101T000000Z', outcome, count(*) FROM outcomes WHERE target = 'reconciled' GROUP BY ALL
UNION ALL
SELECT 'stopped', 'quarantine', run_id, reason, count(*) FROM prior_quarantine GROUP BY ALL"""

REFRESH_DASHBOARD_FROM_FEEDS = f"""WITH {OUTCOMES},
pairs AS (SELECT a.client_id AS client_id, outcome AS status, abs(a.amount - b.amount) AS break_amount_usd
          FROM outcomes WHERE target = 'reconciled')
{client_risk("pairs")}"""

RECONCILE_AGAINST_PUBLISHED = f"""WITH {CORRECTED}, {PRIOR},
stored AS MATERIALIZED (
    SELECT *, {typed("id", "id")} AS trade
    FROM (SELECT 'reconciled' AS table_name, COLUMNS(*)::VARCHAR
          FROM (SELECT id, status AS reason, run_id, COLUMNS('^(client_id|card_id|amount|merchant_id)_[ab]$'),
                       {format_each("strftime(date_{}, '%Y-%m-%d %H:%M:%S') AS date_{}", "ab")}
                FROM prior)
          UNION ALL BY NAME SELECT 'quarantine' AS table_name, * EXCLUDE (loaded_at) FROM prior_quarantine)),
one_sided AS (
    SELECT id AS trade, if(min(side) = 'a', 'b', 'a') AS side FROM corrected
    WHERE id >= 1 GROUP BY id HAVING count(DISTINCT corrected.side) = 1),
lent AS (
    SELECT side, id, {format_each("nullif(if(side = 'a', {}_a, {}_b), '') AS {}", FIELDS)}
    FROM stored JOIN one_sided USING (trade) WHERE coalesce({", ".join(FIELDS)}) IS NOT NULL),
completed AS (SELECT * FROM corrected UNION ALL BY NAME {parsed("lent")}),
{reconciliation_ctes("completed")}
SELECT table_name, id, reason AS outcome, reason_column, run_id FROM stored
WHERE (trade IN (SELECT id FROM completed WHERE id >= 1)) IS NOT TRUE
UNION ALL
SELECT target, if(reason IS NULL, a.id::VARCHAR, coalesce(id_a, id_b)), outcome, reason_column, '20250101T000000Z'
FROM outcomes"""

_HAS_NULL_FIELD = format_each("{}_a IS NULL OR {}_b IS NULL", FIELDS, " OR ")
_RECONCILED_TESTS = {
    "null_value": _HAS_NULL_FIELD,
    "out_of_range": " OR ".join(
        [
            "id < 1",
            *[
                f"NOT ({field}_{side} {RANGES[field]})"
                for field in FIELDS
                for side in "ab"
            ],
        ]
    ),
    "repeated_id": "id IN (SELECT id FROM prior GROUP BY id HAVING count(*) > 1)",
    "unknown_status": "NOT regexp_full_match(status, 'MATCHED|(DATE|AMOUNT|CLIENT|CARD|MERCHANT|MULTI)_BREAK')",
    "wrong_status": f"NOT ({_HAS_NULL_FIELD}) AND status <> {status_sql('{}_a', '{}_b')}",
    "also_quarantined": f"id >= 1 AND id IN (SELECT {typed('id', 'q.id')} FROM prior_quarantine q)",
}
_IS_MISSING_REASON = "reason IN ('MISSING_IN_A', 'MISSING_IN_B')"
_QUARANTINE_TESTS = {
    "unknown_reason": f"NOT ({_IS_MISSING_REASON} OR reason IN ('DUPLICATE_ID', 'NULL_VALUE', 'UNPARSEABLE', 'OUT_OF_DOMAIN'))",
    "wrong_reason_column": f"if({_IS_MISSING_REASON}, reason_column IS NOT NULL, reason_column IS NULL)",
}

AUDIT_RESULT_TABLES = f"WITH {PRIOR} " + " UNION ALL ".join(
    f"""SELECT '{test_name}' AS test_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failing_rows,
               failing_rows = 0 AS passed
        FROM (SELECT {failure_condition} AS fails FROM {table})"""
    for table, tests in (
        ("prior", _RECONCILED_TESTS),
        ("prior_quarantine", _QUARANTINE_TESTS),
    )
    for test_name, failure_condition in tests.items()
)
