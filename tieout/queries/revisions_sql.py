"""DuckDB SQL equivalents of the queries in ``queries.revisions``."""

from tieout.queries.tables_sql import (
    COLUMNS,
    FEEDS,
    FIELDS,
    LEDGER_COLUMNS,
    OUTCOMES,
    PRIOR,
    RANGES,
    format_each,
    first_issue_sql,
    parsed,
    reconciliation_ctes,
    status_sql,
    typed,
    to_utc_sql,
)

_SIDE_FIELDS = [(field, side) for field in FIELDS for side in "ab"]
_PAIR_ISSUE = first_issue_sql(FIELDS, ("_a", "_b"))
_PAIR_OUTCOME = f"coalesce(issue, {status_sql('{}_a', '{}_b')})"

CORRECTED = f"""{FEEDS},
usable AS MATERIALIZED (
    SELECT DISTINCT * REPLACE ({to_utc_sql("issued_at")}) FROM ({parsed("feed_corrections")})
    WHERE side IN ('a', 'b') AND change_type IN ('AMEND', 'CANCEL') AND id_issue IS NULL),
winners AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY issued_at DESC, correction_id DESC) = 1),
corrected AS (
    SELECT * FROM records ANTI JOIN winners USING (side, id)
    UNION ALL BY NAME SELECT * FROM winners WHERE change_type = 'AMEND')"""

APPLY_FEED_CORRECTIONS = f"WITH {CORRECTED} SELECT side, {format_each('raw_{} AS {}', COLUMNS)}, correction_id FROM corrected"

RECONCILE_AFTER_CORRECTIONS = f"""WITH {CORRECTED}, {reconciliation_ctes("corrected")}
SELECT {LEDGER_COLUMNS}, (coalesce(a.id, b.id) IN (SELECT id FROM usable)) IS TRUE AS touched FROM outcomes"""

OUTCOME_HISTORY = f"""WITH {CORRECTED},
moments AS (SELECT id, issued_at AS moment FROM usable UNION SELECT id, TIMESTAMP '-infinity' FROM usable),
in_force AS (
    SELECT * FROM moments JOIN usable USING (id) WHERE issued_at <= moment
    QUALIFY row_number() OVER (PARTITION BY id, moment, side ORDER BY issued_at DESC, correction_id DESC) = 1),
held AS (
    SELECT * FROM (SELECT * FROM moments JOIN records USING (id)) ANTI JOIN in_force USING (id, moment, side)
    UNION ALL BY NAME SELECT * FROM in_force WHERE change_type = 'AMEND'),
sides AS (
    SELECT id, moment, {format_each("count(*) FILTER (side = '{}') AS n_{}, any_value(held) FILTER (side = '{}') AS {}", "ab")}
    FROM moments LEFT JOIN held USING (id, moment) GROUP BY id, moment),
changes AS (
    SELECT id, moment,
           CASE WHEN n_a > 1 OR n_b > 1 THEN 'DUPLICATE_ID' WHEN n_a + n_b = 0 THEN 'ABSENT'
                WHEN n_a = 0 THEN 'MISSING_IN_A' WHEN n_b = 0 THEN 'MISSING_IN_B'
                ELSE coalesce(a.issue, b.issue, {status_sql()}) END AS outcome
    FROM sides QUALIFY outcome IS DISTINCT FROM lag(outcome) OVER (PARTITION BY id ORDER BY moment))
SELECT id, row_number() OVER trade AS version, outcome, nullif(moment, TIMESTAMP '-infinity') AS valid_from,
       lead(moment) OVER trade AS valid_to
FROM changes WINDOW trade AS (PARTITION BY id ORDER BY moment)"""

UPSERT_RECONCILED_RUN = f"""WITH {OUTCOMES}, {PRIOR},
pairs AS (SELECT a.id AS id, a.date, a.amount, b.amount, outcome FROM outcomes WHERE target = 'reconciled')
SELECT id, date_a, amount_a, amount_b, status, run_id, 'KEPT' AS origin FROM prior ANTI JOIN pairs USING (id)
UNION ALL SELECT *, '20250101T000000Z', if(id IN (SELECT id FROM prior), 'REPLACED', 'INSERTED') FROM pairs"""

_ARRIVED_RAW_COLUMNS = ", ".join(
    f"if(awaited = '{side}', arrived.raw_{field}, nullif({field}_{side}, '')) AS raw_{field}_{side}"
    for field, side in _SIDE_FIELDS
)
_TYPED_SIDE_COLUMNS = ", ".join(
    f"{typed(field, f'raw_{field}_{side}')} AS {field}_{side}"
    for field, side in _SIDE_FIELDS
)

CLEAR_PRIOR_ORPHANS = f"""WITH {FEEDS},
waiting AS (
    SELECT *, lower(reason[-1]) AS awaited, {typed("id", "id")} AS trade
    FROM prior_quarantine WHERE reason IN ('MISSING_IN_A', 'MISSING_IN_B')),
came AS (
    SELECT side AS awaited, id AS trade, count(*) AS n, min(received_at) AS first_received,
           any_value(records) AS arrived
    FROM records WHERE id_issue IS NULL GROUP BY side, id),
texts AS (
    SELECT id, reason, coalesce(n, 0) AS arrivals, first_received, {_ARRIVED_RAW_COLUMNS}
    FROM waiting LEFT JOIN came USING (awaited, trade))
SELECT id, reason, arrivals, first_received,
       CASE arrivals WHEN 0 THEN 'STILL_OPEN' WHEN 1 THEN {_PAIR_OUTCOME} ELSE 'DUPLICATE_ID' END AS outcome,
       CASE WHEN arrivals = 1 THEN issue_column END AS reason_column
FROM (SELECT *, {_PAIR_ISSUE} FROM (SELECT *, {_TYPED_SIDE_COLUMNS} FROM texts))"""


def _parse_foreign_format(field: str, raw_expr: str) -> str:
    """Build SQL that parses a string in a known non-standard format, yielding null for any other input."""
    if field == "date":
        reordered_date = f"{raw_expr}[7:10] || '-' || {raw_expr}[4:5] || '-' || {raw_expr}[1:2] || {raw_expr}[11:] || ':00'"
        normalized = f"""CASE WHEN {raw_expr} LIKE '__/__/____ __:__' THEN {reordered_date}
                         WHEN {raw_expr}[11] = 'T' THEN {raw_expr}[1:10] || ' ' || {raw_expr}[12:] END"""
    elif field == "amount":
        normalized = f"CASE WHEN {raw_expr} LIKE '-$%' THEN '$-' || {raw_expr}[3:] END"
    else:
        normalized = f"CASE WHEN regexp_full_match({raw_expr}, '[0-9]+[.]0') THEN {raw_expr}[:-3] END"
    return typed(field, normalized)


_FOREIGN_SIDE_COLUMNS = ", ".join(
    f"{_parse_foreign_format(field, f'raw_{field}_{side}')} AS foreign_{field}_{side}"
    for field, side in _SIDE_FIELDS
)
_SIDE_COLUMN_NAMES = [f"{field}_{side}" for field, side in _SIDE_FIELDS]

REPAIR_QUARANTINE = f"""WITH
texts AS (
    SELECT id, reason_column AS old_column, {format_each("nullif({}, '') AS raw_{}", _SIDE_COLUMN_NAMES)} FROM prior_quarantine
    WHERE reason = 'UNPARSEABLE' AND coalesce(reason_column, '') NOT IN ('id_a', 'id_b')),
lenient AS MATERIALIZED (
    SELECT * REPLACE ({format_each("coalesce({}, foreign_{}) AS {}", _SIDE_COLUMN_NAMES)})
    FROM (SELECT *, {_TYPED_SIDE_COLUMNS}, {_FOREIGN_SIDE_COLUMNS} FROM texts))
SELECT id, old_column, {format_each("(foreign_{} IS NOT NULL)::INT", _SIDE_COLUMN_NAMES, " + ")} AS repairs,
       {_PAIR_OUTCOME} AS outcome, issue_column AS reason_column, issue IS NULL AS released
FROM (SELECT *, {_PAIR_ISSUE} FROM lenient)"""

_DAILY_RANGES = {
    **RANGES,
    "date": "BETWEEN TIMESTAMP '2010-01-01' AND (received_at::DATE + 1)::TIMESTAMP",
}

BACKFILL_DAILY_RUNS = f"""WITH {FEEDS},
daily AS (SELECT *, received_at::DATE AS run_day FROM ({parsed("feeds", _DAILY_RANGES)})),
{reconciliation_ctes("daily", copies_by="run_day, raw_id", pair_on="a.id = b.id AND a.run_day = b.run_day")}
SELECT coalesce(a.run_day, b.run_day) AS run_day, outcome,
       strftime(coalesce(a.run_day, b.run_day) + 1, '%Y%m%dT000000Z') AS run_id, count(*) AS row_count
FROM outcomes GROUP BY ALL"""
