"""DuckDB SQL equivalents of the queries in ``queries.sign_off``."""

from tieout.queries.tables_sql import (
    FEEDS,
    FIELDS,
    OUTCOMES,
    PRIOR,
    RANGES,
    SOURCE,
    format_each,
    reconciliation_ctes,
)

PRIOR_OUTCOME_COUNTS = """
SELECT outcome, count(*) AS row_count
FROM (SELECT status AS outcome FROM prior_reconciled UNION ALL SELECT reason FROM prior_quarantine) GROUP BY ALL"""

OUTCOME_DRIFT = f"""WITH {OUTCOMES},
counts AS (
    SELECT outcome, coalesce(row_count, 0) AS rows_before, coalesce(found, 0) AS rows_now
    FROM ({PRIOR_OUTCOME_COUNTS})
    FULL JOIN (SELECT outcome, count(*) AS found FROM outcomes GROUP BY ALL) USING (outcome)),
totals AS (
    SELECT *, nullif(sum(rows_before) OVER (), 0) AS m, nullif(sum(rows_now) OVER (), 0) AS n,
           (rows_before + rows_now) / sum(rows_before + rows_now) OVER () AS p
    FROM counts)
SELECT outcome, rows_before, rows_now, rows_before / m AS share_before, rows_now / n AS share_now,
       (share_now - share_before) / nullif(sqrt(p * (1 - p) * (1 / m + 1 / n)), 0) AS z_score,
       (abs(z_score) > 4 AND (share_now > 1.5 * share_before OR share_before > 1.5 * share_now)) IS TRUE AS drifted
FROM totals"""

RESTATED_TRADES = f"""WITH {OUTCOMES}, {PRIOR},
pairs AS (
    SELECT 'before' AS run, id, status, break_amount_usd AS exposure FROM prior
    UNION ALL SELECT 'now', a.id, outcome, abs(a.amount - b.amount) FROM outcomes WHERE target = 'reconciled'),
worst AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY run, id ORDER BY exposure DESC, status DESC) = 1)
SELECT was.status AS status_before, fresh.status AS status_now, count(*) AS trades,
       sum(was.exposure) AS exposure_before_usd, sum(fresh.exposure) AS exposure_now_usd
FROM worst was JOIN worst fresh USING (id) WHERE was.run = 'before' AND fresh.run = 'now' GROUP BY ALL"""

BALANCE_BRIDGE = f"""WITH {OUTCOMES}
SELECT outcome, count(*) AS row_count, sum(usd_a) AS total_a_usd, sum(usd_b) AS total_b_usd,
       sum(usd_b - usd_a) AS gap_usd, sum(abs(usd_b - usd_a)) AS gross_gap_usd
FROM (SELECT outcome, {format_each("if({}.amount " + RANGES["amount"] + ", {}.amount, 0.00) AS usd_{}", "ab")} FROM outcomes)
GROUP BY ALL"""

_EXCEPTION_OUTCOMES = [
    f"{kind}_BREAK"
    for kind in ("DATE", "AMOUNT", "CLIENT", "CARD", "MERCHANT", "MULTI")
]
_EXCEPTION_OUTCOMES += [
    "MISSING_IN_A",
    "MISSING_IN_B",
    "DUPLICATE_ID",
    "NULL_VALUE",
    "UNPARSEABLE",
    "OUT_OF_DOMAIN",
]

EXCEPTION_ROLL_FORWARD = f"""WITH {FEEDS},
days AS (
    SELECT arrival_day, lead(arrival_day) OVER (ORDER BY arrival_day) AS next_day
    FROM (SELECT DISTINCT received_at::DATE AS arrival_day FROM feeds)),
so_far AS (SELECT * EXCLUDE ({format_each("raw_{}", FIELDS)}) FROM records JOIN days ON received_at::DATE <= arrival_day),
{reconciliation_ctes("so_far", "arrival_day, raw_id", "a.id = b.id AND a.arrival_day = b.arrival_day")},
moves AS (
    SELECT id_a, id_b, outcome, reason_column, unnest([1, -1]) AS change,
           unnest([coalesce(a.arrival_day, b.arrival_day), coalesce(a.next_day, b.next_day)]) AS arrival_day,
           abs(coalesce({format_each("if({}.amount " + RANGES["amount"] + ", {}.amount, NULL)", "ab")})) AS usd
    FROM outcomes WHERE outcome <> 'MATCHED'),
alike AS (
    SELECT arrival_day, outcome, count(*) FILTER (change < 0) AS was, count(*) FILTER (change > 0) AS now,
           sum(usd) FILTER (change > 0) AS usd
    FROM moves GROUP BY arrival_day, outcome, id_a, id_b, reason_column)
SELECT arrival_day, outcome, coalesce(sum(was), 0)::BIGINT AS opening, sum(greatest(now - was, 0))::BIGINT AS opened,
       sum(greatest(was - now, 0))::BIGINT AS cleared, coalesce(sum(now), 0)::BIGINT AS closing,
       coalesce(sum(usd), 0.00) AS closing_usd
FROM (SELECT arrival_day, unnest({_EXCEPTION_OUTCOMES}) AS outcome FROM days) LEFT JOIN alike USING (arrival_day, outcome)
GROUP BY ALL"""

MONTH_END_CUTOFF = f"""WITH {PRIOR}
SELECT {format_each("date_trunc('month', date_{})::DATE AS month_{}", "ab")}, count(*) AS trades,
       count(*) FILTER (NOT broke) AS matched_trades, {format_each("coalesce(sum(amount_{}), 0.00) AS total_{}_usd", "ab")}
FROM prior WHERE month_a <> month_b GROUP BY ALL"""

_ORDERED_VALUES_AGG = "list((id, {}) ORDER BY id, {}) FILTER"
_DIFFERING_FIELDS = format_each(
    f"if({_ORDERED_VALUES_AGG} (booked) IS DISTINCT FROM {_ORDERED_VALUES_AGG} (NOT booked), ['{{}}'], [])",
    FIELDS,
    " || ",
)

DIFFERING_ID_RANGES = f"""WITH {FEEDS}, {SOURCE},
copies AS (
    SELECT true AS booked, * FROM source UNION ALL BY NAME SELECT false AS booked, * FROM records WHERE side = 'a')
SELECT min(id) AS first_id, max(id) AS last_id, count(*) FILTER (booked) AS book_rows,
       count(*) FILTER (NOT booked) AS feed_rows, if(first_id IS NULL, ['id'], {_DIFFERING_FIELDS}) AS fields
FROM (SELECT * REPLACE (if(id >= 1, id, NULL) AS id) FROM copies) GROUP BY id // 4 HAVING len(fields) > 0"""
