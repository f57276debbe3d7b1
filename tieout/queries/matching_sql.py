"""DuckDB SQL equivalents of ``queries.matching``, using brute force where that is simplest."""

from tieout.queries.tables_sql import (
    FEEDS,
    OUTCOMES,
    format_each,
    reconciliation_ctes,
    status_sql,
    typed,
)

_PARTY_COLUMNS = "client_id, card_id, merchant_id"

_ORPHANS = f"""{OUTCOMES},
orphans AS MATERIALIZED (
    SELECT * FROM (SELECT unnest(coalesce(a, b)) FROM outcomes WHERE reason LIKE 'MISSING%') WHERE issue IS NULL)"""

ORPHAN_MATCH_CANDIDATES = f"""WITH {_ORPHANS}
SELECT a.raw_id AS id_a, b.raw_id AS id_b, {status_sql()} AS status,
       abs(date_diff('second', a.date, b.date)) AS date_gap_seconds
FROM orphans a JOIN orphans b ON a.client_id = b.client_id OR a.card_id = b.card_id
WHERE a.side = 'a' AND b.side = 'b' AND status <> 'MULTI_BREAK'"""

VALID_ORPHANS = f"WITH {_ORPHANS} SELECT side, raw_id FROM orphans"

MATCH_MISTYPED_IDS = f"""WITH {_ORPHANS},
spelled AS (
    SELECT a.raw_id AS id_a, b.raw_id AS id_b, {status_sql()} AS status, a.id::VARCHAR AS x, b.id::VARCHAR AS y
    FROM orphans a JOIN orphans b USING (client_id)
    WHERE a.side = 'a' AND b.side = 'b' AND damerau_levenshtein(x, y) = 1)
SELECT id_a, id_b,
       CASE WHEN length(y) > length(x) THEN 'INSERTED' WHEN length(y) < length(x) THEN 'DROPPED'
            WHEN levenshtein(x, y) = 1 THEN 'REPLACED' ELSE 'SWAPPED' END AS slip, status
FROM spelled"""

MATCH_SPLIT_TRADES = f"""WITH {_ORPHANS}
SELECT whole.side, whole.raw_id, whole.amount, count(*) AS pieces, sum(piece.amount) AS pieces_usd,
       list(piece.raw_id ORDER BY piece.raw_id) AS piece_ids
FROM orphans whole JOIN orphans piece USING ({_PARTY_COLUMNS})
WHERE whole.side <> piece.side AND abs(date_diff('second', whole.date, piece.date)) <= 900
GROUP BY ALL HAVING pieces > 1 AND abs(pieces_usd - whole.amount) <= 0.01"""


def _netting_ctes(rule: str, input_cte: str, partition_keys: str, pause: int) -> str:
    """Build the CTEs ``<rule>`` (rows in sessions whose totals balance) and ``after_<rule>`` (the remaining rows)."""
    window_spec = f"(PARTITION BY {partition_keys} ORDER BY date)"
    return f"""
{rule} AS MATERIALIZED (
    WITH paused AS (
        SELECT *, coalesce(date_diff('second', lag(date) OVER {window_spec}, date) > {pause}, true) AS starts FROM {input_cte}),
    members AS (SELECT *, sum(starts::INT) OVER {window_spec} AS burst FROM paused),
    bursts AS (
        SELECT {partition_keys}, burst, min(id) FILTER (side = 'a') AS group_id,
               {format_each("list(amount ORDER BY amount) FILTER (side = '{}') AS amounts_{}", "ab")},
               {format_each("sum(amount) FILTER (side = '{}') AS total_{}", "ab")}
        FROM members GROUP BY ALL)
    SELECT group_id, '{rule.upper()}' AS rule, side, raw_id, {_PARTY_COLUMNS}, date, amount,
           len(amounts_a) AS trades_a, len(amounts_b) AS trades_b, total_a, total_b
    FROM members JOIN bursts USING ({partition_keys}, burst)
    WHERE trades_a > 1 AND trades_b > 1 AND abs(total_a - total_b) <= 0.01
      AND (trades_a <> trades_b OR {format_each("abs(amounts_a[{}] - amounts_b[{}]) > 0.01", ("1", "-1"), " OR ")})),
after_{rule} AS (SELECT * FROM {input_cte} ANTI JOIN {rule} USING (side, raw_id))"""


MATCH_NETTED_GROUPS = f"""WITH {_ORPHANS},
{_netting_ctes("same_visit", "orphans", _PARTY_COLUMNS, 900)},
{_netting_ctes("same_card", "after_same_visit", "client_id, card_id", 900)},
{_netting_ctes("same_day", "after_same_card", _PARTY_COLUMNS, 86_400)}
SELECT * FROM same_visit UNION ALL SELECT * FROM same_card UNION ALL SELECT * FROM same_day"""

CANCEL_OFFSETTING_ORPHANS = f"""WITH {_ORPHANS},
queued AS (
    SELECT *, row_number() OVER (PARTITION BY side, {_PARTY_COLUMNS}, amount ORDER BY date, raw_id) AS turn FROM orphans)
SELECT side, booking.raw_id AS booking_id, reversal.raw_id AS reversal_id, booking.amount,
       date_diff('second', booking.date, reversal.date) AS gap_seconds
FROM queued booking JOIN queued reversal USING (side, {_PARTY_COLUMNS}, turn)
WHERE booking.amount > 0 AND reversal.amount = -booking.amount"""

_ID_CHAIN_CTES = f"""
notices AS MATERIALIZED (
    SELECT old_id, new_id
    FROM (SELECT {typed("id", "old_id")} AS old_id, {typed("id", "new_id")} AS new_id, changed_at FROM id_changes)
    WHERE old_id >= 1 AND new_id >= 1
    QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY changed_at DESC, new_id DESC) = 1),
ways(old_id, reached, hops, seen) AS (
    SELECT old_id, new_id, 1::BIGINT, [old_id] FROM notices
    UNION ALL
    SELECT w.old_id, n.new_id, hops + 1, list_append(seen, reached)
    FROM ways w JOIN notices n ON n.old_id = w.reached WHERE NOT list_contains(seen, reached)),
chains AS (
    SELECT old_id, reached AS final_id, hops, reached IS NULL AS looped
    FROM notices LEFT JOIN (SELECT * FROM ways WHERE reached NOT IN (SELECT old_id FROM notices)) USING (old_id))"""

RESOLVE_ID_CHAINS = f"WITH RECURSIVE {_ID_CHAIN_CTES} SELECT * FROM chains"

RECONCILE_RENUMBERED = f"""WITH RECURSIVE {_ID_CHAIN_CTES}, {FEEDS},
translated AS (SELECT * FROM records LEFT JOIN chains ON old_id = if(side = 'a', id, NULL)),
{reconciliation_ctes("translated", pair_on="coalesce(a.final_id, a.id) = b.id")}
SELECT id_a, id_b, outcome, reason_column, if(a.key_issue IS NULL, coalesce(a.hops, 0), 0) AS hops FROM outcomes"""
