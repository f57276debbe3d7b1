"""DuckDB reference SQL for ``queries.breaks``."""

from tieout.queries.tables_sql import PRIOR

DAILY_BREAK_TREND = f"""WITH {PRIOR},
days AS (
    SELECT coalesce(date_a, date_b)::DATE AS trade_day, count(*) AS trades, count(*) FILTER (broke) AS breaks,
           sum(break_amount_usd) AS exposure_usd
    FROM prior WHERE trade_day IS NOT NULL GROUP BY ALL)
SELECT *, breaks / trades AS break_rate, sum(breaks) OVER past / sum(trades) OVER past AS baseline_rate,
       coalesce(breaks * sum(trades) OVER past > 2 * trades * sum(breaks) OVER past, false) AS spike
FROM days
WINDOW past AS (ORDER BY trade_day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

BREAK_PATTERNS = f"""WITH {PRIOR},
spelled AS (
    SELECT *, printf('%012d', abs(amount_a * 100)::BIGINT) AS x, printf('%012d', abs(amount_b * 100)::BIGINT) AS y,
           (floor(epoch(date_b)) - floor(epoch(date_a)))::BIGINT AS seconds
    FROM prior)
SELECT id, 'amount' AS field,
       CASE WHEN amount_a = -amount_b THEN 'SIGN_FLIP'
            WHEN amount_a IN (10 * amount_b, 100 * amount_b) OR amount_b IN (10 * amount_a, 100 * amount_a)
            THEN 'DECIMAL_SHIFT'
            WHEN sign(amount_a) = sign(amount_b)
                 AND list_contains([x[:i - 1] || x[i + 1] || x[i] || x[i + 2:] FOR i IN range(1, 12)], y)
            THEN 'DIGIT_SWAP' ELSE 'OTHER' END AS pattern,
       (amount_b - amount_a)::DECIMAL(18,2) AS gap
FROM spelled WHERE abs(amount_b - amount_a) > 0.01
UNION ALL
SELECT id, 'date', CASE WHEN seconds % 86400 = 0 THEN 'WHOLE_DAYS' WHEN seconds % 3600 = 0 THEN 'WHOLE_HOURS'
                        ELSE 'OTHER' END, seconds::DECIMAL(18,2)
FROM spelled WHERE abs(seconds) > 60"""

EXPOSURE_CUBE = f"""WITH {PRIOR}
SELECT grouping(trade_month) = 1 AS all_months, grouping(client_id) = 1 AS all_clients,
       grouping(status) = 1 AS all_statuses, trade_month, client_id, status, count(*) AS trades,
       count(*) FILTER (broke) AS breaks, sum(break_amount_usd) AS exposure_usd,
       sum(coalesce(amount_a, 0.00) - coalesce(amount_b, 0.00)) AS net_usd
FROM (SELECT *, date_trunc('month', date_a)::DATE AS trade_month FROM prior)
GROUP BY CUBE (trade_month, client_id, status) HAVING trades > 0"""

EXPOSURE_CONCENTRATION = f"""WITH {PRIOR}
SELECT id AS trade_id, break_amount_usd, rank() OVER larger AS place,
       sum(break_amount_usd) OVER larger AS cumulative_usd,
       cumulative_usd::DOUBLE / (sum(break_amount_usd) OVER ())::DOUBLE AS cumulative_share
FROM prior WHERE break_amount_usd > 0 WINDOW larger AS (ORDER BY break_amount_usd DESC)"""

CLIENT_BREAK_WORKLIST = f"""WITH {PRIOR}
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY break_amount_usd DESC, id, status)::INT AS place,
       id AS trade_id, status, break_amount_usd, count(*) OVER (PARTITION BY client_id) AS open_breaks
FROM prior WHERE broke QUALIFY place <= 5"""

CARD_BREAK_STREAKS = f"""WITH {PRIOR},
lined AS (
    SELECT *, row_number() OVER (PARTITION BY card_id_a ORDER BY date_a, id, broke) AS place,
           count(*) OVER (PARTITION BY card_id_a) AS places
    FROM prior WHERE card_id_a IS NOT NULL AND date_a IS NOT NULL)
SELECT card_id_a AS card_id, row_number() OVER (PARTITION BY card_id_a ORDER BY stretch) AS streak_no,
       min(date_a) AS first_date, max(date_a) AS last_date, count(*) AS breaks,
       sum(break_amount_usd) AS exposure_usd, bool_or(place = places) AS ongoing
FROM (SELECT *, place - row_number() OVER (PARTITION BY card_id_a ORDER BY place) AS stretch FROM lined WHERE broke)
GROUP BY card_id_a, stretch HAVING breaks >= 3"""

MERCHANT_ALIAS_GROUPS = """WITH RECURSIVE
links AS (
    SELECT merchant_id, other
    FROM (SELECT id, merchant_id_a AS merchant_id, merchant_id_b AS other FROM prior_reconciled
          UNION SELECT id, merchant_id_b, merchant_id_a FROM prior_reconciled)
    WHERE merchant_id <> other GROUP BY ALL HAVING count(*) >= 2),
reach(merchant_id, reached) AS (
    SELECT merchant_id, merchant_id FROM links
    UNION SELECT r.merchant_id, l.other FROM reach r JOIN links l ON l.merchant_id = r.reached)
SELECT merchant_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.merchant_id = reach.merchant_id) AS links
FROM reach GROUP BY merchant_id"""
