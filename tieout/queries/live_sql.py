"""DuckDB SQL batch equivalents of ``queries.live``, computing the final results from the full tables."""

from tieout.queries.tables_sql import (
    COLUMNS,
    FEEDS,
    PRIOR,
    format_each,
    status_sql,
    is_valid_sql,
)

_RAW_COLUMNS = format_each("raw_{}", COLUMNS)

STREAM_VALIDATE_FEED = f"""WITH {FEEDS}
SELECT raw_id, received_at, if({is_valid_sql(*COLUMNS)}, 'accepted', 'quarantine') AS target,
       coalesce(id_issue, issue) AS reason, if(id_issue IS NULL, issue_column, 'id') || '_b' AS reason_column,
       CASE WHEN reason IS NULL THEN amount END AS amount
FROM records WHERE side = 'b'"""

STREAM_DROP_REDELIVERIES = f"""WITH {FEEDS},
paused AS (
    SELECT *, coalesce(received_at >= lag(received_at) OVER (PARTITION BY {_RAW_COLUMNS} ORDER BY received_at)
                                      + INTERVAL 24 HOURS, true) AS starts
    FROM records WHERE side = 'b')
SELECT {format_each("raw_{} AS {}", COLUMNS)}, min(received_at) AS first_received, count(*) AS copies
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY {_RAW_COLUMNS} ORDER BY received_at) AS delivery FROM paused)
GROUP BY {_RAW_COLUMNS}, delivery"""

STREAM_MATCH_WITHIN_DEADLINE = f"""WITH {FEEDS}, usable AS (SELECT * FROM records WHERE {is_valid_sql(*COLUMNS)})
SELECT coalesce(a.id, b.id) AS id, a.received_at AS received_a, b.received_at AS received_b,
       CASE WHEN a.id IS NULL THEN 'MISSING_IN_A' WHEN b.id IS NULL THEN 'MISSING_IN_B' ELSE {status_sql()} END AS outcome
FROM (SELECT * FROM usable WHERE side = 'a') a FULL JOIN (SELECT * FROM usable WHERE side = 'b') b
  ON a.id = b.id AND b.received_at BETWEEN a.received_at - INTERVAL 24 HOURS AND a.received_at + INTERVAL 24 HOURS"""

STREAM_FEED_HEALTH = f"""WITH {FEEDS}
SELECT side, time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(hours_before) AS period_start, count(*) AS row_count,
       count(*) FILTER (reason = 'NULL_VALUE') AS null_values, count(*) FILTER (reason = 'UNPARSEABLE') AS unparseable,
       count(*) FILTER (reason = 'OUT_OF_DOMAIN') AS out_of_domain, count(reason) / count(*) AS invalid_share
FROM (SELECT *, coalesce(id_issue, issue) AS reason, unnest([0, 6, 12, 18]) AS hours_before FROM records)
GROUP BY ALL"""

STREAM_COUNTERPARTY_RISK = f"""WITH {PRIOR}
SELECT client_id, date_trunc('month', date_a)::DATE AS trade_month, count(*) AS total_trades,
       count(*) FILTER (broke) AS total_breaks, sum(break_amount_usd) AS total_exposure_usd,
       max(break_amount_usd) AS largest_gap_usd
FROM prior GROUP BY ALL"""
