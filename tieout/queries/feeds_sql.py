"""DuckDB SQL equivalents of ``queries.feeds``."""

from tieout.queries.tables_sql import (
    COLUMNS,
    FEEDS,
    FIELDS,
    OUTCOMES,
    SOURCE,
    format_each,
    issue_sql,
    is_valid_sql,
)

INGEST_CSV_DELIVERIES = f"""WITH
cells AS (
    SELECT file_name, line_no,
           [nullif(if(cell LIKE ',"%"', replace(cell[3:-2], '""', '"'), cell[2:]), '')
            FOR cell IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)')] AS cells
    FROM feed_lines WHERE line_text <> ''),
headers AS (SELECT file_name, [lower(name) FOR name IN cells] AS names FROM cells WHERE line_no = 1)
SELECT file_name, line_no, {format_each("cells[list_position(names, '{}')] AS {}", COLUMNS)}
FROM cells JOIN headers USING (file_name)
WHERE line_no > 1 AND list_has_all(names, {list(COLUMNS)})"""

VALIDATE_FEEDS = f"""WITH {OUTCOMES}
SELECT side, raw_id, {", ".join(COLUMNS)}, coalesce(key_issue, issue) AS reason,
       if(key_issue IS NULL, issue_column, 'id') || '_' || side AS reason_column, key_issue IS NULL AS pairable
FROM checked"""

FIELD_ISSUES = f"WITH {FEEDS} " + " UNION ALL ".join(
    f"""SELECT side, raw_id, '{column}' AS column_name, raw_{column} AS raw_value, {issue_sql(column)} AS issue,
               if(id_issue IS NULL, issue_column, 'id') = '{column}' AS is_first
        FROM records WHERE {issue_sql(column)} IS NOT NULL"""
    for column in COLUMNS
)

_NUMBERS = {
    column: f"{'epoch(date)::BIGINT' if column == 'date' else column}::DECIMAL(21,2)"
    for column in COLUMNS
}

PROFILE_FEEDS = f"WITH {FEEDS} " + " UNION ALL ".join(
    f"""SELECT side, '{column}' AS column_name, count(received_at) AS row_count,
               row_count - count(raw_{column}) AS null_values, count(raw_{column}) - count({column}) AS unparseable,
               count(*) FILTER (NOT ({is_valid_sql(column)})) AS out_of_domain, count(DISTINCT {column}) AS distinct_values,
               min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
               coalesce(max(length(raw_{column})), 0) AS max_length
        FROM (SELECT unnest(['a', 'b']) AS side) LEFT JOIN records USING (side) GROUP BY side"""
    for column, numeric_expr in _NUMBERS.items()
)

DUPLICATE_IDS = f"""WITH {OUTCOMES}
SELECT side, id, count(*) AS copies, count(DISTINCT raw_id) AS spellings,
       count(DISTINCT [{format_each("raw_{}", FIELDS)}]) AS versions, count(key_issue) AS flagged,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM checked WHERE {is_valid_sql("id")} GROUP BY ALL HAVING copies > 1"""

_PURCHASE_KEYS = "side, client_id, card_id, merchant_id, amount"

DOUBLE_BOOKINGS = f"""WITH {FEEDS},
paused AS (
    SELECT *, lag(date) OVER (PARTITION BY {_PURCHASE_KEYS} ORDER BY date) AS date_before,
           coalesce(date_diff('second', date_before, date) > 60, true) AS starts
    FROM records WHERE {is_valid_sql(*COLUMNS)})
SELECT {_PURCHASE_KEYS}, min(date) AS first_date, max(date) AS last_date, count(DISTINCT id) AS bookings,
       min(id) AS first_id, (amount * (bookings - 1))::DECIMAL(38,2) AS excess_usd
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY {_PURCHASE_KEYS} ORDER BY date) AS chain FROM paused)
GROUP BY {_PURCHASE_KEYS}, chain HAVING bookings > 1"""

DELIVERY_LATENESS = f"""WITH {FEEDS}
SELECT side, date::DATE AS trade_day, count(*) AS row_count, count(*) FILTER (seconds < 0) AS early_rows,
       count(*) FILTER (seconds > 86400) AS late_rows,
       list(seconds ORDER BY seconds)[(row_count + 1) // 2] AS median_lag,
       list(seconds ORDER BY seconds)[(95 * row_count + 99) // 100] AS p95_lag, max(seconds) AS max_lag
FROM (SELECT *, (floor(epoch(received_at)) - epoch(date))::BIGINT AS seconds FROM records WHERE {is_valid_sql("date")})
GROUP BY 1, 2"""

DELIVERY_OUTAGES = f"""WITH {FEEDS}, {SOURCE},
line AS (
    SELECT id, min(date) FILTER ({is_valid_sql("date")}) AS first_date, max(date) FILTER ({is_valid_sql("date")}) AS last_date,
           row_number() OVER (ORDER BY id) AS place
    FROM source WHERE {is_valid_sql("id")} GROUP BY id),
lost AS (
    SELECT *, place - row_number() OVER (PARTITION BY side ORDER BY id) AS stretch
    FROM (SELECT unnest(['a', 'b']) AS side, * FROM line) ANTI JOIN records USING (side, id))
SELECT side, min(id) AS first_id, max(id) AS last_id, count(*) AS lost_trades,
       min(first_date) AS first_date, max(last_date) AS last_date
FROM lost GROUP BY side, stretch HAVING lost_trades >= 5"""

CARD_OWNER_CONFLICTS = f"""WITH {FEEDS}, {SOURCE},
owners AS (
    SELECT card_id, client_id AS owner_id FROM source WHERE {is_valid_sql("card_id", "client_id")} GROUP BY card_id, client_id
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY count(*) DESC, client_id) = 1)
SELECT side, card_id, client_id, owner_id, count(*) AS row_count,
       sum(if({is_valid_sql("amount")}, abs(amount), 0.00)) AS gross_usd
FROM records LEFT JOIN owners USING (card_id)
WHERE {is_valid_sql("card_id", "client_id")} AND client_id IS DISTINCT FROM owner_id GROUP BY ALL"""

AMOUNT_OUTLIERS = f"""WITH {FEEDS}, {SOURCE},
limits AS (
    SELECT merchant_id, list(abs(amount) ORDER BY abs(amount)) AS sizes, sizes[(count(*) + 3) // 4] AS q1,
           sizes[(3 * count(*) + 3) // 4] AS q3, (q3 + 3 * (q3 - q1))::DECIMAL(12,2) AS limit_usd
    FROM source WHERE {is_valid_sql(*COLUMNS)} GROUP BY merchant_id HAVING count(*) >= 20)
SELECT side, raw_id, merchant_id, amount, limit_usd
FROM records JOIN limits USING (merchant_id) WHERE {is_valid_sql(*COLUMNS)} AND abs(amount) > limit_usd"""

RECONCILE_WITHOUT_IDS = f"""WITH {FEEDS}
SELECT date::DATE AS trade_day, client_id, card_id, merchant_id, amount,
       count(*) FILTER (side = 'a') AS rows_a, count(*) FILTER (side = 'b') AS rows_b,
       (amount * (rows_a - rows_b))::DECIMAL(38,2) AS surplus_usd
FROM records WHERE {is_valid_sql(*FIELDS)} GROUP BY 1, 2, 3, 4, 5 HAVING rows_a <> rows_b"""

CLIENT_POSITION_GAPS = f"""WITH {FEEDS},
days AS (
    SELECT client_id, date::DATE AS trade_day, {format_each("sum(if(side = '{}', amount, 0.00)) AS net_{}", "ab")}
    FROM records WHERE {is_valid_sql("date", "client_id", "amount")} GROUP BY ALL)
SELECT *, net_a - net_b AS gap_usd,
       sum(net_a - net_b) OVER (PARTITION BY client_id ORDER BY trade_day) AS running_gap_usd
FROM days"""
