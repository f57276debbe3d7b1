"""DuckDB SQL equivalents of ``queries.findings``."""

from tieout.queries.tables_sql import (
    FIELDS,
    OUTCOMES,
    SOURCE,
    differs_sql,
    format_each,
    is_valid_sql,
)

ORPHAN_TRADES = f"""WITH {OUTCOMES}
SELECT reason, o.raw_id AS raw_id, o.id AS id, o.date AS date, o.amount AS amount, other_rows,
       if(other_rows = 0, 'ABSENT', 'DUPLICATED') AS cause
FROM (SELECT *, (SELECT count(*) FROM records r WHERE r.side <> o.side AND r.id = o.id) AS other_rows
      FROM (SELECT reason, coalesce(a, b) AS o FROM outcomes WHERE reason LIKE 'MISSING%'))"""

_GAPS = {"date": "date_diff('second', a.date, b.date)", "amount": "b.amount - a.amount"}

FIELD_BREAKS = f"WITH {OUTCOMES} " + " UNION ALL ".join(
    f"""SELECT id_a, id_b, '{field}' AS field, outcome AS status, a.raw_{field} AS value_a,
               b.raw_{field} AS value_b, ({_GAPS.get(field, "NULL")})::DECIMAL(13,2) AS gap
        FROM outcomes WHERE target = 'reconciled' AND {differs_sql(field)}"""
    for field in FIELDS
)

OPEN_EXCEPTION_AGEING = f"""WITH {OUTCOMES}
SELECT outcome,
       CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band,
       count(*) AS row_count, max(age) AS oldest_days,
       sum(abs(CASE WHEN a.{is_valid_sql("amount")} THEN a.amount
                    WHEN b.{is_valid_sql("amount")} THEN b.amount ELSE 0.00 END)) AS gross_usd
FROM (SELECT *, DATE '2025-01-01' - least(a.received_at, b.received_at)::DATE AS age FROM outcomes)
WHERE outcome <> 'MATCHED' GROUP BY ALL"""

TOLERANCE_SWEEP = f"""WITH {OUTCOMES},
tried AS (
    SELECT date_tolerance::BIGINT AS date_tolerance, amount_tolerance::DECIMAL(12,2) AS amount_tolerance,
           abs(a.amount - b.amount) AS gap, (gap > amount_tolerance)::INT AS amount_off,
           (abs(epoch(a.date) - epoch(b.date)) > date_tolerance)::INT AS date_off,
           {format_each("(a.{} <> b.{})::INT", ("client_id", "card_id", "merchant_id"), " + ")} AS ids_off,
           amount_off + date_off + ids_off AS n
    FROM (SELECT unnest([0, 60, 300, 3600, 86400]) AS date_tolerance)
    JOIN (SELECT unnest([0.00, 0.01, 1.00, 10.00]) AS amount_tolerance) ON true
    LEFT JOIN outcomes ON target = 'reconciled')
SELECT date_tolerance, amount_tolerance, count(*) FILTER (n = 0) AS matched,
       count(*) FILTER (n = 1 AND date_off = 1) AS date_breaks,
       count(*) FILTER (n = 1 AND amount_off = 1) AS amount_breaks,
       count(*) FILTER (n = 1 AND ids_off = 1) AS id_breaks, count(*) FILTER (n > 1) AS multi_breaks,
       sum(if(n = 0, gap, 0.00)) AS waived_usd
FROM tried GROUP BY ALL"""

CONTROL_TOTALS = f"""WITH {OUTCOMES},
entries AS (
    SELECT side, 'input' AS stage, date, amount FROM records
    {format_each("UNION ALL SELECT {}.side, target, {}.date, {}.amount FROM outcomes WHERE {}.side IS NOT NULL", "ab", " ")})
SELECT side, CASE WHEN {is_valid_sql("date")} THEN date_trunc('month', date)::DATE END AS trade_month,
       count(*) FILTER (stage = 'input') AS input_rows, sum(if(stage = 'input', usd, 0.00)) AS input_usd,
       count(*) FILTER (stage = 'reconciled') AS reconciled_rows,
       sum(if(stage = 'reconciled', usd, 0.00)) AS reconciled_usd,
       count(*) FILTER (stage = 'quarantine') AS quarantined_rows,
       sum(if(stage = 'quarantine', usd, 0.00)) AS quarantined_usd,
       reconciled_rows + quarantined_rows - input_rows AS surplus_rows,
       reconciled_usd + quarantined_usd - input_usd AS surplus_usd
FROM (SELECT *, if({is_valid_sql("amount")}, amount, 0.00) AS usd FROM entries) GROUP BY 1, 2"""

_BOOKED_PAIRS = f"""{OUTCOMES}, {SOURCE},
booked AS MATERIALIZED (
    SELECT * FROM outcomes
    LEFT JOIN (SELECT source AS s FROM source QUALIFY count(*) OVER (PARTITION BY id) = 1) ON s.id = a.id
    WHERE target = 'reconciled')"""

THREE_WAY_ATTRIBUTION = f"WITH {_BOOKED_PAIRS} " + " UNION ALL ".join(
    f"""SELECT id_a, id_b, '{field}' AS field,
               CASE WHEN (s.{is_valid_sql(field)}) IS NOT TRUE THEN 'NO_SOURCE'
                    WHEN {differs_sql(field, b="s.{}")} THEN if({differs_sql(field, a="s.{}")}, 'BOTH_WRONG', 'A_WRONG')
                    ELSE if({differs_sql(field, a="s.{}")}, 'B_WRONG', 'UNDECIDED') END AS verdict,
               CASE WHEN verdict <> 'NO_SOURCE' THEN s.raw_{field} END AS source_value
        FROM booked WHERE {differs_sql(field)}""" for field in FIELDS
)

_ATTRIBUTE_VALUE_SELECTS = format_each(
    """SELECT '{}' AS attribute, nullif(s.{}, '') AS attribute_value, outcome <> 'MATCHED' AS broke,
              abs(a.amount - b.amount) AS gap FROM booked WHERE s.id IS NOT NULL""",
    ("channel", "category_code", "merchant_region"),
    " UNION ALL ",
)

BREAK_RATES_BY_ATTRIBUTE = f"""WITH {_BOOKED_PAIRS}, described AS ({_ATTRIBUTE_VALUE_SELECTS})
SELECT attribute, attribute_value, count(*) AS trades, count(*) FILTER (broke) AS breaks,
       sum(gap) AS exposure_usd, breaks / trades AS break_rate,
       break_rate / (SELECT nullif(count(*) FILTER (broke), 0) / count(*) FROM described) AS lift
FROM described GROUP BY 1, 2"""
