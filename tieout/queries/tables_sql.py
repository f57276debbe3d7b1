"""Shared DuckDB SQL fragments for parsing values and reconciling feeds.

The rules are reimplemented here without any library code, so that they serve as an independent test oracle.
"""

from __future__ import annotations

from collections.abc import Iterable

FIELDS = ("date", "client_id", "card_id", "amount", "merchant_id")
COLUMNS = ("id", *FIELDS)

# The valid range of each column at the time of the year-end run.
RANGES = {
    "id": ">= 1",
    "date": "BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2025-01-01'",
    "client_id": "BETWEEN 0 AND 1998",
    "card_id": "BETWEEN 0 AND 6144",
    "amount": "BETWEEN -50000 AND 50000",
    "merchant_id": "BETWEEN 0 AND 100342",
}

# Mismatch predicate for each field; {a} and {b} are placeholders for the two values.
DIFFERENCES = {
    "date": "abs(floor(epoch({a})) - floor(epoch({b}))) > 60",
    "client_id": "{a} <> {b}",
    "card_id": "{a} <> {b}",
    "amount": "abs({a} - {b}) > 0.01",
    "merchant_id": "{a} <> {b}",
}


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    return separator.join(template.replace("{}", name) for name in names)


def typed(column: str, raw_expr: str) -> str:
    if column == "date":
        pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        cast_expr = f"TRY_CAST({raw_expr} AS TIMESTAMP)"
    elif column == "amount":
        pattern = r"\$?[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*"
        cleaned_expr = f"regexp_replace({raw_expr}, '[$[:space:]]', '', 'g')"
        cast_expr = f"TRY_CAST(if(TRY_CAST({cleaned_expr} AS DOUBLE) = 0, '0', {cleaned_expr}) AS DECIMAL(12,2))"
    else:
        pattern = r"[[:space:]]*[+-]?\d+[[:space:]]*"
        cast_expr = (
            f"TRY_CAST(regexp_replace({raw_expr}, '[[:space:]]', '', 'g') AS BIGINT)"
        )
    return f"CASE WHEN regexp_full_match({raw_expr}, '{pattern}') THEN {cast_expr} END"


def issue_sql(column: str, suffix: str = "", ranges: dict[str, str] = RANGES) -> str:
    name = column + suffix
    return f"""CASE WHEN raw_{name} IS NULL THEN 'NULL_VALUE' WHEN {name} IS NULL THEN 'UNPARSEABLE'
        WHEN NOT ({name} {ranges[column]}) THEN 'OUT_OF_DOMAIN' END"""


def first_issue_sql(
    columns: Iterable[str],
    suffixes: Iterable[str] = ("",),
    ranges: dict[str, str] = RANGES,
) -> str:
    """Build the ``issue`` and ``issue_column`` expressions for the first validation failure."""
    issues = {
        column + suffix: issue_sql(column, suffix, ranges)
        for suffix in suffixes
        for column in columns
    }
    when_clauses = " ".join(
        f"WHEN {issue_expr} IS NOT NULL THEN '{name}'"
        for name, issue_expr in issues.items()
    )
    return f"coalesce({', '.join(issues.values())}) AS issue, CASE {when_clauses} END AS issue_column"


def is_valid_sql(*columns: str) -> str:
    return " AND ".join(f"{column} {RANGES[column]}" for column in columns)


def differs_sql(
    field: str,
    a: str = "a.{}",
    b: str = "b.{}",
    differences: dict[str, str] = DIFFERENCES,
) -> str:
    return f"({differences[field].format(a=a.format(field), b=b.format(field))})"


def status_sql(
    a: str = "a.{}", b: str = "b.{}", differences: dict[str, str] = DIFFERENCES
) -> str:
    predicates = {
        field.removesuffix("_id").upper(): differs_sql(field, a, b, differences)
        for field in differences
    }
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{kind}_BREAK'"
        for kind, predicate in predicates.items()
    )
    return f"CASE WHEN {format_each('{}::INT', predicates.values(), ' + ')} > 1 THEN 'MULTI_BREAK' {when_clauses} ELSE 'MATCHED' END"


def to_utc_sql(column: str) -> str:
    """Build SQL that converts a column to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column})) AS {column}"


def parsed(table: str, ranges: dict[str, str] = RANGES) -> str:
    """Build a query over ``table`` with raw and typed values, ``id_issue`` and the first field validation failure."""
    raw_query = f"SELECT * EXCLUDE ({', '.join(COLUMNS)}), {format_each("nullif({}, '') AS raw_{}", COLUMNS)} FROM {table}"
    typed_columns = ", ".join(
        f"{typed(column, f'raw_{column}')} AS {column}" for column in COLUMNS
    )
    fields = [column for column in ranges if column != "id"]
    return f"""SELECT *, {issue_sql("id")} AS id_issue, {first_issue_sql(fields, ranges=ranges)}
        FROM (SELECT *, {typed_columns} FROM ({raw_query}))"""


def reconciliation_ctes(
    table: str,
    copies_by: str = "raw_id",
    pair_on: str = "a.id = b.id",
    differences: dict[str, str] = DIFFERENCES,
) -> str:
    """Build the ``checked`` and ``outcomes`` CTEs; the latter holds each side's full row as structs ``a`` and ``b``."""
    return f"""
checked AS MATERIALIZED (
    SELECT *, coalesce(id_issue, CASE WHEN count(*) OVER (PARTITION BY side, {copies_by}) > 1
                                      THEN 'DUPLICATE_ID' END) AS key_issue
    FROM {table}),
met AS (
    SELECT a, b
    FROM (SELECT c AS a FROM checked c WHERE side = 'a' AND key_issue IS NULL)
    FULL JOIN (SELECT c AS b FROM checked c WHERE side = 'b' AND key_issue IS NULL) ON {pair_on}
    UNION ALL SELECT c, NULL FROM checked c WHERE side = 'a' AND key_issue IS NOT NULL
    UNION ALL SELECT NULL, c FROM checked c WHERE side = 'b' AND key_issue IS NOT NULL),
outcomes AS MATERIALIZED (
    SELECT a, b, a.raw_id AS id_a, b.raw_id AS id_b,
           coalesce(a.key_issue, b.key_issue,
                    CASE WHEN a.side IS NULL THEN 'MISSING_IN_A' WHEN b.side IS NULL THEN 'MISSING_IN_B' END,
                    a.issue, b.issue) AS reason,
           if(reason IS NULL, 'reconciled', 'quarantine') AS target,
           coalesce(reason, {status_sql(differences=differences)}) AS outcome,
           CASE WHEN a.key_issue IS NOT NULL THEN 'id_a' WHEN b.key_issue IS NOT NULL THEN 'id_b'
                WHEN reason NOT LIKE 'MISSING%' THEN coalesce(a.issue_column || '_a', b.issue_column || '_b')
           END AS reason_column
    FROM met)"""


FEEDS = f"""
feeds AS (
    SELECT * REPLACE ({to_utc_sql("received_at")})
    FROM (SELECT 'a' AS side, * FROM feed_a UNION ALL SELECT 'b', * FROM feed_b)),
records AS MATERIALIZED ({parsed("feeds")})"""

SOURCE = f"source AS MATERIALIZED ({parsed('source_txns')})"

OUTCOMES = f"{FEEDS}, {reconciliation_ctes('records')}"

PRIOR = f"""
prior AS (
    SELECT * REPLACE ({to_utc_sql("date_a")}, {to_utc_sql("date_b")}, {to_utc_sql("loaded_at")}),
           abs(coalesce(amount_a, 0.00) - coalesce(amount_b, 0.00))::DECIMAL(13,2) AS break_amount_usd,
           coalesce(client_id_a, client_id_b) AS client_id, status <> 'MATCHED' AS broke
    FROM prior_reconciled)"""

LEDGER_COLUMNS = "id_a, id_b, target, outcome, reason_column"
RUN_METADATA_COLUMNS = (
    "'20250101T000000Z' AS run_id, TIMESTAMP '2025-01-01' AS loaded_at"
)
