"""DuckDB reference SQL for ``queries.dashboard``."""

from tieout.queries.tables_sql import PRIOR, format_each, to_utc_sql

_TYPES = ("amount", "date", "client", "card", "merchant", "multi")

# Cast the rate to DECIMAL via VARCHAR so that a double like 1.005 is rounded half up.
_METRICS_SQL = """count(*) AS total_trades, count(*) FILTER (status = 'MATCHED') AS matched_trades,
    count(*) FILTER (status <> 'MATCHED') AS total_breaks,
    round((total_breaks / nullif(total_trades, 0) * 100)::VARCHAR::DECIMAL(30,25), 2)::DOUBLE AS break_rate_pct,
    sum(break_amount_usd) AS total_exposure_usd"""


def client_risk(pairs_table: str) -> str:
    break_counts_sql = format_each(
        "count(*) FILTER (status = upper('{}_break')) AS {}_breaks", _TYPES
    )
    return f"SELECT client_id, {_METRICS_SQL}, {break_counts_sql} FROM {pairs_table} GROUP BY client_id"


PAIR_EXPOSURE = f"""WITH {PRIOR}
SELECT id AS trade_id, {format_each("{}_a, {}_b", ("date", "client_id", "card_id", "amount"))}, break_amount_usd,
       merchant_id_a, merchant_id_b, status AS reconciliation_status, run_id, loaded_at
FROM prior"""

QUARANTINE_EXCEPTIONS = f"""
SELECT id AS raw_trade_id, {format_each("{}_a, {}_b", ("date", "client_id", "amount"))},
       reason AS quarantine_reason, reason_column, run_id, {to_utc_sql("loaded_at")}
FROM prior_quarantine"""

COUNTERPARTY_RISK = f"WITH {PRIOR} {client_risk('prior')}"

BREAK_TYPE_DISTRIBUTION = " UNION ALL ".join(
    f"""SELECT '{kind.title()} Break' AS break_type, sum((status = '{kind.upper()}_BREAK')::INT)::BIGINT AS break_count
        FROM prior_reconciled"""
    for kind in _TYPES
)

DASHBOARD_KPIS = f"WITH {PRIOR} SELECT {_METRICS_SQL} FROM prior"

TOP_CLIENT_EXPOSURES = f"""WITH {PRIOR}
SELECT row_number() OVER (ORDER BY total_exposure_usd DESC, client_id NULLS LAST)::INT AS place,
       client_id, total_exposure_usd, total_trades, total_breaks, break_rate_pct
FROM ({client_risk("prior")}) QUALIFY place <= 10"""

QUARANTINE_SUMMARY = """
SELECT reason AS quarantine_reason, reason_column, count(*) AS row_count,
       row_count / (SELECT count(*) FROM prior_quarantine) AS share
FROM prior_quarantine GROUP BY reason, reason_column"""
