"""The four dashboard views and the metrics derived from them.

The views are defined in SQL, so that one definition serves both as a DataFrame operator and as a
catalog view that reflects later loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.measures import (
    BREAK_AMOUNT_SQL,
    ATTRIBUTED_CLIENT_SQL,
    TOTAL_TYPE,
)
from tieout.labels import MATCHED, QUARANTINE, RECONCILED

BREAK_TYPES = ("amount", "date", "client", "card", "merchant", "multi")

# Divide, then scale, in doubles: decimal arithmetic rounds some ties differently.
_BREAK_RATE_SQL = (
    "round(try_divide(total_breaks, total_trades) * 100, 2) AS break_rate_pct"
)


@dataclass(frozen=True)
class View:
    """A named SQL query over one table or view, referenced by the ``{rows}`` placeholder."""

    name: str
    reads: str
    query: str

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.sparkSession.sql(self.query, rows=rows)

    def offer(self, rows: DataFrame) -> DataFrame:
        """Run the query on ``rows``, register the result as a temp view under this view's name, and return it."""
        result = self(rows)
        result.createOrReplaceTempView(self.name)
        return result


pair_exposure = View(
    "fct_daily_reconciliation",
    RECONCILED,
    f"""SELECT id AS trade_id, date_a, date_b, client_id_a, client_id_b, card_id_a, card_id_b,
               amount_a, amount_b, {BREAK_AMOUNT_SQL} AS break_amount_usd, merchant_id_a, merchant_id_b,
               status AS reconciliation_status, run_id, loaded_at
        FROM {{rows}}""",
)

quarantine_exceptions = View(
    "fct_quarantine_exceptions",
    QUARANTINE,
    """SELECT id AS raw_trade_id, date_a, date_b, client_id_a, client_id_b, amount_a, amount_b,
              reason AS quarantine_reason, reason_column, run_id, loaded_at
       FROM {rows}""",
)

_COUNTED_STATUSES = {
    "matched_trades": MATCHED,
    **{f"{kind}_breaks": f"{kind.upper()}_BREAK" for kind in BREAK_TYPES},
}
_STATUS_COUNTS_SQL = ", ".join(
    f"count_if(reconciliation_status = '{status}') AS {name}"
    for name, status in _COUNTED_STATUSES.items()
)

counterparty_risk = View(
    "dim_counterparty_risk",
    pair_exposure.name,
    f"""WITH clients AS (
            SELECT {ATTRIBUTED_CLIENT_SQL} AS client_id, count(*) AS total_trades, {_STATUS_COUNTS_SQL},
                   CAST(sum(break_amount_usd) AS {TOTAL_TYPE}) AS total_exposure_usd
            FROM {{rows}} GROUP BY ALL
        )
        SELECT client_id, total_trades, matched_trades, total_breaks, {_BREAK_RATE_SQL}, total_exposure_usd,
               {", ".join(f"{kind}_breaks" for kind in BREAK_TYPES)}
        FROM (SELECT *, total_trades - matched_trades AS total_breaks FROM clients)""",
)

_TYPE_TOTALS_SQL = ", ".join(
    f"sum({kind}_breaks) AS `{kind.title()} Break`" for kind in BREAK_TYPES
)

break_distribution = View(
    "v_break_type_distribution",
    counterparty_risk.name,
    f"""SELECT break_type, break_count
        FROM (SELECT {_TYPE_TOTALS_SQL} FROM {{rows}})
        UNPIVOT INCLUDE NULLS (
            break_count FOR break_type IN ({", ".join(f"`{kind.title()} Break`" for kind in BREAK_TYPES)})
        )""",
)

# In dependency order: each view reads a result table or an earlier view.
VIEWS = (pair_exposure, quarantine_exceptions, counterparty_risk, break_distribution)


def register_temp_views(reconciled: DataFrame, quarantine: DataFrame) -> None:
    """Register all views as temp views over the two result tables. No warehouse is required."""
    sources = {RECONCILED: reconciled, QUARANTINE: quarantine}
    for view in VIEWS:
        sources[view.name] = view.offer(sources[view.reads])


def compute_kpis(reconciled: DataFrame) -> DataFrame:
    """Return a single row of KPIs. Break rate and exposure are null for an empty table."""
    totals = reconciled.selectExpr(
        "count(*) AS total_trades",
        f"count_if(status = '{MATCHED}') AS matched_trades",
        f"count_if(status <> '{MATCHED}') AS total_breaks",
        f"CAST(sum({BREAK_AMOUNT_SQL}) AS {TOTAL_TYPE}) AS total_exposure_usd",
    )
    return totals.selectExpr(
        "total_trades",
        "matched_trades",
        "total_breaks",
        _BREAK_RATE_SQL,
        "total_exposure_usd",
    )


def top_exposures(risk_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` clients in ``counterparty_risk`` by exposure, breaking ties by the lowest id."""
    sort_order = (F.desc("total_exposure_usd"), F.asc_nulls_last("client_id"))
    top_clients = risk_df.orderBy(*sort_order).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("place")
    return top_clients.select(
        rank,
        "client_id",
        "total_exposure_usd",
        "total_trades",
        "total_breaks",
        "break_rate_pct",
    )


def quarantine_summary(exceptions: DataFrame) -> DataFrame:
    """Count ``quarantine_exceptions`` rows by reason and column, with each group's share of the total."""
    counts = exceptions.groupBy("quarantine_reason", "reason_column").agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn(
        "share", F.col("row_count") / exceptions.select(F.count("*")).scalar()
    )
