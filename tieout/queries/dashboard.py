"""Dashboard views and metrics over the previous run's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import dashboard
from tieout.queries.tables import read_table


def pair_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair with its amount difference (SQL view ``fct_daily_reconciliation``)."""
    return dashboard.pair_exposure.offer(
        read_table(spark, data_dir, "prior_reconciled")
    )


def quarantine_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records formatted for the dashboard (SQL view ``fct_quarantine_exceptions``)."""
    return dashboard.quarantine_exceptions.offer(
        read_table(spark, data_dir, "prior_quarantine")
    )


def counterparty_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades, breaks by type, break rate and exposure per client (SQL view ``dim_counterparty_risk``)."""
    return dashboard.counterparty_risk.offer(pair_exposure(spark, data_dir))


def break_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breaks by type (SQL view ``v_break_type_distribution``)."""
    return dashboard.break_distribution.offer(counterparty_risk(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: trades, matches, breaks, break rate and total exposure."""
    return dashboard.compute_kpis(read_table(spark, data_dir, "prior_reconciled"))


def top_client_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by exposure, with their break rates."""
    return dashboard.top_exposures(counterparty_risk(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined records by reason and failing column."""
    return dashboard.quarantine_summary(quarantine_exceptions(spark, data_dir))
