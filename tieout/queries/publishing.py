"""Queries that load results into the warehouse, resume a run and audit the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.labels import LABEL_COLUMN, QUARANTINE, TARGETS
from tieout.operators.dashboard import counterparty_risk
from tieout.operators.frames import union_all
from tieout.plans.full_run import FullRun
from tieout.plans.publish import audit_tables, create_views, published_rows
from tieout.plans.scheduled_run import ScheduledRun
from tieout.queries.tables import (
    RUN,
    SPEC,
    export_feeds,
    create_warehouse,
    read_both_sides,
    read_prior_results,
    read_table,
    create_warehouse_with_prior_run,
)
from tieout.sources.scratch import materialize, new_scratch_path
from tieout.sources.warehouse import Warehouse


def load_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous run into a new warehouse and return row counts by table, month and outcome."""
    return _count_published_rows(
        create_warehouse_with_prior_run(spark, data_dir), "trade_month"
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run between its two table loads and return published row counts before and after resuming it."""
    warehouse = create_warehouse_with_prior_run(spark, data_dir)
    run = FullRun(
        new_scratch_path(spark, "run"), export_feeds(spark, data_dir), warehouse
    )
    run.execute(RUN, through="load_reconciled")
    stopped_counts_df = materialize(
        _count_published_rows(warehouse, "run_id").selectExpr(
            "'stopped' AS moment", "*"
        ),
        "stock",
    )
    run.execute()
    return stopped_counts_df.unionByName(
        _count_published_rows(warehouse, "run_id").selectExpr(
            "'resumed' AS moment", "*"
        )
    )


def refresh_dashboard_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile and publish the CSV feeds, then read client risk through views created before the run."""
    warehouse = create_warehouse(spark)
    create_views(warehouse)
    FullRun(
        new_scratch_path(spark, "run"), export_feeds(spark, data_dir), warehouse
    ).execute(RUN)
    return warehouse.table(counterparty_risk.name)


def reconcile_against_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the corrected feeds against the previous run, merge in the results and return the published rows."""
    warehouse = create_warehouse_with_prior_run(spark, data_dir)
    corrections_df = read_table(spark, data_dir, "feed_corrections")
    ScheduledRun(new_scratch_path(spark, "run"), warehouse, RUN).execute(
        read_both_sides(spark, data_dir), corrections_df
    )

    def select_outcomes(target: str) -> DataFrame:
        reason_column_expr = (
            "reason_column" if target == QUARANTINE else "string(NULL) AS reason_column"
        )
        columns = [
            f"'{target}' AS table_name",
            "string(id) AS id",
            f"{LABEL_COLUMN[target]} AS outcome",
            reason_column_expr,
        ]
        return warehouse.table(target).selectExpr(*columns, "run_id")

    return union_all(map(select_outcomes, TARGETS))


def audit_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run eight data quality tests on the previous run's tables and store the failing rows for inspection."""
    return audit_tables(
        *read_prior_results(spark, data_dir),
        SPEC,
        new_scratch_path(spark, "failed-tests"),
    )


def _count_published_rows(warehouse: Warehouse, group_column: str) -> DataFrame:
    return (
        published_rows(warehouse)
        .groupBy("table_name", group_column, "outcome")
        .agg(F.count("*").alias("row_count"))
    )
