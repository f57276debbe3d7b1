"""Input tables for the queries, each stored as ``<name>.parquet`` in the data directory.

``source_txns`` is the book of record; ``feed_a`` and ``feed_b`` hold each side's records with their
``received_at``; ``feed_lines`` holds the raw lines of CSV deliveries; ``feed_corrections`` and
``id_changes`` hold subsequent change events; ``prior_reconciled`` and ``prior_quarantine`` are the
results of the previous run.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.labels import SIDES, TARGETS
from tieout.operators.frames import union_sides
from tieout.plans.publish import load_results
from tieout.session import concurrently
from tieout.sources.feeds import FeedPaths, write_feed
from tieout.sources.results import result_schema
from tieout.sources.scratch import new_scratch_path
from tieout.sources.warehouse import Warehouse
from tieout.spec import TRADES, Run, as_utc

# Queries default to the year-end run so that their results do not depend on the current time.
RUN = Run(as_utc("2025-01-01 00:00:00"))
SPEC = TRADES.at(RUN.started_at)

# Tables with a fixed schema. Others, such as the book of record, are read with their stored schema.
_RAW_TRADE_SCHEMA = ", ".join(f"{name} string" for name in TRADES.names)
SCHEMAS = {
    **{f"feed_{side}": f"{_RAW_TRADE_SCHEMA}, received_at timestamp" for side in SIDES},
    **{f"prior_{target}": result_schema(target, TRADES) for target in TARGETS},
    "feed_lines": "file_name string, line_no bigint, line_text string",
    "feed_corrections": f"correction_id bigint, side string, change_type string, {_RAW_TRADE_SCHEMA}, issued_at timestamp",
    "id_changes": "old_id string, new_id string, changed_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_a"), read_table(spark, data_dir, "feed_b")


def read_prior_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prior_reconciled"), read_table(
        spark, data_dir, "prior_quarantine"
    )


def read_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_sides(*read_feeds(spark, data_dir))


def export_feeds(spark: SparkSession, data_dir: str) -> FeedPaths:
    """Export both feeds to CSV, the input format of the file-based jobs."""
    paths = FeedPaths.under(new_scratch_path(spark, "feeds"))
    exports = zip(read_feeds(spark, data_dir), (paths.feed_a, paths.feed_b))
    concurrently(
        spark,
        *[
            partial(write_feed, feed_df.select(SPEC.names), path)
            for feed_df, path in exports
        ],
    )
    return paths


def export_source(spark: SparkSession, data_dir: str) -> str:
    """Export all columns of the book of record to CSV."""
    path = new_scratch_path(spark, "source")
    write_feed(read_table(spark, data_dir, "source_txns"), path)
    return path


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create empty result tables in a unique namespace."""
    warehouse = Warehouse(
        spark, f"tieout_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
    )
    warehouse.create_tables()
    return warehouse


def create_warehouse_with_prior_run(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with ``create_warehouse`` and publish the previous run to it."""
    warehouse = create_warehouse(spark)
    load_results(
        {target: table_path(data_dir, f"prior_{target}") for target in TARGETS},
        warehouse,
    )
    return warehouse
