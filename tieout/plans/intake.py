"""Ingestion jobs that land CSV deliveries and screen amounts for outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tieout.operators.deliveries import (
    parse_header_positions,
    parse_data_rows,
    find_rejected_files,
)
from tieout.operators.source_checks import find_amount_outliers, compute_merchant_limits
from tieout.session import concurrently
from tieout.sources.feeds import write_feed
from tieout.sources.parquet import store, write_parquet
from tieout.sources.scratch import materialize
from tieout.spec import TRADES, ReconSpec


def land_deliveries(
    lines: DataFrame, feed_path: str, rejects_path: str, spec: ReconSpec = TRADES
) -> DataFrame:
    """Overwrite one CSV feed with the valid deliveries, and list rejected files at ``rejects_path``.

    Returns the feed's rows with their source file and line.
    """
    headers = materialize(parse_header_positions(lines, spec.names), "headers")
    rows = parse_data_rows(lines, headers, spec.names)
    concurrently(
        lines.sparkSession,
        lambda: write_feed(rows.select(spec.names), feed_path),
        lambda: write_parquet(
            find_rejected_files(lines, headers, spec.names), rejects_path
        ),
    )
    return rows


def screen_amounts(
    feeds: DataFrame, source: DataFrame, limits_path: str, spec: ReconSpec
) -> DataFrame:
    """Write each merchant's amount limit, and return the rows of ``feeds`` (from ``union_sides``) that exceed it."""
    return find_amount_outliers(
        feeds, store(compute_merchant_limits(source, spec), limits_path), spec
    )
