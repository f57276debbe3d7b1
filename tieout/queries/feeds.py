"""Data quality checks on the feeds before records are paired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import balances, feed_quality, source_checks, validation
from tieout.plans.intake import land_deliveries, screen_amounts
from tieout.queries.tables import SPEC, read_both_sides, read_table
from tieout.sources.scratch import new_scratch_path
from tieout.spec import ReconSpec


def ingest_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files with differing headers into one feed, rejecting files missing a required column."""
    output_dir = new_scratch_path(spark, "deliveries")
    return land_deliveries(
        read_table(spark, data_dir, "feed_lines"),
        f"{output_dir}/feed",
        f"{output_dir}/rejected_files",
    )


def validate_feeds(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Return every row with typed values, its first validation issue and whether it can be paired."""
    return validation.validate_feeds(read_both_sides(spark, data_dir), spec)


def field_issues(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """List every invalid value, so the sender can fix all issues in its feed at once."""
    return feed_quality.find_field_issues(read_both_sides(spark, data_dir), spec)


def profile_feeds(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Profile each column of each feed with issue counts, distinct counts and min/max values."""
    return feed_quality.profile_feeds(read_both_sides(spark, data_dir), spec)


def duplicate_ids(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Find duplicate ids, distinguishing exact resends from conflicting versions and id formatting variants."""
    return feed_quality.find_duplicate_ids(read_both_sides(spark, data_dir), spec)


def double_bookings(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Find purchases booked more than once under different ids."""
    return feed_quality.find_double_bookings(read_both_sides(spark, data_dir), spec)


def delivery_lateness(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Measure delivery latency per side and trade day, to help choose how long to wait for a counterpart."""
    return feed_quality.delivery_lateness(read_both_sides(spark, data_dir), spec)


def delivery_outages(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Find runs of consecutive book-of-record trades missing from a feed, so each can be requested as one range."""
    source_df = read_table(spark, data_dir, "source_txns")
    return source_checks.find_delivery_outages(
        read_both_sides(spark, data_dir), source_df, spec
    )


def card_owner_conflicts(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Find cards booked to a client other than their owner in the book of record."""
    source_df = read_table(spark, data_dir, "source_txns")
    return source_checks.find_card_owner_conflicts(
        read_both_sides(spark, data_dir), source_df, spec
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Find amounts far above the merchant's typical range, which are likely data entry errors."""
    source_df = read_table(spark, data_dir, "source_txns")
    return screen_amounts(
        read_both_sides(spark, data_dir),
        source_df,
        new_scratch_path(spark, "merchant-limits"),
        spec,
    )


def reconcile_without_ids(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Compare the feeds by field values alone, for when they share no reliable id to join on."""
    return balances.content_differences(read_both_sides(spark, data_dir), spec)


def client_position_gaps(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Return each client's daily net amount per side, with the daily and cumulative differences."""
    return balances.position_gaps(read_both_sides(spark, data_dir), spec)
