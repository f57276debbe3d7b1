"""Model-based queries for break risk scoring, record linkage, client segmentation and spec inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.models import break_risk, linkage, segments, spec_suggestion
from tieout.queries.tables import SPEC, read_feeds, read_table
from tieout.sources.scratch import new_scratch_path
from tieout.spec import ReconSpec, as_utc

# The last two months before the run are held out to test the linkage model.
LINKAGE_TEST_FROM = as_utc("2024-11-01")


def break_risk_model(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Train on the previous run and return each new feed A record's break probability and actual outcome."""
    feed_a, feed_b = read_feeds(spark, data_dir)
    model = break_risk.break_scorecard(new_scratch_path(spark, "break-model"), spec)
    break_risk.train_break_risk(
        read_table(spark, data_dir, "prior_reconciled"), model, spec
    )
    scores_df = break_risk.score_break_risk(feed_a, model, spec)
    return break_risk.with_actual_breaks(scores_df, feed_b, spec)


def record_linkage_model(
    spark: SparkSession, data_dir: str, spec: ReconSpec = SPEC
) -> DataFrame:
    """Estimate the probability that records with the same card and nearby timestamps are the same trade."""
    candidates_df = linkage.linkage_candidates(
        *read_feeds(spark, data_dir), spec, LINKAGE_TEST_FROM
    )
    return linkage.link_records(
        candidates_df,
        linkage.linkage_scorecard(new_scratch_path(spark, "linkage-model"), spec),
    )


def client_break_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into four segments by their break types, so remediation can be planned per segment."""
    return segments.client_segments(read_table(spark, data_dir, "prior_reconciled"))


def suggest_spec_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a join key, formats, valid ranges and tolerances inferred from the feed data."""
    return spec_suggestion.suggestion_report(
        spark, spec_suggestion.suggest_fields(*read_feeds(spark, data_dir))
    )
