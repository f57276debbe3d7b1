"""Turn a clean extract into a pair of test feeds with known differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tieout.fault_plan import TRADE_FAULTS, FaultPlan
from tieout.operators.faults import assign_faults, count_faults, inject_faults
from tieout.operators.frames import explode_structs, make_struct
from tieout.sources.feeds import FeedPaths, read_feed, write_and_read_feed, write_feed
from tieout.sources.manifest import read_manifest, write_manifest
from tieout.spec import TRADES, ReconSpec


def build_feeds(
    spark: SparkSession,
    source_path: str,
    paths: FeedPaths,
    plan: FaultPlan = TRADE_FAULTS,
    spec: ReconSpec = TRADES,
) -> DataFrame:
    """Write the unchanged source as feed A, a copy with injected faults as feed B, and the fault manifest.

    The source, which may be much wider, is parsed once: faults are counted while feed A is being written,
    and feed B is derived from feed A. The manifest is written last. Returns feed B with its ground truth
    columns, ``source_id`` and ``fault``, which are not written to the files.
    """
    source = read_feed(spark, source_path, spec.names, paths.multi_line)
    observation = Observation()
    count_exprs = [
        F.expr(f"count_if(fault = '{fault}') AS {fault}") for fault in plan.weights
    ]
    feed_a = write_and_read_feed(
        assign_faults(source, plan, spec)
        .observe(observation, *count_exprs)
        .select(spec.names),
        paths.feed_a,
    )
    labelled = inject_faults(feed_a, plan, spec)
    write_feed(labelled.select(spec.names), paths.feed_b)
    if paths.manifest:
        write_manifest(spark, paths.manifest, plan, observation.get)
    return labelled


def record_faults(
    source: DataFrame, manifest_path: str, plan: FaultPlan, spec: ReconSpec
) -> None:
    """Count the faults the plan assigns to a source, collecting one row per fault, and write the manifest."""
    fault_counts = dict(count_faults(source, plan, spec).collect())
    write_manifest(source.sparkSession, manifest_path, plan, fault_counts)


def manifest_report(
    spark: SparkSession, manifest_path: str, plan: FaultPlan
) -> DataFrame:
    """Read a stored manifest and return one row per fault and expected outcome."""
    fault_outcomes = [
        make_struct(fault=fault, outcome=outcome)
        for fault, outcomes in plan.outcomes.items()
        for outcome in outcomes
    ]
    return (
        read_manifest(spark, manifest_path)
        .select("*", explode_structs(fault_outcomes))
        .select(
            "fault",
            "outcome",
            F.expr("weights[fault] AS weight"),
            F.expr("coalesce(errors[fault], 0) AS fault_rows"),
            F.expr("coalesce(expected[outcome], 0) AS expected_rows"),
            F.col("rows").alias("source_rows"),
        )
    )
