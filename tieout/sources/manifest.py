"""Read and write the manifest, a JSON object recording the injected faults and their expected outcomes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tieout.fault_plan import FaultPlan
from tieout.sources import files

MANIFEST_SCHEMA = """seed bigint, weights map<string,double>, rows bigint,
    errors map<string,bigint>, expected map<string,bigint>"""


def write_manifest(
    spark: SparkSession, path: str, plan: FaultPlan, rows_by_fault: Mapping[str, int]
) -> None:
    """Write the plan's seed and weights, row counts by fault, and expected row counts by outcome."""
    fault_counts = {fault: rows_by_fault.get(fault, 0) for fault in plan.outcomes}
    expected_outcomes = sorted(
        {
            outcome
            for fault, count in fault_counts.items()
            if count
            for outcome in plan.outcomes[fault]
        }
    )
    manifest = {
        "seed": plan.seed,
        "weights": plan.weights,
        "rows": sum(rows_by_fault.values()),
        "errors": fault_counts,
        "expected": {
            outcome: sum(
                count
                for fault, count in fault_counts.items()
                if outcome in plan.outcomes[fault]
            )
            for outcome in expected_outcomes
        },
    }
    files.write_json(spark, path, manifest)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest as a single-row DataFrame."""
    return spark.read.json(
        path, schema=MANIFEST_SCHEMA, multiLine=True, mode="FAILFAST"
    )


def read_expected_counts(spark: SparkSession, path: str | None) -> dict[str, int]:
    """Return expected row counts by outcome, or an empty dict if the manifest is missing or has no counts."""
    if path is None or not files.exists(spark, path):
        return {}
    return files.read_json(spark, path).get("expected") or {}
