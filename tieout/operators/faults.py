"""Inject labelled faults into a table, so that a reconciliation can be scored against ground truth.

Injection is a single projection with no shuffle. Every random draw is a hash of the seed and the
row's key, so a row's label can be recomputed from its key alone, without a join or a cache.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.fault_plan import NO_FAULT, Fault, FaultPlan
from tieout.functions.draws import uniform
from tieout.functions.mutations import MutationInput
from tieout.functions.values import parse
from tieout.operators.reconciliation import reconcile
from tieout.operators.validation import empty_as_null
from tieout.spec import ReconSpec, require_columns


def with_sampled_fault(df: DataFrame, plan: FaultPlan) -> DataFrame:
    """Add a ``fault`` per ``source_id`` by comparing a uniform [0, 1) draw with the plan's cumulative weights."""
    cumulative_weights = zip(plan.weights, accumulate(plan.weights.values()))
    when_clauses = " ".join(
        f"WHEN fault_draw < {threshold}D THEN '{fault}'"
        for fault, threshold in cumulative_weights
    )
    draws_df = df.withColumn("fault_draw", uniform(plan.seed, "fault", "source_id"))
    return draws_df.selectExpr(
        *df.columns, f"CASE {when_clauses} ELSE '{NO_FAULT}' END AS fault"
    )


def build_clean_feed(source: DataFrame, spec: ReconSpec) -> DataFrame:
    """Select the source's key as ``source_id``, followed by the spec's columns with no faults applied."""
    require_columns(source.columns, spec.names)
    return empty_as_null(
        source.selectExpr(f"{spec.key.name} AS source_id", *spec.names)
    )


def assign_faults(source: DataFrame, plan: FaultPlan, spec: ReconSpec) -> DataFrame:
    """Return the output of ``build_clean_feed`` with each row's sampled ``fault`` label."""
    return with_sampled_fault(build_clean_feed(source, spec), plan)


def inject_faults(source: DataFrame, plan: FaultPlan, spec: ReconSpec) -> DataFrame:
    """Return ``source_id``, ``fault`` and the spec's columns with the fault applied, omitting dropped rows."""
    require_columns(spec.names, [fault.column for fault in plan.faults if fault.column])
    labelled_df = assign_faults(source, plan, spec)
    dtypes = dict(labelled_df.dtypes)
    fault_label = F.col("fault")
    faults_by_column = {
        name: [fault for fault in plan.faults if fault.column == name]
        for name in (*spec.names, None)
    }

    def has_any_fault(faults: Sequence[Fault]) -> Column:
        return fault_label.isin([fault.name for fault in faults])

    def parse_column(name: str) -> Column:
        """Return the typed value. Strings are parsed only in rows where a fault mutates this column."""
        value = parse(spec[name], name, dtypes[name])
        return (
            F.when(has_any_fault(faults_by_column[name]), value)
            if dtypes[name] == "string"
            else value
        )

    def mutate_column(name: str) -> Column:
        cell = MutationInput(
            spec[name],
            dtypes[name],
            *map(F.col, (name, f"{name}_typed", "size_draw", "direction_draw")),
        )
        value = cell.unchanged
        for fault in faults_by_column[name]:
            value = F.when(fault_label == fault.name, fault.mutation(cell)).otherwise(
                value
            )
        return value.alias(name)

    draws = {
        f"{purpose}_draw": uniform(plan.seed, purpose, "source_id")
        for purpose in ("size", "direction")
    }
    retained_df = labelled_df.filter(~has_any_fault(faults_by_column[None]))
    prepared_df = retained_df.withColumns(
        {**draws, **{f"{name}_typed": parse_column(name) for name in spec.names}}
    )
    return prepared_df.select("source_id", "fault", *map(mutate_column, spec.names))


def count_faults(source: DataFrame, plan: FaultPlan, spec: ReconSpec) -> DataFrame:
    """Count the source rows assigned to each ``fault``, without applying any mutations."""
    return assign_faults(source, plan, spec).groupBy("fault").count()


def detect_faults(source: DataFrame, plan: FaultPlan, spec: ReconSpec) -> DataFrame:
    """Reconcile the source against a copy with injected faults, and attribute each result row to a fault.

    The reconciliation never sees the labels; it only passes through an opaque ``source_id``. Each result
    row is attributed to the source row of its A side, or of its B side if A is missing.
    """
    faulty_feed = inject_faults(source, plan, spec).drop("fault")
    outcomes = reconcile(
        build_clean_feed(source, spec), faulty_feed, spec, keep=["source_id"]
    )
    attributed_df = outcomes.selectExpr(
        "IF(in_a, source_id_a, source_id_b) AS source_id", "outcome", "reason_column"
    )
    return with_sampled_fault(attributed_df, plan).select(
        "source_id", "fault", "outcome", "reason_column"
    )


def detection_matrix(detections: DataFrame, plan: FaultPlan) -> DataFrame:
    """Count ``detect_faults`` rows by fault, outcome and column, and flag the expected combinations."""
    expected = [
        f"{fault} {outcome}"
        for fault, outcomes in plan.outcomes.items()
        for outcome in outcomes
    ]
    counts = detections.groupBy("fault", "outcome", "reason_column").agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn(
        "as_expected", F.concat_ws(" ", "fault", "outcome").isin(expected)
    )
