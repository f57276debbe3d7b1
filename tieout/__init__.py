"""Reconcile two large feeds of the same transactions on Spark, and explain where they differ."""

from tieout.fault_plan import TRADE_FAULTS, Fault, FaultPlan
from tieout.operators.faults import inject_faults
from tieout.operators.reconciliation import (
    outcome_ledger,
    quarantined_rows,
    reconcile,
    reconciled_rows,
    stamp_run,
)
from tieout.spec import TRADES, FieldSpec, ReconSpec, Run, SpecError

__all__ = [
    "TRADES",
    "TRADE_FAULTS",
    "Fault",
    "FaultPlan",
    "FieldSpec",
    "ReconSpec",
    "Run",
    "SpecError",
    "inject_faults",
    "outcome_ledger",
    "quarantined_rows",
    "reconcile",
    "reconciled_rows",
    "stamp_run",
]
