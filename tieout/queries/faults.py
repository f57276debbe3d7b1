"""Fault injection queries that verify reconciliation detects exactly the injected faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.fault_plan import TRADE_FAULTS, Fault, FaultPlan
from tieout.functions.mutations import SetNull, ReplaceId, Shift
from tieout.labels import AMOUNT_BREAK, CLIENT_BREAK, DATE_BREAK, NULL_VALUE
from tieout.operators.faults import detect_faults, detection_matrix
from tieout.operators.frames import literal_table
from tieout.plans.build_feeds import build_feeds, manifest_report, record_faults
from tieout.plans.full_run import FullRun
from tieout.plans.reconcile import CountMismatchError
from tieout.queries.tables import RUN, SPEC, export_source, create_warehouse, read_table
from tieout.sources.feeds import FeedPaths
from tieout.sources.scratch import new_scratch_path
from tieout.spec import INTEGER, MONEY, TIMESTAMP, FieldSpec, ReconSpec

# Spec for the orders table, which has typed columns and no range constraints.
ORDERS = ReconSpec(
    key=FieldSpec("o_orderkey", INTEGER),
    fields=(
        FieldSpec("o_orderdate", TIMESTAMP, tolerance=60, break_label=DATE_BREAK),
        FieldSpec("o_custkey", INTEGER, break_label=CLIENT_BREAK),
        FieldSpec("o_totalprice", MONEY, tolerance="0.01", break_label=AMOUNT_BREAK),
    ),
)
ORDER_FAULTS = FaultPlan(
    (
        Fault("dropped", 0.01),
        Fault("null_price", 0.02, "o_totalprice", SetNull(), (NULL_VALUE,)),
        Fault(
            "price_change",
            0.05,
            "o_totalprice",
            Shift(1, 100, either_way=True),
            (AMOUNT_BREAK,),
        ),
        Fault("date_shift", 0.05, "o_orderdate", Shift(120, 10_799), (DATE_BREAK,)),
        Fault("customer_change", 0.05, "o_custkey", ReplaceId(), (CLIENT_BREAK,)),
    )
)


def inject_labelled_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build test feeds and a manifest from the book of record, and return feed B with each row's fault label."""
    return build_feeds(
        spark,
        export_source(spark, data_dir),
        FeedPaths.under(new_scratch_path(spark, "feeds")),
    )


def fault_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest and return its row counts per fault and expected row counts per outcome."""
    manifest_path = f"{new_scratch_path(spark, 'faults')}/manifest.json"
    record_faults(
        read_table(spark, data_dir, "source_txns"), manifest_path, TRADE_FAULTS, SPEC
    )
    return manifest_report(spark, manifest_path, TRADE_FAULTS)


def fault_detection_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate injected faults and detected outcomes to expose row-level errors that correct totals hide."""
    source_df = read_table(spark, data_dir, "source_txns")
    return detection_matrix(detect_faults(source_df, TRADE_FAULTS, SPEC), TRADE_FAULTS)


def remixed_fault_detection(
    spark: SparkSession, data_dir: str, seed: int = 7
) -> DataFrame:
    """Compute ``fault_detection_matrix`` for a seeded random fault mix, so the test can vary between runs."""
    plan = TRADE_FAULTS.adjusted(seed).remixed()
    return detection_matrix(
        detect_faults(read_table(spark, data_dir, "source_txns"), plan, SPEC), plan
    )


def orders_fault_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the injected fault and detected outcome for each row of the typed ``orders`` table."""
    detected_df = detect_faults(
        read_table(spark, data_dir, "orders"), ORDER_FAULTS, ORDERS
    )
    return detected_df.selectExpr(f"source_id AS {ORDERS.key.name}", "fault", "outcome")


def inject_reconcile_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on fault-injected feeds and return actual vs. expected counts and publish status."""
    run_dir = new_scratch_path(spark, "run")
    run = FullRun(
        run_dir,
        FeedPaths.under(run_dir),
        create_warehouse(spark),
        export_source(spark, data_dir),
    )
    try:
        check, published = run.execute(RUN).check, True
    except CountMismatchError as exc:
        check, published = exc.check, False
    rows = [
        (outcome, actual, expected, actual != expected, published)
        for outcome, actual, expected in check.rows
    ]
    return literal_table(
        spark,
        rows,
        "outcome string, found bigint, expected bigint, mismatch boolean, published boolean",
    )
