"""Test the physical plan properties that the main queries rely on for performance at scale."""

import re

import pytest

from tests.helpers import get_executed_plan
from tieout import TRADE_FAULTS, inject_faults, quarantined_rows, reconcile, stamp_run
from tieout.operators.reconciliation import compare_pairs
from tieout.operators.rework import repair_pairs
from tieout.queries import dashboard, faults, feeds, findings
from tieout.queries.tables import RUN, SPEC, read_feeds, read_table
from tieout.session import temporary_settings

# The JVM does not JIT-compile methods above this size, and interpreting them is many times slower.
MAX_JIT_METHOD_BYTES = 8_000

PLANS = {
    "outcomes": lambda *args: reconcile(*read_feeds(*args), SPEC),
    "quarantine": lambda *args: quarantined_rows(
        stamp_run(reconcile(*read_feeds(*args), SPEC), RUN), SPEC
    ),
    "pairs": lambda *args: compare_pairs(*read_feeds(*args), SPEC),
    "injection": lambda *args: inject_faults(
        read_table(*args, "source_txns"), TRADE_FAULTS, SPEC
    ),
    "repair": lambda *args: repair_pairs(read_table(*args, "prior_quarantine"), SPEC),
    "detection": faults.fault_detection_matrix,
    "validation": feeds.validate_feeds,
    "profile": feeds.profile_feeds,
    "ageing": findings.open_exception_ageing,
    "attribution": findings.three_way_attribution,
}


def capture_explain_output(df, mode, capsys):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLANS)
def test_plan_is_jit_compilable_and_avoids_slow_operators(
    spark, data_dirs, capsys, name
):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = PLANS[name](spark, data_dirs["awkward"])
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", capture_explain_output(df, "codegen", capsys)
        )
        assert 0 < max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
        assert not re.search(
            "Python|Pandas|CartesianProduct|NestedLoopJoin",
            capture_explain_output(df, "simple", capsys),
        )


def test_each_feed_is_sorted_and_windowed_once(spark, data_dirs):
    plan = get_executed_plan(PLANS["outcomes"](spark, data_dirs["awkward"]))
    assert [
        len(re.findall(rf"\b{node} \[", plan))
        for node in ("Sort", "Window", "SortMergeJoin")
    ] == [2, 2, 1]


def test_counterparty_risk_prunes_unused_columns(spark, data_dirs, capsys):
    plan = capture_explain_output(
        dashboard.counterparty_risk(spark, data_dirs["awkward"]), "formatted", capsys
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "client_id_a",
        "client_id_b",
        "amount_a",
        "amount_b",
        "status",
    ]


def test_view_filter_is_pushed_down_to_scan(spark, data_dirs, capsys):
    breaks_df = dashboard.pair_exposure(spark, data_dirs["awkward"]).where(
        "reconciliation_status = 'CARD_BREAK'"
    )
    assert "EqualTo(status,CARD_BREAK)" in capture_explain_output(
        breaks_df, "formatted", capsys
    )
