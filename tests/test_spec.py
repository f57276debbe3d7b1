import json
from datetime import datetime

import pytest

from tieout.fault_plan import TRADE_FAULTS, Fault, FaultPlan
from tieout.spec import (
    INTEGER,
    MONEY,
    NOW,
    TRADES,
    FieldSpec,
    ReconSpec,
    Run,
    SpecError,
    as_utc,
)


def test_spec_round_trips_through_json():
    assert ReconSpec.from_dict(json.loads(json.dumps(TRADES.to_dict()))) == TRADES


def test_pinning_replaces_only_dynamic_now_bound():
    pinned_spec = TRADES.at(datetime(2025, 1, 1))
    assert TRADES["date"].maximum == NOW
    assert (pinned_spec["date"].minimum, pinned_spec["date"].maximum) == (
        as_utc("2010-01-01"),
        as_utc("2025-01-01"),
    )
    assert pinned_spec["amount"] == TRADES["amount"]


def test_run_id_is_start_time_in_utc():
    assert (
        Run(datetime.fromisoformat("2025-01-01 01:30:00+02:00")).run_id
        == "20241231T233000Z"
    )


@pytest.mark.parametrize(
    "declare",
    [
        lambda: FieldSpec("price", "float"),
        lambda: FieldSpec("price; DROP TABLE", MONEY),
        lambda: FieldSpec("price", MONEY, minimum=2, maximum=1),
        lambda: FieldSpec("price", MONEY, tolerance=-1),
        lambda: FieldSpec("price", MONEY, minimum="cheap"),
        lambda: ReconSpec(TRADES["amount"], TRADES.pick("date")),
        lambda: ReconSpec(TRADES.key, ()),
        lambda: ReconSpec(TRADES.key, (FieldSpec("id", INTEGER),)),
        lambda: ReconSpec(TRADES.key, (FieldSpec("Slot", INTEGER),)),
        lambda: ReconSpec(TRADES.key, TRADES.fields, duplicates_on="raw"),
        lambda: ReconSpec.from_dict({"fields": []}),
        lambda: ReconSpec.from_dict({**TRADES.to_dict(), "tolerance": 1}),
        lambda: Fault("half", 0.1, column="amount"),
        lambda: FaultPlan((Fault("lost", 0.1), Fault("lost", 0.2))),
        lambda: TRADE_FAULTS.adjusted(weights={"id_shift": 0.5}),
        lambda: TRADE_FAULTS.adjusted(weights={"typo": 0.01}),
    ],
)
def test_rejects_invalid_specs(declare):
    with pytest.raises(SpecError):
        declare()
