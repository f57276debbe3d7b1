"""Fault injection plans: the faults to inject, their rates and their expected outcomes."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace

from tieout.functions.mutations import (
    SetNull,
    ReplaceWithText,
    Mutation,
    ReplaceId,
    Reformat,
    Shift,
    ShiftYears,
)
from tieout.labels import (
    AMOUNT_BREAK,
    CARD_BREAK,
    CLIENT_BREAK,
    DATE_BREAK,
    MATCHED,
    MERCHANT_BREAK,
    MISSING,
    MISSING_IN_B,
    NULL_VALUE,
    OUT_OF_DOMAIN,
    UNPARSEABLE,
)
from tieout.spec import TRADES, SpecError, validate_identifier

NO_FAULT = "none"


@dataclass(frozen=True)
class Fault:
    """A mutation of one column in a ``weight`` fraction of rows. If no column is set, the row is dropped.

    Remixing a plan redistributes weight among faults in the same ``pool``.
    """

    name: str
    weight: float
    column: str | None = None
    mutation: Mutation | None = None
    outcomes: tuple[str, ...] = (MISSING_IN_B,)
    pool: str = "values"

    def __post_init__(self) -> None:
        validate_identifier(self.name)
        if not 0 <= self.weight <= 1:
            raise SpecError(f"{self.name}: the weight must lie between 0 and 1")
        if (self.column is None) != (self.mutation is None):
            raise SpecError(
                f"{self.name}: give both a column and a mutation, or neither"
            )


@dataclass(frozen=True)
class FaultPlan:
    """A weighted set of faults, at most one per row. Unallocated weight is the fraction of clean rows."""

    faults: tuple[Fault, ...]
    seed: int = 42

    def __post_init__(self) -> None:
        if len(self.outcomes) <= len(self.faults):
            raise SpecError(
                f"fault names must differ from each other and from {NO_FAULT!r}"
            )
        if self.weights[NO_FAULT] < 0:
            raise SpecError("the weights add up to more than 1")

    @property
    def weights(self) -> dict[str, float]:
        """The expected fraction of rows for each fault label, including ``NO_FAULT``."""
        fault_weights = {fault.name: float(fault.weight) for fault in self.faults}
        return {
            **fault_weights,
            NO_FAULT: round(1 - math.fsum(fault_weights.values()), 12),
        }

    @property
    def outcomes(self) -> dict[str, tuple[str, ...]]:
        return {
            **{fault.name: fault.outcomes for fault in self.faults},
            NO_FAULT: (MATCHED,),
        }

    def adjusted(
        self, seed: int | None = None, weights: Mapping[str, float] | None = None
    ) -> FaultPlan:
        """Return a copy with the seed or weights overridden, e.g. from a previous manifest."""
        weights = weights or {}
        unknown = sorted(weights.keys() - self.weights.keys())
        if unknown:
            raise SpecError(f"the plan has no fault {', '.join(unknown)}")
        faults = tuple(
            replace(fault, weight=weights.get(fault.name, fault.weight))
            for fault in self.faults
        )
        return FaultPlan(faults, self.seed if seed is None else seed)

    def remixed(self) -> FaultPlan:
        """Return a copy with each pool's weight randomly redistributed, so each seed tests a different mix."""
        pools = defaultdict(list)
        for fault in self.faults:
            pools[fault.pool].append(fault)
        rng, weights = random.Random(self.seed), {}
        for faults in pools.values():
            total = math.fsum(fault.weight for fault in faults)
            cuts = sorted(rng.uniform(0, total) for _ in faults[1:])
            weights.update(
                {
                    fault.name: end - start
                    for fault, start, end in zip(faults, [0, *cuts], [*cuts, total])
                }
            )
        return self.adjusted(weights=weights)


# Fault plan for trade feeds: 25% of rows stay clean, and 72.5% are split evenly across the 14 value faults.
_VALUE_FAULT_WEIGHT = 0.725 / 14
TRADE_FAULTS = FaultPlan(
    (
        Fault("id_shift", 0.005, "id", Shift(100_000_000), MISSING, "keys"),
        *[
            Fault(
                f"null_{field.name}",
                0.004,
                field.name,
                SetNull(),
                (NULL_VALUE,),
                "nulls",
            )
            for field in TRADES.fields
        ],
        Fault(
            "date_jitter",
            _VALUE_FAULT_WEIGHT,
            "date",
            Shift(1, 59, either_way=True),
            (MATCHED,),
        ),
        Fault(
            "date_shift", _VALUE_FAULT_WEIGHT, "date", Shift(120, 10_799), (DATE_BREAK,)
        ),
        Fault(
            "date_future",
            _VALUE_FAULT_WEIGHT,
            "date",
            ShiftYears(100),
            (OUT_OF_DOMAIN,),
        ),
        Fault(
            "date_malformed",
            _VALUE_FAULT_WEIGHT,
            "date",
            Reformat("dd/MM/yyyy HH:mm"),
            (UNPARSEABLE,),
        ),
        Fault(
            "amount_rounding",
            _VALUE_FAULT_WEIGHT,
            "amount",
            Shift("0.01", either_way=True),
            (MATCHED,),
        ),
        Fault(
            "amount_change",
            _VALUE_FAULT_WEIGHT,
            "amount",
            Shift(1, 100, either_way=True),
            (AMOUNT_BREAK,),
        ),
        Fault(
            "amount_fat_finger",
            _VALUE_FAULT_WEIGHT,
            "amount",
            Shift(1_000_000),
            (OUT_OF_DOMAIN,),
        ),
        Fault(
            "amount_malformed",
            _VALUE_FAULT_WEIGHT,
            "amount",
            ReplaceWithText("#VALUE!"),
            (UNPARSEABLE,),
        ),
        Fault(
            "client_change",
            _VALUE_FAULT_WEIGHT,
            "client_id",
            ReplaceId(),
            (CLIENT_BREAK,),
        ),
        Fault(
            "client_out_of_range",
            _VALUE_FAULT_WEIGHT,
            "client_id",
            Shift(100_000),
            (OUT_OF_DOMAIN,),
        ),
        Fault(
            "card_change", _VALUE_FAULT_WEIGHT, "card_id", ReplaceId(), (CARD_BREAK,)
        ),
        Fault(
            "card_out_of_range",
            _VALUE_FAULT_WEIGHT,
            "card_id",
            Shift(1_000_000),
            (OUT_OF_DOMAIN,),
        ),
        Fault(
            "merchant_change",
            _VALUE_FAULT_WEIGHT,
            "merchant_id",
            ReplaceId(),
            (MERCHANT_BREAK,),
        ),
        Fault(
            "merchant_out_of_range",
            _VALUE_FAULT_WEIGHT,
            "merchant_id",
            Shift(1_000_000),
            (OUT_OF_DOMAIN,),
        ),
    )
)
