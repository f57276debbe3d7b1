"""Value mutations used for fault injection.

Mutations derived from the original value leave null and unparseable values unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.draws import uniform_int
from tieout.functions.utc import from_utc_ntz, to_utc_ntz
from tieout.functions.values import format_value
from tieout.spec import MONEY, TIMESTAMP, FieldSpec, SpecError


@dataclass(frozen=True)
class MutationInput:
    """A value to mutate, with per-row uniform samples for the size and direction of the change."""

    field: FieldSpec
    stored_as: str
    stored: Column
    typed: Column
    size: Column
    direction: Column

    @property
    def is_text(self) -> bool:
        return self.stored_as == "string"

    @property
    def unchanged(self) -> Column:
        return self.stored if self.is_text else self.typed

    def changed_to(self, value: Column) -> Column:
        """Return the new value. For string columns, format it and fall back to the original if it is null."""
        return (
            F.coalesce(format_value(self.field, value), self.stored)
            if self.is_text
            else value
        )

    def require_text(self) -> None:
        if not self.is_text:
            raise SpecError(
                f"{self.field.name} is stored as {self.stored_as}; only text can be malformed"
            )


class Mutation(Protocol):
    def __call__(self, cell: MutationInput) -> Column:
        """Return the mutated value."""


@dataclass(frozen=True)
class Shift:
    """Add an offset between ``low`` and ``high`` in seconds, dollars or IDs. ``high`` defaults to ``low``."""

    low: int | str
    high: int | str | None = None
    either_way: bool = False

    def __call__(self, cell: MutationInput) -> Column:
        field = cell.field
        high = self.low if self.high is None else self.high
        offset = uniform_int(cell.size, field.to_units(self.low), field.to_units(high))
        if self.either_way:
            offset = F.when(cell.direction < 0.5, -offset).otherwise(offset)
        if field.kind == TIMESTAMP:
            return cell.changed_to(F.timestamp_add("SECOND", offset, cell.typed))
        exact_offset = offset.cast("decimal(19,0)")
        return cell.changed_to(
            cell.typed
            + (exact_offset * Decimal("0.01") if field.kind == MONEY else exact_offset)
        )


@dataclass(frozen=True)
class ShiftYears:
    """Shift a timestamp by calendar years. 29 February becomes 28 February in a non-leap year."""

    years: int

    def __call__(self, cell: MutationInput) -> Column:
        return cell.changed_to(
            from_utc_ntz(
                F.timestamp_add("YEAR", F.lit(self.years), to_utc_ntz(cell.typed))
            )
        )


@dataclass(frozen=True)
class ReplaceId:
    """Replace an ID with a different one in the valid range, or a nearby one if the range is unbounded."""

    def __call__(self, cell: MutationInput) -> Column:
        low, high = cell.field.minimum, cell.field.maximum
        if low is None or high is None:
            return cell.changed_to(
                cell.typed.bitwiseXOR(uniform_int(cell.size, 1, 255))
            )
        sampled_id = uniform_int(cell.size, low, high - 1)
        return cell.changed_to(sampled_id + (sampled_id >= cell.typed).cast("int"))


@dataclass(frozen=True)
class Reformat:
    """Rewrite a timestamp string in a different format."""

    time_format: str

    def __call__(self, cell: MutationInput) -> Column:
        cell.require_text()
        return F.coalesce(
            format_value(replace(cell.field, time_format=self.time_format), cell.typed),
            cell.stored,
        )


@dataclass(frozen=True)
class ReplaceWithText:
    """Replace the value with a string literal."""

    text: str

    def __call__(self, cell: MutationInput) -> Column:
        cell.require_text()
        return F.lit(self.text)


@dataclass(frozen=True)
class SetNull:
    """Set the value to null."""

    def __call__(self, cell: MutationInput) -> Column:
        return F.lit(None)
