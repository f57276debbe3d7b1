"""Reconciliation specs: the key, the compared fields, their valid ranges and their tolerances."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from decimal import Decimal
from typing import Any

from tieout import labels

INTEGER = "integer"
MONEY = "money"
TIMESTAMP = "timestamp"
SQL_TYPES = {INTEGER: "bigint", MONEY: "decimal(12,2)", TIMESTAMP: "timestamp"}

STANDARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Placeholder for a timestamp limit that resolves to the time of the run.
NOW = "now"

IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")

# Reserved names: the operators add these columns to a feed, so a spec cannot use them.
INTERNAL_COLUMNS = frozenset(
    {
        "fault",
        "issue",
        "key_issue",
        "salt",
        "salts",
        "side",
        "slot",
        "source_id",
        "trade",
    }
)


class SpecError(ValueError):
    """Raised when a spec or plan is inconsistent or does not match the table it is applied to."""


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a valid unquoted SQL identifier, otherwise raise ``SpecError``."""
    if not IDENTIFIER_PATTERN.fullmatch(name):
        raise SpecError(
            f"{name!r} must consist of ASCII letters, digits and underscores"
        )
    return name


def as_utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to UTC, treating naive values as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


@dataclass(frozen=True)
class ColumnLimit:
    """A per-row limit read from the named column."""

    name: str


Limit = int | Decimal | datetime | str | ColumnLimit | None


@dataclass(frozen=True)
class FieldSpec:
    """The spec for one feed column. Limits and tolerance are inclusive; a limit of ``None`` is unbounded.

    The tolerance is in seconds for a timestamp and in the column's own unit otherwise.
    """

    name: str
    kind: str
    minimum: Limit = None
    maximum: Limit = None
    tolerance: Decimal | int | str = 0
    break_label: str = ""
    time_format: str = STANDARD_TIME_FORMAT

    def __post_init__(self) -> None:
        if self.kind not in SQL_TYPES:
            raise SpecError(
                f"{self.name}: kind must be one of {sorted(SQL_TYPES)}, not {self.kind!r}"
            )
        normalized = {
            "name": validate_identifier(self.name),
            "break_label": validate_identifier(
                self.break_label or f"{self.name.upper()}_BREAK"
            ),
        }
        try:
            normalized["minimum"], normalized["maximum"] = self._limit(
                self.minimum
            ), self._limit(self.maximum)
            normalized["tolerance"] = Decimal(str(self.tolerance))
        except (ArithmeticError, ValueError) as error:
            raise SpecError(
                f"{self.name}: the limits or the tolerance do not suit a {self.kind}"
            ) from error
        for name, value in normalized.items():
            object.__setattr__(self, name, value)
        if self.tolerance < 0:
            raise SpecError(f"{self.name}: the tolerance is negative")
        has_literal_limits = all(
            isinstance(limit, (int, Decimal, datetime))
            for limit in (self.minimum, self.maximum)
        )
        if has_literal_limits and self.minimum > self.maximum:
            raise SpecError(f"{self.name}: the minimum lies above the maximum")

    def _limit(self, limit: Limit) -> Limit:
        if limit is None or isinstance(limit, ColumnLimit):
            return limit
        if self.kind == TIMESTAMP:
            return limit if limit == NOW else as_utc(limit)
        return Decimal(str(limit)) if self.kind == MONEY else int(limit)

    @property
    def sql_type(self) -> str:
        return SQL_TYPES[self.kind]

    def to_units(self, quantity: Decimal | int | str) -> int:
        """Convert a difference to the field's smallest unit: cents, seconds or integer units."""
        return int(Decimal(str(quantity)) * (100 if self.kind == MONEY else 1))

    def to_dict(self) -> dict[str, Any]:
        return {
            name: str(value) for name, value in vars(self).items() if value is not None
        }


@dataclass(frozen=True)
class ReconSpec:
    """The key and the compared fields, in the order in which their issues are reported.

    ``duplicates_on`` controls whether ``30`` and ``030`` in one feed are distinct ids that can both be matched
    (``"text"``) or duplicates of one id (``"value"``).
    """

    key: FieldSpec
    fields: tuple[FieldSpec, ...]
    duplicates_on: str = "text"

    def __post_init__(self) -> None:
        if self.duplicates_on not in ("text", "value"):
            raise SpecError(
                f"duplicates_on must be 'text' or 'value', not {self.duplicates_on!r}"
            )
        if self.key.kind != INTEGER:
            raise SpecError("the key must be an integer")
        if not self.fields:
            raise SpecError("a spec needs at least one compared field")
        if len(set(self.names)) < len(self.names):
            raise SpecError(f"a column is named twice in {self.names}")
        if reserved_names := sorted(
            INTERNAL_COLUMNS.intersection(map(str.lower, self.names))
        ):
            raise SpecError(
                f"rename the column {', '.join(reserved_names)}; reconciliation uses that name itself"
            )

    @property
    def columns(self) -> tuple[FieldSpec, ...]:
        return (self.key, *self.fields)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def statuses(self) -> tuple[str, ...]:
        break_labels = dict.fromkeys(column.break_label for column in self.fields)
        return (labels.MATCHED, *break_labels, labels.MULTI_BREAK)

    def __getitem__(self, name: str) -> FieldSpec:
        if name not in self.names:
            raise SpecError(f"the spec has no column {name!r}")
        return self.columns[self.names.index(name)]

    def pick(self, *names: str) -> tuple[FieldSpec, ...]:
        return tuple(self[name] for name in names)

    def by_value(self) -> ReconSpec:
        """Return a copy of the spec that detects duplicates on the parsed key."""
        return replace(self, duplicates_on="value")

    def at(self, now: datetime | ColumnLimit) -> ReconSpec:
        """Resolve every ``NOW`` limit to ``now``, so that results do not depend on when Spark evaluates them."""

        def resolve_limits(column: FieldSpec) -> FieldSpec:
            now_limits = [
                limit
                for limit in ("minimum", "maximum")
                if getattr(column, limit) == NOW
            ]
            return replace(column, **dict.fromkeys(now_limits, now))

        return replace(self, fields=tuple(map(resolve_limits, self.fields)))

    def to_dict(self) -> dict[str, Any]:
        return {
            "key": self.key.to_dict(),
            "fields": [column.to_dict() for column in self.fields],
            "duplicates_on": self.duplicates_on,
        }

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> ReconSpec:
        """Build a spec from parsed JSON in the format produced by ``to_dict``."""
        try:
            key = FieldSpec(**config["key"])
            fields = tuple(FieldSpec(**column) for column in config["fields"])
            return cls(**{**config, "key": key, "fields": fields})
        except (KeyError, TypeError) as error:
            raise SpecError(f"malformed spec: {error}") from error


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise ``SpecError`` if a required column is missing. Names are case-insensitive, as in Spark."""
    available_columns = {name.lower() for name in actual_columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in available_columns
    ]
    if missing_columns:
        raise SpecError(f"the table has no column {', '.join(missing_columns)}")


@dataclass(frozen=True)
class Run:
    """Audit metadata shared by all result rows of one run."""

    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self) -> None:
        object.__setattr__(self, "started_at", as_utc(self.started_at))

    @property
    def run_id(self) -> str:
        return self.started_at.strftime("%Y%m%dT%H%M%SZ")


# Valid ranges and matching tolerances for the card trades reported by both brokers.
TRADES = ReconSpec(
    key=FieldSpec("id", INTEGER, minimum=1),
    fields=(
        FieldSpec(
            "date",
            TIMESTAMP,
            "2010-01-01",
            NOW,
            tolerance=60,
            break_label=labels.DATE_BREAK,
        ),
        FieldSpec("client_id", INTEGER, 0, 1998, break_label=labels.CLIENT_BREAK),
        FieldSpec("card_id", INTEGER, 0, 6144, break_label=labels.CARD_BREAK),
        FieldSpec(
            "amount",
            MONEY,
            -50_000,
            50_000,
            tolerance="0.01",
            break_label=labels.AMOUNT_BREAK,
        ),
        FieldSpec(
            "merchant_id", INTEGER, 0, 100_342, break_label=labels.MERCHANT_BREAK
        ),
    ),
)
