"""Expressions for comparing the typed A and B columns of a pair.

``sides`` holds two format strings that map a field name to its A and B column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.labels import MATCHED, MULTI_BREAK
from tieout.spec import INTEGER, TIMESTAMP, FieldSpec

SIDE_TEMPLATES = ("{}_a", "{}_b")


def field_diff(field: FieldSpec, sides: tuple[str, str] = SIDE_TEMPLATES) -> Column:
    """Return the exact difference B - A, in whole seconds for timestamps and the field's unit otherwise."""
    return F.expr(_field_diff_sql(field, sides))


def differs(field: FieldSpec, sides: tuple[str, str] = SIDE_TEMPLATES) -> Column:
    """Return whether the absolute difference between A and B exceeds the field's tolerance."""
    return F.expr(_differs_sql(field, sides))


def pair_status(
    fields: Sequence[FieldSpec], sides: tuple[str, str] = SIDE_TEMPLATES
) -> Column:
    """Return ``MATCHED`` if no field differs, the field's break label if one does, else ``MULTI_BREAK``."""
    field_bits = {field: 1 << position for position, field in enumerate(fields)}
    bitmask_sql = " + ".join(
        f"IF({_differs_sql(field, sides)}, {bit}, 0)"
        for field, bit in field_bits.items()
    )
    labels_sql = ", ".join(
        f"{bit}, '{field.break_label}'" for field, bit in field_bits.items()
    )
    return F.expr(
        f"coalesce(try_element_at(map(0, '{MATCHED}', {labels_sql}), {bitmask_sql}), '{MULTI_BREAK}')"
    )


def _field_diff_sql(field: FieldSpec, sides: tuple[str, str]) -> str:
    col_a, col_b = (side.format(field.name) for side in sides)
    if field.kind == TIMESTAMP:
        return f"(unix_seconds({col_b}) - unix_seconds({col_a}))"
    return (
        f"(CAST({col_b} AS decimal(20,0)) - {col_a})"
        if field.kind == INTEGER
        else f"({col_b} - {col_a})"
    )


def _differs_sql(field: FieldSpec, sides: tuple[str, str]) -> str:
    if field.kind == INTEGER and not field.tolerance:
        return " <> ".join(side.format(field.name) for side in sides)
    return f"abs{_field_diff_sql(field, sides)} > {field.tolerance:f}"
