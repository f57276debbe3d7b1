"""Parsing, validation and formatting of field values. Malformed strings parse to null and never raise.

Parsers and validators take column names and are built as SQL strings. A query plan contains dozens, and
sending one expression string to the JVM is much cheaper than building the same tree node by node.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.utc import from_utc_ntz, to_utc_ntz
from tieout.labels import NULL_VALUE, OUT_OF_DOMAIN, UNPARSEABLE
from tieout.spec import (
    INTEGER,
    MONEY,
    NOW,
    STANDARD_TIME_FORMAT,
    TIMESTAMP,
    FieldSpec,
    ColumnLimit,
    Limit,
)

# Accepted string formats. Checking them before casting avoids throwing and catching an exception per
# malformed value, and avoids expanding very large exponents, on which even try_cast fails.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
MONEY_PATTERN = r"^\$?\s*[+-]?(?:\d++\.?\d*|\.\d+)\s*\z"
SCIENTIFIC_MONEY_PATTERN = r"^\$?\s*[+-]?(?:\d++\.?\d*|\.\d+)[eE][+-]?0*\d{1,4}\s*\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
# Amounts that round to zero cents but whose exponent is too large to cast.
UNDERFLOW_MONEY_PATTERN = r"^\$?\s*[+-]?(?:(?:0++\.?0*|\.0+)[eE][+-]?\d+|(?:\d++\.?\d*|\.\d+)[eE]-0*[1-9]\d{4,})\s*\z"


def parse(field: FieldSpec, column: str, source_type: str = "string") -> Column:
    """Parse ``column`` from SQL type ``source_type`` to the field's type, or null. Bounds are not checked."""
    if source_type != "string":
        if field.kind == TIMESTAMP and source_type in ("date", "timestamp_ntz"):
            return from_utc_ntz(F.col(column).cast("timestamp_ntz"))
        return F.col(column).try_cast(field.sql_type)
    if field.kind == INTEGER:
        return F.expr(
            f"IF({column} RLIKE r'{INTEGER_PATTERN}', try_cast({column} AS {field.sql_type}), NULL)"
        )
    if field.kind == MONEY:
        return F.expr(f"""CASE
            WHEN {column} RLIKE r'{MONEY_PATTERN}' THEN try_cast(replace({column}, '$') AS {field.sql_type})
            WHEN {column} RLIKE r'{UNDERFLOW_MONEY_PATTERN}' THEN 0
            WHEN {column} RLIKE r'{SCIENTIFIC_MONEY_PATTERN}' THEN try_cast(replace({column}, '$') AS {field.sql_type})
        END""")
    if field.time_format == STANDARD_TIME_FORMAT:
        return from_utc_ntz(
            F.expr(
                f"IF({column} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({column} AS timestamp_ntz), NULL)"
            )
        )
    return F.try_to_timestamp(
        F.concat(column, F.lit(" Z")), F.lit(f"{field.time_format} X")
    )


def format_value(field: FieldSpec, value: Column) -> Column:
    """Format a typed value as its canonical string. Inverse of ``parse``."""
    if field.kind == MONEY:
        return F.concat(F.lit("$"), value.cast("string"))
    if field.kind == INTEGER:
        return value.cast("string")
    if field.time_format == STANDARD_TIME_FORMAT:
        return to_utc_ntz(value).cast("string")
    # Unlike date_format, to_csv accepts a time zone. No format contains a tab, so nothing is quoted.
    options = {"timestampFormat": field.time_format, "timeZone": "UTC", "sep": "\t"}
    return F.when(value.isNotNull(), F.to_csv(F.struct(value), options))


def to_base_units(field: FieldSpec, column: str) -> Column:
    """Convert money to integer cents and timestamps to epoch seconds. Integers are unchanged."""
    if field.kind == MONEY:
        return F.expr(f"CAST({column} * 100 AS bigint)")
    return F.unix_seconds(column) if field.kind == TIMESTAMP else F.col(column)


def in_domain(field: FieldSpec, suffix: str = "") -> Column:
    """Return whether the typed column ``<name><suffix>`` is non-null and within bounds. Never returns null."""
    return F.expr(_in_domain_sql(field, suffix))


def all_in_domain(
    fields: Sequence[FieldSpec], suffixes: Sequence[str] = ("",)
) -> Column:
    return F.expr(
        " AND ".join(
            _in_domain_sql(field, suffix) for suffix in suffixes for field in fields
        )
    )


def null_if_invalid(field: FieldSpec, suffix: str = "") -> Column:
    """Return the typed value if it is within bounds, otherwise null."""
    return F.expr(f"IF({_in_domain_sql(field, suffix)}, {field.name}{suffix}, NULL)")


def validation_issue(field: FieldSpec, suffix: str = "") -> Column:
    """Return a value's validation issue, based on ``raw_<name>`` and ``<name>``, or null if it is valid."""
    branches = [
        f"WHEN {condition} THEN '{issue}'"
        for issue, condition in _issue_conditions(field, suffix).items()
    ]
    return F.expr(f"CASE {' '.join(branches)} END")


def first_issue(fields: Sequence[FieldSpec], suffixes: Sequence[str] = ("",)) -> Column:
    """Return ``struct(reason, column)`` for the first invalid value by suffix, then field, or null if none."""
    branches = [
        f"WHEN {condition} THEN named_struct('reason', '{issue}', 'column', '{field.name}{suffix}')"
        for suffix in suffixes
        for field in fields
        for issue, condition in _issue_conditions(field, suffix).items()
    ]
    return F.expr(f"CASE {' '.join(branches)} END")


def _issue_conditions(field: FieldSpec, suffix: str) -> dict[str, str]:
    """Return the SQL condition for each issue, in evaluation order."""
    typed_col = field.name + suffix
    return {
        NULL_VALUE: f"raw_{typed_col} IS NULL",
        UNPARSEABLE: f"{typed_col} IS NULL",
        OUT_OF_DOMAIN: f"NOT ({_within_limits_sql(field, typed_col)})",
    }


def _in_domain_sql(field: FieldSpec, suffix: str) -> str:
    typed_col = field.name + suffix
    return f"({typed_col} IS NOT NULL AND {_within_limits_sql(field, typed_col)})"


def _within_limits_sql(field: FieldSpec, typed_col: str) -> str:
    limits = {">=": field.minimum, "<=": field.maximum}
    conditions = [
        f"{typed_col} {op} {_limit_sql(limit)}"
        for op, limit in limits.items()
        if limit is not None
    ]
    return " AND ".join(conditions) or "true"


def _limit_sql(limit: Limit) -> str:
    if isinstance(limit, ColumnLimit):
        return limit.name
    if isinstance(limit, datetime):
        return f"TIMESTAMP '{limit.isoformat()}'"
    return "current_timestamp()" if limit == NOW else str(limit)
