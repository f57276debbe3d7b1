"""Infer a reconciliation spec for a new pair of text feeds by profiling their values.

Errors rarely affect both sides identically, so a column's range is inferred from the values on which
the sides agree. Its tolerance is the threshold between small, frequent differences and large, rare ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tieout.functions.values import parse, to_base_units
from tieout.operators.estimates import MAX_SKETCHING_TASKS
from tieout.operators.frames import literal_table, union_all, with_computed
from tieout.operators.reconciliation import SIDE_SUFFIXES, pair_feeds
from tieout.operators.validation import filter_pairable_rows, parse_values
from tieout.spec import (
    INTEGER,
    MONEY,
    NOW,
    IDENTIFIER_PATTERN,
    STANDARD_TIME_FORMAT,
    TIMESTAMP,
    INTERNAL_COLUMNS,
    FieldSpec,
    ReconSpec,
    SpecError,
)

TIME_FORMATS = (
    STANDARD_TIME_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "MM/dd/yyyy HH:mm",
    "yyyy-MM-dd",
)

# Candidate tolerances, in seconds for timestamps and cents for money.
TOLERANCE_STEPS = {
    TIMESTAMP: (1, 2, 5, 10, 30, 60, 120, 300, 900, 3_600),
    MONEY: (1, 2, 5, 10, 50, 100, 500),
}

# Differences within a tolerance count as drift if they affect more than this share of the pairs and
# their density drops by at least this ratio just above the tolerance.
MIN_DRIFT_SHARE = 0.01
DRIFT_DROPOFF_RATIO = 10

# Matching values beyond this tail quantile may be placeholders that both sides share.
TAIL_SHARE = 0.0001


@dataclass(frozen=True)
class Suggestion:
    """The inferred spec for one column, with supporting statistics. ``field`` is ``None`` if no type fits."""

    column_name: str
    field: FieldSpec | None
    parsed_share: float | None
    is_key: bool = False
    agreeing_share: float | None = None


def suggest_fields(feed_a: DataFrame, feed_b: DataFrame) -> list[Suggestion]:
    """Return a suggestion for each string column common to both feeds, using two small aggregations.

    The key is the integer column with the most distinct values.
    """
    common_columns = [
        name
        for name, dtype in feed_a.dtypes
        if dtype == "string" and (name, dtype) in feed_b.dtypes
    ]
    names = [
        name
        for name in common_columns
        if IDENTIFIER_PATTERN.fullmatch(name) and name.lower() not in INTERNAL_COLUMNS
    ]
    counts = (
        _count_parseable_values(union_all([feed_a.select(names), feed_b.select(names)]))
        if names
        else {}
    )
    suggestions = [_infer_field_type(name, counts.get(name)) for name in common_columns]
    typed_fields = [suggestion.field for suggestion in suggestions if suggestion.field]
    integer_fields = [field for field in typed_fields if field.kind == INTEGER]
    if not integer_fields or len(typed_fields) < 2:
        return suggestions
    key = max(integer_fields, key=lambda field: counts[field.name].distinct)
    spec = ReconSpec(
        key,
        tuple(field for field in typed_fields if field is not key),
        duplicates_on="value",
    )
    stats = _compute_agreement_stats(feed_a, feed_b, spec)
    return [
        _with_limits(s, stats[s.column_name], s.field is key) if s.field else s
        for s in suggestions
    ]


def suggested_spec(suggestions: Sequence[Suggestion]) -> ReconSpec:
    """Build a ``ReconSpec`` from the suggestions."""
    keys = [suggestion.field for suggestion in suggestions if suggestion.is_key]
    fields = tuple(
        suggestion.field
        for suggestion in suggestions
        if suggestion.field and not suggestion.is_key
    )
    if not keys:
        raise SpecError("the feeds share no integer key and typed column to compare")
    return ReconSpec(keys[0], fields)


def suggestion_report(
    spark: SparkSession, suggestions: Sequence[Suggestion]
) -> DataFrame:
    """Return the suggestions as a DataFrame for review."""
    rows = []
    for suggestion in suggestions:
        field_config = suggestion.field.to_dict() if suggestion.field else {}
        role = "key" if suggestion.is_key else "field" if field_config else "ignored"
        time_format = (
            field_config["time_format"]
            if field_config.get("kind") == TIMESTAMP
            else None
        )
        limits = [
            field_config.get(name) for name in ("minimum", "maximum", "tolerance")
        ]
        shares = [suggestion.parsed_share, suggestion.agreeing_share]
        rows.append(
            [
                suggestion.column_name,
                role,
                field_config.get("kind"),
                time_format,
                *limits,
                *shares,
            ]
        )
    schema = """column_name string, role string, kind string, time_format string, minimum string, maximum string,
        tolerance string, parsed_share double, agreeing_share double"""
    return literal_table(spark, rows, schema)


def _candidate_field_specs(name: str) -> list[FieldSpec]:
    """Return a column's candidate specs, narrowest type first, since every integer also parses as money."""
    timestamp_specs = [
        FieldSpec(name, TIMESTAMP, time_format=time_format)
        for time_format in TIME_FORMATS
    ]
    return [FieldSpec(name, INTEGER), FieldSpec(name, MONEY), *timestamp_specs]


def _count_parseable_values(raw_df: DataFrame) -> dict[str, Row]:
    """Count the values of each non-empty column: ``present``, ``distinct``, and ``parsed`` per candidate type."""

    def is_parseable(field: FieldSpec) -> Column:
        if field.kind != TIMESTAMP:
            return parse(field, "text").isNotNull()
        # Failed timestamp parses are slow, so skip strings that do not match the format's length and pattern.
        pattern = re.sub("[yMdHms]", "_", field.time_format.replace("'", ""))
        return (
            F.expr(f"octet_length(text) = {len(pattern)} AND text LIKE '{pattern}'")
            & parse(field, "text").isNotNull()
        )

    values = raw_df.unpivot([], raw_df.columns, "column_name", "text").filter(
        "text <> ''"
    )
    counts = values.groupBy("column_name").agg(
        F.count("*").alias("present"),
        F.approx_count_distinct("text").alias("distinct"),
        F.array(
            *[
                F.count_if(is_parseable(field))
                for field in _candidate_field_specs("text")
            ]
        ).alias("parsed"),
    )
    return {row.column_name: row for row in counts.collect()}


def _infer_field_type(name: str, counts: Row | None) -> Suggestion:
    """Suggest the narrowest type with nearly the best parse rate, provided the best rate exceeds 50%."""
    if counts is None:
        return Suggestion(name, None, None)
    max_parsed = max(counts.parsed)
    if 2 * max_parsed <= counts.present:
        return Suggestion(name, None, max_parsed / counts.present)
    field, parsed = next(
        (field, n)
        for field, n in zip(_candidate_field_specs(name), counts.parsed)
        if n >= 0.95 * max_parsed
    )
    return Suggestion(name, field, parsed / counts.present)


def _compute_agreement_stats(
    feed_a: DataFrame, feed_b: DataFrame, spec: ReconSpec
) -> Row:
    """Count pairs ``compared`` and ``within`` each tolerance per column, with the ``extremes`` of matching values."""
    joined = pair_feeds(
        filter_pairable_rows(feed_a, spec),
        filter_pairable_rows(feed_b, spec),
        how="inner",
    )
    abs_diffs = {}
    for field in spec.columns:
        a, b = (to_base_units(field, field.name + suffix) for suffix in SIDE_SUFFIXES)
        abs_diffs[f"{field.name}_gap"] = F.abs(F.try_subtract(a, b).cast("double"))
    pairs = with_computed(parse_values(joined, spec.fields, SIDE_SUFFIXES), abs_diffs)

    def build_stats(field: FieldSpec) -> Column:
        abs_diff = F.col(f"{field.name}_gap")
        within = F.array(
            *[
                F.count_if(abs_diff <= step)
                for step in (0, *TOLERANCE_STEPS.get(field.kind, ()))
            ]
        )
        matching_value = F.when(abs_diff == 0, to_base_units(field, f"{field.name}_a"))
        extremes = F.percentile_approx(
            matching_value, [TAIL_SHARE, 1 - TAIL_SHARE], round(2 / TAIL_SHARE)
        )
        return F.struct(
            F.count(abs_diff).alias("compared"),
            within.alias("within"),
            extremes.alias("extremes"),
        )

    coalesced = pairs.coalesce(MAX_SKETCHING_TASKS)
    return coalesced.select(
        *[build_stats(field).alias(field.name) for field in spec.columns]
    ).first()


def _with_limits(suggestion: Suggestion, stats: Row, is_key: bool) -> Suggestion:
    field = suggestion.field
    counts_within = dict(zip((0, *TOLERANCE_STEPS.get(field.kind, ())), stats.within))
    tolerance = _infer_tolerance(counts_within, stats.compared)
    minimum, maximum = (
        _infer_limits(field, stats.extremes, is_key) if stats.extremes else (None, None)
    )
    bounded_field = replace(
        field,
        minimum=minimum,
        maximum=maximum,
        tolerance=Decimal(tolerance) / field.to_units(1),
    )
    agreeing_share = (
        counts_within[tolerance] / stats.compared if stats.compared else None
    )
    return replace(
        suggestion, field=bounded_field, is_key=is_key, agreeing_share=agreeing_share
    )


def _infer_tolerance(counts_within: Mapping[int, int], num_pairs: int) -> int:
    """Return the smallest tolerance with frequent differences within it and a sharp drop-off above it, or 0."""
    steps = list(counts_within)
    for step, next_step in zip(steps[1:], steps[2:]):
        num_drift = counts_within[step] - counts_within[0]
        num_above = counts_within[next_step] - counts_within[step]
        if (
            num_drift > MIN_DRIFT_SHARE * num_pairs
            and num_drift / step >= DRIFT_DROPOFF_RATIO * num_above / (next_step - step)
        ):
            return step
    return 0


def _infer_limits(field: FieldSpec, extremes: Sequence[int], is_key: bool) -> tuple:
    """Return loose, rounded bounds on the matching values. Keys and timestamps grow, so get no fixed maximum."""
    low, high = extremes
    if field.kind == TIMESTAMP:
        return datetime(datetime.fromtimestamp(low, timezone.utc).year, 1, 1), NOW
    if is_key:
        return min(low, 1), None
    low = low / field.to_units(1)
    high = high / field.to_units(1)
    upper_bound = _round_up(max(abs(low), abs(high)))
    return -upper_bound if low < 0 else 0, upper_bound


def _round_up(value: float) -> int:
    """Round up to an integer with at most two significant digits."""
    step = 10 ** max(len(str(int(value))) - 2, 0)
    return math.ceil(value / step) * step
