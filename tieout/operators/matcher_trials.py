"""Evaluate the orphan matchers on labelled test cases injected into a copy of clean trades."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.draws import uniform, uniform_int
from tieout.functions.values import format_value
from tieout.labels import SIDES
from tieout.operators.explanations import (
    MISTYPED,
    NETTED,
    ORPHAN,
    RENUMBERED,
    SIMILAR,
    SPLIT,
    build_matchers,
)
from tieout.operators.frames import split_sides, make_struct, union_all
from tieout.operators.matching import PARTY_COLUMNS, find_valid_orphans
from tieout.operators.renumbering import resolve_id_chains
from tieout.operators.validation import filter_valid_rows
from tieout.session import concurrently
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec

# For each kind of case, the percentages of a trade's amount booked by A and by B. The lost trades
# are negative examples, which no matcher should match.
BOOKING_PERCENTS = {
    RENUMBERED: ((100,), (100,)),
    MISTYPED: ((100,), (100,)),
    SPLIT: ((100,), (50, 30, 20)),
    NETTED: ((60, 40), (75, 25)),
    "LOST_IN_A": ((), (100,)),
    "LOST_IN_B": ((100,), ()),
}
# The kinds of case that each matcher is expected to detect.
EXPECTED_KINDS_BY_MATCHER = {
    **{kind: [kind] for kind in (RENUMBERED, MISTYPED, SPLIT, NETTED)},
    SIMILAR: [RENUMBERED, MISTYPED],
}


def inject_test_cases(
    source: DataFrame, spec: ReconSpec, fraction: float = 0.02, seed: int = 0
) -> DataFrame:
    """Generate both feeds from the valid ``source`` trades, turning a ``fraction`` into cases of each kind.

    Rows of the same case share ``group`` and ``kind``; other rows have a null kind. Renumbered rows
    carry their ``old_id``. B's dates drift by up to 30 seconds, and pieces are two minutes apart.
    """
    sampled_kind = F.get(
        F.lit(list(BOOKING_PERCENTS)),
        F.floor(uniform(seed, "kind", "id") / fraction).cast("int"),
    )
    trades = filter_valid_rows(source, spec.columns).select(
        *spec.names, F.col("raw_id").alias("group"), sampled_kind.alias("kind")
    )
    splits_by_kind = [
        F.when(F.col("kind") == kind, _amount_splits(*percents))
        for kind, percents in BOOKING_PERCENTS.items()
    ]
    pieces = trades.select(
        "*", F.inline(F.coalesce(*splits_by_kind, _amount_splits((100,), (100,))))
    )

    kind, in_b = F.col("kind"), F.col("side") == "b"
    new_id = uniform_int(uniform(seed, "id", "id", "side", "piece"), 10**17, 10**18)
    has_new_id = kind.isin(RENUMBERED, SPLIT, NETTED) & (in_b | (F.col("piece") > 0))
    offset_seconds = 120 * F.col("piece") + F.when(
        in_b, uniform_int(uniform(seed, "drift", "id"), 0, 30)
    ).otherwise(0)
    values = {
        "id": F.when(has_new_id, new_id)
        .when((kind == MISTYPED) & in_b, _inject_id_typo(seed))
        .otherwise(F.col("id")),
        "date": F.timestamp_seconds(F.unix_seconds("date") - offset_seconds),
        "amount": F.expr(
            "round(amount * up_to / 100, 2) - round(amount * beyond / 100, 2)"
        ),
        **{name: F.col(name) for name in PARTY_COLUMNS},
    }
    old_id = F.when((kind == RENUMBERED) & in_b, F.col("group")).alias("old_id")
    formatted_columns = [
        format_value(spec[name], values[name]).alias(name) for name in spec.names
    ]
    return pieces.select("group", "kind", "side", old_id, *formatted_columns)


def score_matchers(
    test_data: DataFrame,
    spec: ReconSpec,
    expected_kinds: Mapping[str, list[str]] = EXPECTED_KINDS_BY_MATCHER,
) -> DataFrame:
    """Compute ``precision`` and ``recall`` for each matcher, run alone on the orphans of ``inject_test_cases``.

    A ``found`` group is ``correct`` if its members are exactly those of a case the matcher should detect.
    A case counts as ``planted`` only if all its rows are orphans, which excludes typos that collide with another id.
    """
    orphans = find_valid_orphans(*split_sides(test_data), spec)
    id_changes = test_data.filter("old_id IS NOT NULL").selectExpr(
        "old_id", "id AS new_id", "timestamp(0) AS changed_at"
    )
    matchers = build_matchers(resolve_id_chains(id_changes, spec), spec)
    cases = test_data.filter("kind IS NOT NULL").selectExpr(
        "group", "kind", "side", "id AS raw_id"
    )
    excluded_groups = cases.join(orphans, ORPHAN, "left_anti").select("group")
    eligible_cases = materialize(
        cases.join(excluded_groups, "group", "left_anti"), "cases"
    )

    def score_matcher(name: str) -> DataFrame:
        ground_truth = _group_checksums(
            eligible_cases.filter(F.col("kind").isin(expected_kinds[name])), "planted"
        )
        compared = ground_truth.join(
            _group_checksums(matchers[name](orphans), "found"), "signature", "full"
        )
        counts = [
            "count(planted) AS planted",
            "count(found) AS found",
            "count(planted AND found) AS correct",
        ]
        return compared.selectExpr(f"'{name}' AS matcher", *counts)

    scores = union_all(
        concurrently(
            test_data.sparkSession,
            *[partial(score_matcher, name) for name in expected_kinds],
        )
    )
    return scores.selectExpr(
        "*",
        "try_divide(correct, found) AS precision",
        "try_divide(correct, planted) AS recall",
    )


def _amount_splits(*percents_by_side: tuple[int, ...]) -> Column:
    """Build an array of each side's pieces, with cumulative percentage bounds ``beyond`` and ``up_to``."""
    return F.array(
        *[
            make_struct(
                side=side,
                piece=piece,
                beyond=sum(percents[:piece]),
                up_to=sum(percents[: piece + 1]),
            )
            for side, percents in zip(SIDES, percents_by_side)
            for piece in range(len(percents))
        ]
    )


def _inject_id_typo(seed: int) -> Column:
    """Return the id with its last digit repeated or dropped, or its first replaced or swapped with the second."""
    typo_exprs = [
        "concat(id, right(id, 1))",
        "left(id, length(id) - 1)",
        "concat(int(left(id, 1)) % 9 + 1, substring(id, 2))",
        "concat(reverse(left(id, 2)), substring(id, 3))",
    ]
    typo_index = uniform_int(uniform(seed, "slip", "id"), 0, len(typo_exprs) - 1).cast(
        "int"
    )
    return F.array(*map(F.expr, typo_exprs))[typo_index].try_cast("bigint")


def _group_checksums(members: DataFrame, flag_column: str) -> DataFrame:
    """Return one row per group with an order-independent checksum of its members."""
    checksum = F.sum(F.xxhash64(*ORPHAN).cast("decimal(19,0)"))
    return (
        members.groupBy("group")
        .agg(checksum.alias("signature"))
        .select("signature", F.lit(True).alias(flag_column))
    )
