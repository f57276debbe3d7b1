"""One-to-one matching of ``find_valid_orphans`` rows without generating every candidate pair.

Identical purchases on a high-volume card are all candidates for each other, regardless of date. The
ranking is therefore processed in stages of increasing date gap, each over the orphans still unmatched,
and groups of mutually tied orphans are paired by position.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.values import to_base_units
from tieout.labels import MATCHED, SIDES
from tieout.operators.assignment import (
    ID_COLUMNS,
    greedy_matching,
    find_mutual_best_groups,
)
from tieout.operators.frames import (
    split_sides,
    explode_structs,
    make_struct,
    suffixed,
    union_all,
)
from tieout.operators.matching import (
    UNBOUNDED_DATE_GAP,
    PARTY_COLUMNS,
    pair_summary_columns,
    match_candidates,
)
from tieout.operators.ordered import with_running_aggregates
from tieout.operators.skew import repartition_by_row_count, size_aware_join
from tieout.sources.scratch import materialize
from tieout.spec import FieldSpec, ReconSpec

UNMATCHED = "UNMATCHED"

# Each orphan is exploded into many buckets, and a task holds the buckets of all its orphans in memory.
ORPHANS_PER_TASK = 100_000

# Sort keys for ranking candidates, best first. Ties are broken by id.
_PRIORITY_COLUMNS = ("broken", "date_gap_seconds")


def match_one_to_one(
    orphans: DataFrame, spec: ReconSpec, pairs_per_orphan: float = 4
) -> DataFrame:
    """Assign each orphan at most one of its ``match_candidates`` and mark the rest ``UNMATCHED``.

    Candidates are ranked with full matches first, then by date gap, then by ids as strings.
    ``pairs_per_orphan`` controls the size of each stage and does not affect the result.
    """
    gap_steps = (
        int(max(_tolerance(spec["date"]), 1) * 8**exponent) for exponent in range(-1, 8)
    )
    date_gaps = sorted(
        {0, *[gap for gap in gap_steps if gap < UNBOUNDED_DATE_GAP], UNBOUNDED_DATE_GAP}
    )
    matches = []
    while date_gaps:
        repartitioned = repartition_by_row_count(orphans, ORPHANS_PER_TASK)
        gaps_within_budget = _date_gaps_within_budget(
            repartitioned, spec, date_gaps, pairs_per_orphan
        )
        max_gap = max(gaps_within_budget, default=date_gaps[0])
        date_gaps = date_gaps[date_gaps.index(max_gap) + 1 :]
        if not gaps_within_budget:
            matches.append(
                materialize(
                    _pair_mutual_best_groups(orphans, spec, max_gap), "accepted"
                )
            )
            orphans = materialize(_filter_unmatched(orphans, matches[-1]), "orphans")
            repartitioned = repartition_by_row_count(orphans, ORPHANS_PER_TASK)
        matches.append(
            greedy_matching(
                _get_top_candidates(repartitioned, spec, max_gap),
                [*_PRIORITY_COLUMNS, *ID_COLUMNS],
            )
        )
        orphans = _filter_unmatched(orphans, matches[-1])
        if date_gaps:
            orphans = materialize(orphans, "orphans")
    id_exprs = [f"IF(side = '{side}', raw_id, NULL) AS id_{side}" for side in SIDES]
    unmatched = orphans.selectExpr(*id_exprs, f"'{UNMATCHED}' AS status")
    return union_all([*matches, unmatched]).select(
        *ID_COLUMNS, "status", "date_gap_seconds"
    )


def _tolerance(field: FieldSpec) -> int:
    return field.to_units(field.tolerance)


def _get_top_candidates(orphans: DataFrame, spec: ReconSpec, max_gap: int) -> DataFrame:
    """Return the top candidates within ``max_gap``. Breaks rank last, so are deferred until it covers all full matches."""
    candidates = match_candidates(orphans, spec, max_gap).withColumn(
        "broken", F.col("status") != MATCHED
    )
    return (
        candidates
        if max_gap >= _tolerance(spec["date"])
        else candidates.filter("NOT broken")
    )


def _filter_unmatched(orphans: DataFrame, matches: DataFrame) -> DataFrame:
    matched_ids = matches.select(
        explode_structs(
            make_struct(side=side, raw_id=F.col(f"id_{side}")) for side in SIDES
        )
    )
    return orphans.join(matched_ids, ["side", "raw_id"], "left_anti")


def _date_gaps_within_budget(
    orphans: DataFrame,
    spec: ReconSpec,
    date_gaps: Sequence[int],
    pairs_per_orphan: float,
) -> Sequence[int]:
    """Return the prefix of the ascending ``date_gaps`` estimated to stay within ``pairs_per_orphan``.

    The pair count grows with the gap, so try the widest first, which usually fits, then binary search the rest.
    """

    def exceeds_budget(max_gap: int) -> bool:
        return _estimate_pairs_per_orphan(orphans, spec, max_gap) > pairs_per_orphan

    if not exceeds_budget(date_gaps[-1]):
        return date_gaps
    return date_gaps[: bisect_left(date_gaps[:-1], True, key=exceeds_budget)]


def _estimate_pairs_per_orphan(
    orphans: DataFrame, spec: ReconSpec, max_gap: int
) -> float:
    """Estimate the pairs per orphan among similar purchases within ``max_gap``, using only counts.

    Orphans are counted in overlapping buckets spanning twice the date gap and twice the amount tolerance,
    so that no close pair is missed.
    """

    def assign_buckets(value: Column, width: int) -> Column:
        bucket = F.floor(value / max(width, 1))
        return F.explode(F.array(bucket, bucket + 1)) if width else bucket

    time_bucketed = orphans.withColumn(
        "time_cell", assign_buckets(F.unix_seconds("date"), max_gap)
    )
    bucketed = time_bucketed.withColumn(
        "amount_cell",
        assign_buckets(
            to_base_units(spec["amount"], "amount"), _tolerance(spec["amount"])
        ),
    )
    counts = bucketed.groupBy(*PARTY_COLUMNS, "time_cell", "amount_cell").agg(
        F.count("*").alias("orphans"),
        F.expr("double(count_if(side = 'a')) * count_if(side = 'b') AS pairs"),
    )
    return counts.selectExpr("sum(pairs) / sum(orphans)").first()[0] or 0.0


def _pair_mutual_best_groups(
    orphans: DataFrame, spec: ReconSpec, max_gap: int
) -> DataFrame:
    """Pair the n-th A orphan with the n-th B orphan, by id, in each group from ``find_mutual_best_groups``.

    Greedy matching would produce the same pairs, since a group's candidates are tied except for their ids.
    Groups are computed on deduplicated field values, which avoids generating pairs for every identical orphan.
    """
    content_key = F.concat_ws(
        " ", *[to_base_units(field, field.name).cast("string") for field in spec.fields]
    )
    deduplicated = materialize(
        orphans.withColumn("raw_id", content_key).drop(spec.key.name).distinct(),
        "contents",
    )
    candidates = _get_top_candidates(
        repartition_by_row_count(deduplicated, ORPHANS_PER_TASK), spec, max_gap
    )
    groups = find_mutual_best_groups(candidates, _PRIORITY_COLUMNS).withColumnRenamed(
        "id", "content"
    )
    members = size_aware_join(
        orphans.withColumns({"content": content_key, "turn": F.lit(1)}),
        groups,
        ["side", "content"],
    )
    ranked = with_running_aggregates(
        members, ["crowd", "side"], ["raw_id"], sums=["turn"]
    )
    join_keys = ["crowd", "running_turn"]
    a, b = (
        suffixed(df, side, join_keys) for df, side in zip(split_sides(ranked), SIDES)
    )
    return a.join(b, join_keys).select(*pair_summary_columns(spec))
