"""Waterfall matching: apply matchers in priority order, so that each orphan gets at most one explanation.

A *matcher* takes the output of ``find_valid_orphans`` and returns one row per match group member:
``group``, ``side`` and ``raw_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.values import all_in_domain
from tieout.labels import MULTI_BREAK
from tieout.operators.frames import split_sides, union_all
from tieout.operators.matching import mistyped_ids, match_offsetting_pairs, split_trades
from tieout.operators.netting import netted_groups
from tieout.operators.one_to_one import UNMATCHED, match_one_to_one
from tieout.operators.skew import size_aware_join, tiled_join
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec

RENUMBERED = "RENUMBERED"
MISTYPED = "MISTYPED"
NETTED = "NETTED"
SPLIT = "SPLIT"
SIMILAR = "SIMILAR"
REVERSED = "REVERSED"
UNEXPLAINED = "UNEXPLAINED"
INVALID = "INVALID"

Matcher = Callable[[DataFrame], DataFrame]
ORPHAN = ["side", "raw_id"]


def build_matchers(id_chains: DataFrame, spec: ReconSpec) -> dict[str, Matcher]:
    """Return the matchers, strongest evidence first. ``id_chains`` is the output of ``resolve_id_chains``."""

    def match_renumbered(orphans: DataFrame) -> DataFrame:
        orphans_a, orphans_b = split_sides(orphans)
        resolved_ids = orphans_a.selectExpr("raw_id AS id_a", "id AS old_id").join(
            id_chains.filter("NOT looped"), "old_id"
        )
        return _pairs_to_members(
            tiled_join(
                resolved_ids,
                orphans_b.selectExpr("raw_id AS id_b", "id AS final_id"),
                ["final_id"],
            )
        )

    def match_mistyped(orphans: DataFrame) -> DataFrame:
        return _pairs_to_members(
            mistyped_ids(orphans, spec).filter(F.col("status") != MULTI_BREAK)
        )

    def match_netted(orphans: DataFrame) -> DataFrame:
        group_expr = (
            "to_json(struct(rule, group_id, client_id, card_id, total_a)) AS group"
        )
        return netted_groups(orphans, spec).selectExpr(group_expr, *ORPHAN)

    def match_split(orphans: DataFrame) -> DataFrame:
        pieces_expr = "transform(piece_ids, piece -> struct(IF(side = 'a', 'b', 'a') AS side, piece AS raw_id))"
        members_expr = f"inline(array_append({pieces_expr}, struct(side, raw_id)))"
        return split_trades(orphans, spec).selectExpr(
            "concat(side, raw_id) AS group", members_expr
        )

    def match_similar(orphans: DataFrame) -> DataFrame:
        return _pairs_to_members(
            match_one_to_one(orphans, spec).filter(F.col("status") != UNMATCHED)
        )

    def match_reversed(orphans: DataFrame) -> DataFrame:
        ids_expr = "explode(array(booking_id, reversal_id)) AS raw_id"
        return match_offsetting_pairs(orphans).selectExpr(
            "concat(side, booking_id) AS group", "side", ids_expr
        )

    return {
        RENUMBERED: match_renumbered,
        MISTYPED: match_mistyped,
        NETTED: match_netted,
        SPLIT: match_split,
        SIMILAR: match_similar,
        REVERSED: match_reversed,
    }


def explain(
    orphans: DataFrame, matchers: Mapping[str, Matcher], spec: ReconSpec
) -> DataFrame:
    """Add an ``explanation`` to the output of ``find_orphans``, plus ``group_id`` and ``group_size`` if matched.

    Each matcher receives only the valid orphans that earlier matchers left unmatched. Groups from the same
    matcher that share an orphan conflict, and are all dropped. A group's id is its smallest member, e.g. ``a:30``.
    """
    is_valid = all_in_domain(spec.fields)
    unmatched_df = orphans.filter(is_valid).select(*ORPHAN, *spec.names)
    explained_dfs = []
    for name, matcher in matchers.items():
        if explained_dfs:
            unmatched_df = materialize(
                unmatched_df.join(explained_dfs[-1], ORPHAN, "left_anti"), "orphans"
            )
        members = _drop_conflicting_groups(materialize(matcher(unmatched_df), "groups"))
        explained_dfs.append(members.withColumn("explanation", F.lit(name)))
    explanation = F.coalesce(
        "explanation", F.when(is_valid, UNEXPLAINED).otherwise(INVALID)
    )
    return orphans.join(union_all(explained_dfs), ORPHAN, "left").withColumn(
        "explanation", explanation
    )


def _pairs_to_members(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "to_json(array(id_a, id_b)) AS group",
        "stack(2, 'a', id_a, 'b', id_b) AS (side, raw_id)",
    )


def _drop_conflicting_groups(members: DataFrame) -> DataFrame:
    conflicts = (
        members.groupBy(ORPHAN).agg(F.count("*").alias("claims")).filter("claims > 1")
    )
    groups = (
        size_aware_join(members, conflicts, ORPHAN, "left")
        .groupBy("group")
        .agg(
            F.min(F.concat_ws(":", *ORPHAN)).alias("group_id"),
            F.count("*").alias("group_size"),
            F.max("claims").alias("claims"),
        )
    )
    return size_aware_join(
        members, groups.filter("claims IS NULL").drop("claims"), ["group"]
    ).drop("group")
