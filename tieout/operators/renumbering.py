"""Resolve and apply side B's notices of trade id changes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.frames import suffixed
from tieout.operators.graph import resolve_link_chains
from tieout.operators.reconciliation import append_rejected, classify_outcomes
from tieout.operators.skew import materialize_hot_keys, salt_sides
from tieout.operators.validation import check_keys, split_by_key, filter_valid_rows
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec


def resolve_id_chains(id_changes: DataFrame, spec: ReconSpec) -> DataFrame:
    """Resolve each ``old_id`` to its ``final_id`` and number of ``hops``, flagging cycles as ``looped``.

    If an id has several changes, the latest is used, with ties broken by the highest new id.
    """
    id_fields = [replace(spec.key, name=name) for name in ("old_id", "new_id")]
    links = (
        filter_valid_rows(id_changes, id_fields, ["changed_at"])
        .groupBy(F.col("old_id").alias("node"))
        .agg(F.expr("max(struct(changed_at, new_id)).new_id AS target"))
    )
    return resolve_link_chains(links).selectExpr(
        "node AS old_id", "last AS final_id", "hops", "last IS NULL AS looped"
    )


def reconcile_renumbered(
    feed_a: DataFrame, feed_b: DataFrame, chains: DataFrame, spec: ReconSpec
) -> DataFrame:
    """Like ``reconcile``, but join A's rows on their final id and report the chain length as ``hops``.

    ``chains`` is the output of ``resolve_id_chains``. The checks for invalid and duplicate ids still
    use the original ids.
    """
    id_mapping = chains.filter("NOT looped").selectExpr(
        "old_id AS slot", "final_id", "hops"
    )
    mapped_a = check_keys(feed_a, spec).join(id_mapping, "slot", "left")
    remapped_columns = {
        "slot": F.expr("IF(key_issue IS NULL, coalesce(final_id, slot), slot)"),
        "hops": F.expr("IF(key_issue IS NULL, hops, NULL)"),
    }
    pairable_a, rejected_a = split_by_key(
        materialize(
            mapped_a.withColumns(remapped_columns).drop("final_id"), "renumbered"
        )
    )
    pairable_b, rejected_b = split_by_key(check_keys(feed_b, spec))
    outcomes = classify_outcomes(
        append_rejected(
            _join_merged_ids(pairable_a, pairable_b), rejected_a, rejected_b
        ),
        spec,
    )
    return outcomes.withColumn("hops", F.expr("coalesce(hops_a, 0)")).drop("hops_a")


def _join_merged_ids(pairable_a: DataFrame, pairable_b: DataFrame) -> DataFrame:
    """Full outer join on ``slot``, salting hot keys because many A rows may resolve to the same id."""
    hot_keys = materialize_hot_keys(pairable_a, ["slot"])
    if hot_keys is None:
        return suffixed(pairable_a, "a").join(
            suffixed(pairable_b, "b"), F.expr("slot_a = slot_b"), "full"
        )
    salted_a, replicated_b = salt_sides(pairable_a, pairable_b, ["slot"], hot_keys)
    pairs = suffixed(salted_a, "a").join(
        suffixed(replicated_b, "b"),
        F.expr("slot_a = slot_b AND salt_a = salt_b"),
        "full",
    )
    # A hot key always has A rows, so a replicated B row that is unmatched for one salt is not an orphan.
    return pairs.filter("slot_a IS NOT NULL OR salts_b IS NULL").drop(
        "salt_a", "salt_b", "salts_a", "salts_b"
    )
