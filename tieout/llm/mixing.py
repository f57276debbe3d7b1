"""Mixing data sources to target weights with token-level precision.

Each source is included in full as many times as fits within its target. The remaining budget is filled by
stratified sampling: documents are grouped by exact length, and a subset-sum solver determines how many of
each length get an extra copy (see ``knapsack``). Those with the lowest seeded hash (``draw``) are selected.
The plan is therefore one cutoff per source and length, which is joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.knapsack import fit_budget
from tieout.llm.rows import pack_rows, unpack_rows
from tieout.llm.tasks import Columns, annotate, map_groups, take
from tieout.llm.texts import Words
from tieout.operators.ordered import with_running_aggregates
from tieout.operators.skew import size_aware_join
from tieout.sources.scratch import materialize, materialize_with_count

_STRATUM_KEYS = ("origin", "size")


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in the text when split on ASCII whitespace (0 for null text)."""
    return annotate(docs, lambda texts: [Words(texts).counts], "size long")


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    distinct_sources = docs.select("source", _source_key().alias("origin")).distinct()
    sources = materialize(distinct_sources.withColumn("place", F.lit(1)), "sources")
    cycle_index = (F.col("running_place") - 1) % len(weight_cycle)
    weight = F.lit([float(weight) for weight in weight_cycle])[cycle_index.cast("int")]
    return with_running_aggregates(sources, [], ["origin"], sums=["place"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and the ``source_size`` and ``target`` of its source.

    Documents must have a ``source`` and a ``size`` in words or tokens. The budget is ``share`` times the total
    size, split across sources by ``weight``. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed by weight. Copy counts within a source differ by at most one.

    Null is treated as a regular source. Sources without a positive weight get no budget, and multiple weights
    for one source are summed. Documents of null or zero size get no copies. Every row is a separate document,
    even if its id is null or duplicated. The selection depends on ``seed`` and the rows, but not on row order.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    rows = pack_rows(
        docs, origin=_source_key(), size=size, draw=F.xxhash64(F.lit(seed), "doc_id")
    )
    draw_counts = materialize(
        rows.groupBy(*_STRATUM_KEYS, "draw").agg(F.count("*").alias("tied")), "draws"
    )
    strata = materialize(
        draw_counts.groupBy(*_STRATUM_KEYS).agg(F.sum("tied").alias("documents")),
        "lengths",
    )
    budgets = size_aware_join(
        strata, _compute_targets(strata, weights, share, max_copies), ["origin"]
    )
    quota_schema = "origin string, size long, source_size long, target double, passes long, quota long"
    quotas = map_groups(
        budgets, ["origin"], partial(_compute_quotas, seed), quota_schema
    )
    cutoffs, split_tie_count = materialize_with_count(
        _compute_cutoffs(draw_counts, quotas), "cut-offs", "quota > 0 AND quota < tied"
    )

    with_cutoffs = size_aware_join(rows, cutoffs, _STRATUM_KEYS)
    if split_tie_count:
        needs_tiebreak = F.expr("draw = cut_off AND quota > 0 AND quota < tied")
        with_cutoffs = (
            with_cutoffs.filter(~needs_tiebreak)
            .withColumn("place", F.lit(1))
            .unionByName(_rank_ties(with_cutoffs.filter(needs_tiebreak)))
        )
    else:
        with_cutoffs = with_cutoffs.withColumn("place", F.lit(1))
    copies = F.expr(
        "IF(size = 0, 0, passes + int(draw < cut_off OR draw = cut_off AND place <= quota))"
    )
    return unpack_rows(
        with_cutoffs.withColumn("copies", copies), ["source_size", "target", "copies"]
    )


def mix_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Apply ``plan_mix`` using word counts and return one row per document ``copy``, numbered from 1."""
    with_sizes = with_word_counts(
        docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    )
    selected_docs = plan_mix(with_sizes.drop("text"), weights, **options).filter(
        "copies > 0"
    )
    return unpack_rows(
        selected_docs.selectExpr(
            "document AS row", "explode(sequence(1, copies)) AS copy"
        ),
        ["copy"],
    )


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that preserves its sort order, with null last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _compute_targets(
    strata: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute source targets by water-filling: raise the size per unit weight until uncapped sources absorb the rest."""
    source_sizes = strata.groupBy("origin").agg(
        F.expr("sum(size * documents) AS source_size")
    )
    source_weights = weights.groupBy(_source_key().alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    joined = source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = materialize(joined, "sources")
    cap = F.col("source_size") * max_copies
    size_per_weight = 0.0
    previous_capped_count = -1
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        remaining_budget_expr = F.sum(
            F.col("source_size") * share - F.when(is_capped, cap).otherwise(0)
        )
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            remaining_budget_expr,
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= previous_capped_count or not uncapped_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(F.col("weight") * size_per_weight, cap).alias("target"),
            )
        size_per_weight = remaining_budget / uncapped_weight
        previous_capped_count = capped_count


def _compute_quotas(seed: int, source: Columns) -> tuple[np.ndarray, ...]:
    """Compute the number of full passes and the quota for each document length in one source.

    A source has at most ``sqrt(2 * source_size)`` distinct lengths, which bounds the group size.
    """
    source = take(source, np.argsort(source["size"]))
    passes, remaining_budget = divmod(
        round(source["target"][0]), max(1, int(source["source_size"][0]))
    )
    quotas = fit_budget(source["size"], source["documents"], remaining_budget, seed)
    return (
        *[source[name] for name in (*_STRATUM_KEYS, "source_size", "target")],
        np.full(len(quotas), passes),
        quotas,
    )


def _compute_cutoffs(draw_counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the draw at which each stratum reaches its quota, and the ``quota`` left for the rows ``tied`` there."""
    ranked = size_aware_join(
        with_running_aggregates(draw_counts, _STRATUM_KEYS, ["draw"], sums=["tied"]),
        quotas,
        _STRATUM_KEYS,
    )
    return ranked.filter(
        "greatest(quota, 1) BETWEEN running_tied - tied + 1 AND running_tied"
    ).selectExpr(
        *_STRATUM_KEYS,
        "source_size",
        "target",
        "passes",
        "draw AS cut_off",
        "tied",
        "quota - running_tied + tied AS quota",
    )


def _rank_ties(tied_rows: DataFrame) -> DataFrame:
    """Rank rows tied at a cutoff, such as those with the same id. Identical rows are interchangeable."""
    sort_keys = {
        "content": F.xxhash64(F.to_json("row")),
        "serial": F.monotonically_increasing_id(),
    }
    with_sort_keys = materialize(
        tied_rows.withColumns({**sort_keys, "place": F.lit(1)}), "ties"
    )
    return with_running_aggregates(
        with_sort_keys, _STRATUM_KEYS, list(sort_keys), sums=["place"]
    ).selectExpr(*tied_rows.columns, "running_place AS place")
