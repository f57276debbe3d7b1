"""End-to-end second-pass matching of a run's orphan records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tieout.operators.explanations import build_matchers, explain
from tieout.operators.reconciliation import find_orphans
from tieout.operators.renumbering import resolve_id_chains
from tieout.session import concurrently
from tieout.sources.parquet import write_parquet
from tieout.sources.scratch import materialize
from tieout.spec import ReconSpec


def run_second_pass(
    feed_a: DataFrame,
    feed_b: DataFrame,
    notices: DataFrame,
    unresolved_path: str,
    spec: ReconSpec,
) -> DataFrame:
    """Return every orphan with its explanation, and write unresolved ones as raw strings to ``unresolved_path``."""
    orphans, id_chains = concurrently(
        feed_a.sparkSession,
        lambda: materialize(find_orphans(feed_a, feed_b, spec), "orphans"),
        lambda: resolve_id_chains(notices, spec),
    )
    explained = materialize(
        explain(orphans, build_matchers(id_chains, spec), spec), "explained-orphans"
    )
    raw_exprs = [f"raw_{name} AS {name}" for name in spec.names]
    write_parquet(
        explained.filter("group_id IS NULL").selectExpr(
            "side", *raw_exprs, "explanation"
        ),
        unresolved_path,
    )
    return explained.select("side", "raw_id", "explanation", "group_id", "group_size")
