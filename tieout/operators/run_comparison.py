"""Compare a run with the previous one, as a check for production feeds, which have no manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.measures import break_amount, total_usd
from tieout.operators.frames import union_all
from tieout.sources.scratch import materialize

_RUNS = ("before", "now")


def outcome_drift(
    previous: DataFrame,
    current: DataFrame,
    ratio_threshold: float = 1.5,
    z_threshold: float = 4,
) -> DataFrame:
    """Return each outcome's share of two runs and whether it ``drifted``. Both inputs need an ``outcome`` column.

    Any change is statistically significant on large feeds, and shares are noisy on small ones. Drift therefore
    requires both a share ratio above ``ratio_threshold`` and an absolute two-proportion ``z_score`` above
    ``z_threshold``.
    """
    combined = union_all(
        run.selectExpr("outcome", f"'{name}' AS run")
        for name, run in zip(_RUNS, (previous, current))
    )
    aggregated = combined.groupBy("outcome").agg(
        *[F.expr(f"count_if(run = '{run}') AS rows_{run}") for run in _RUNS]
    )
    counts = materialize(aggregated, "outcome-counts")
    return (
        counts.withColumns(
            {
                f"all_{run}": counts.select(F.sum(f"rows_{run}")).scalar()
                for run in _RUNS
            }
        )
        .withColumns(
            {f"share_{run}": F.try_divide(f"rows_{run}", f"all_{run}") for run in _RUNS}
        )
        .withColumn(
            "pooled", F.expr("(rows_before + rows_now) / (all_before + all_now)")
        )
        .withColumn(
            "variance",
            F.expr(
                "pooled * (1 - pooled) * (try_divide(1, all_before) + try_divide(1, all_now))"
            ),
        )
        .withColumn(
            "z_score", F.expr("try_divide(share_now - share_before, sqrt(variance))")
        )
        .withColumn(
            "large",
            F.expr(
                f"greatest(share_before, share_now) > {ratio_threshold} * least(share_before, share_now)"
            ),
        )
        .withColumn(
            "drifted", F.expr(f"(large AND abs(z_score) > {z_threshold}) IS TRUE")
        )
        .select(*counts.columns, "share_before", "share_now", "z_score", "drifted")
    )


def restatements(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Count the trades present in both ``reconciled`` tables by previous and current status.

    This shows how many breaks were resolved and how many matches became breaks. A trade with several
    pairs in one run is represented by the pair with the largest exposure.
    """
    pair = F.struct(break_amount().alias("exposure"), "status")
    combined = union_all(
        run.select("id", pair.alias(name))
        for name, run in zip(_RUNS, (previous, current))
    )
    restated = (
        combined.groupBy("id")
        .agg(*[F.max(run).alias(run) for run in _RUNS])
        .dropna(subset=_RUNS)
    )
    return restated.groupBy(
        *[F.col(f"{run}.status").alias(f"status_{run}") for run in _RUNS]
    ).agg(
        F.count("*").alias("trades"),
        *[total_usd(f"{run}.exposure").alias(f"exposure_{run}_usd") for run in _RUNS],
    )
