"""A scorecard model that predicts event probability from a sum of log-odds, one term per factor.

It is a naive Bayes model with empirical Bayes shrinkage of each rate towards the overall rate.
Training is a single aggregation, and the model is a table that an analyst can read.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.frames import explode_structs, make_struct
from tieout.operators.skew import lookup_join
from tieout.sources.parquet import write_parquet

_OVERALL = "overall"
_SCHEMA = (
    "factor string, level bigint, row_count bigint, events bigint, log_odds double"
)


@dataclass(frozen=True)
class Scorecard:
    """A model saved at ``path``. ``factors`` maps each factor name to an expression for its integer level."""

    path: str
    factors: Mapping[str, Column]

    def train(self, df: DataFrame, label: Column) -> None:
        """Fit each level's log-odds relative to the overall rate and save the model."""
        levels = {**self.factors, _OVERALL: F.lit(0)}
        exploded = explode_structs(
            make_struct(factor=name, level=level.cast("bigint"))
            for name, level in levels.items()
        )
        counts = (
            df.select(label.alias("event"), exploded)
            .groupBy("factor", "level")
            .agg(F.count("*").alias("row_count"), F.count_if("event").alias("events"))
        )
        write_parquet(_with_log_odds(counts), self.path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column using the saved model. Levels unseen in training contribute zero log-odds."""
        model = df.sparkSession.read.schema(_SCHEMA).parquet(self.path)
        model_size, intercept = model.selectExpr(
            "count(*)", f"max(log_odds) FILTER (WHERE factor = '{_OVERALL}')"
        ).first()
        scored, log_odds = df, F.lit(intercept or 0.0)
        for name, level in self.factors.items():
            terms = model.filter(F.col("factor") == name).selectExpr(
                "level", f"log_odds AS {name}_term"
            )
            scored = lookup_join(
                scored.withColumn("level", level.cast("bigint")),
                terms,
                ["level"],
                "left",
                size=model_size,
            )
            log_odds += F.expr(f"coalesce({name}_term, 0)")
        return scored.select(*df.columns, (1 / (1 + F.exp(-log_odds))).alias("score"))


def _with_log_odds(counts: DataFrame) -> DataFrame:
    """Add ``log_odds``, shrinking each level's rate by the beta-binomial method of moments.

    The intraclass correlation ``icc`` estimates the share of the event's variance that lies between
    a factor's levels. Near 0 the factor is noise and all its terms shrink to zero; larger values give
    more weight to each level's observed rate.
    """
    factor_window = Window.partitionBy("factor")
    trials = F.col("row_count").cast("double")
    events = F.col("events")
    stats = counts.withColumns(
        {
            "total": F.sum("row_count").over(factor_window),
            "base": (F.sum(events).over(factor_window) + 0.5)
            / (F.sum("row_count").over(factor_window) + 1),
            "freedom": F.count("*").over(factor_window) - 1,
        }
    )
    total = F.col("total")
    base_rate = F.col("base")
    dof = F.col("freedom")

    def exact_sum(term: Column) -> Column:
        return F.sum(term.cast("decimal(28,9)")).over(factor_window).cast("double")

    chi_square = exact_sum(
        (events - trials * base_rate) ** 2 / (trials * base_rate * (1 - base_rate))
    )
    raw_icc = F.try_divide(
        chi_square - dof,
        F.greatest(total - exact_sum(trials**2 / total) - dof, F.lit(0)),
    )
    icc = F.least(F.greatest(raw_icc, F.lit(1e-9)), F.lit(0.5))
    prior_strength = 1 / icc - 1
    smoothed = stats.withColumn(
        "rate", (events + prior_strength * base_rate) / (trials + prior_strength)
    )
    log_odds = f"ln(rate / (1 - rate)) - IF(factor = '{_OVERALL}', 0, ln(base / (1 - base))) AS log_odds"
    return smoothed.selectExpr(*counts.columns, log_odds)
