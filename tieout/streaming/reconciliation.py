"""Incremental reconciliation of two streaming feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.labels import TARGETS
from tieout.operators.frames import union_sides, split_sides, union_all
from tieout.operators.reconciliation import reconcile
from tieout.operators.skew import lookup_join
from tieout.operators.validation import TRADE, with_trade
from tieout.plans.revisions import RevisableResults
from tieout.session import cached
from tieout.sources.scratch import materialize, scratch_scope
from tieout.sources.segments import SegmentedTable
from tieout.sources.stripes import STRIPE, get_stripe_filter_and_count
from tieout.spec import Run
from tieout.streaming.runtime import StreamJob


def start_reconciliation(
    feed_a: DataFrame,
    feed_b: DataFrame,
    results: RevisableResults,
    job: StreamJob,
    run: Run | None = None,
) -> list[StreamingQuery]:
    """Incrementally update ``results`` to match a full reconciliation of all rows received so far.

    An arbitrarily late row can change an earlier outcome, so rows are stored in a history table rather
    than in streaming state. Each micro-batch is appended to it, and the affected trades are reconciled
    again from their full history. Only the batch and those trades' results are written. Each table records
    its last committed batch ID, so a replay after a crash is idempotent. If ``run`` is omitted, each
    batch gets a new run.

    Most trades in a batch are new. Existing trades are identified by ID alone, and only those need
    their history loaded and their stored results replaced.
    """
    input_df = with_trade(
        union_sides(feed_a, feed_b).select("side", *results.spec.names), results.spec
    )
    striped_df = input_df.withColumn(STRIPE, results.stripe)
    history_table = SegmentedTable(
        results.spark, job.path("seen"), striped_df.schema, partitioned_by=[STRIPE]
    )

    def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_run = run or Run()
        if history_table.note() != batch_id:
            history_table.change(batch_df, note=batch_id)
        history_df, new_df = history_table.read_divided()
        with scratch_scope(results.spark):
            existing_trades_df = _find_existing_trades(
                new_df,
                _get_lookup_tables(history_df, history_table.version() - 1, results),
                results.stripe,
            )
            affected_df = new_df.unionByName(
                _get_rows_for_trades(existing_trades_df, history_df)
            )
            outcomes = reconcile(
                *split_sides(affected_df), results.spec.at(batch_run.started_at)
            )
            results.replace(existing_trades_df, outcomes, batch_run, batch_id)

    return [
        job.start(
            results.spark,
            "reconciliation",
            striped_df.writeStream.foreachBatch(reconcile_batch),
        )
    ]


def _get_lookup_tables(
    history_df: DataFrame, num_batches: int, results: RevisableResults
) -> list[DataFrame]:
    """Return DataFrames that together cover every trade in the stored results or in ``history_df``.

    If the results reflect exactly the ``num_batches`` batches in ``history_df``, their keys are enough:
    they cover the same trades and list each pair only once. After a load or a partially committed batch,
    either source may contain trades missing from the other.
    """
    tables = [results.table(target) for target in TARGETS]
    expected_commit = (num_batches, num_batches - 1 if num_batches else None)
    if any((table.version(), table.note()) != expected_commit for table in tables):
        return [history_df, *[table.read() for table in tables]]
    return [table.read_keys() for table in tables if table.version()]


def _find_existing_trades(
    new_df: DataFrame, tables: list[DataFrame], stripe: Column
) -> DataFrame:
    """Return the distinct trades in ``new_df`` that already exist in any of the stripe-partitioned ``tables``."""
    if not tables:
        return new_df.select(TRADE, STRIPE).limit(0)
    with cached(
        new_df.filter(F.col(TRADE).isNotNull()).select(TRADE).distinct()
    ) as batch_keys_df:
        stripe_filter, trade_count = get_stripe_filter_and_count(
            batch_keys_df.withColumn(STRIPE, stripe)
        )
        stored_keys_df = union_all(
            df.filter(stripe_filter).select(TRADE, STRIPE) for df in tables
        )
        # Use an inner join: Spark would push a semi join into each union branch and broadcast the cached IDs for each.
        existing_trades_df = lookup_join(
            stored_keys_df, batch_keys_df, [TRADE], "inner", size=trade_count
        )
        return materialize(existing_trades_df.distinct(), "known-trades")


def _get_rows_for_trades(trades_df: DataFrame, rows: DataFrame) -> DataFrame:
    stripe_filter, trade_count = get_stripe_filter_and_count(trades_df)
    return materialize(
        lookup_join(
            rows.filter(stripe_filter),
            trades_df.select(TRADE),
            [TRADE],
            "left_semi",
            size=trade_count,
        ),
        "rows",
    )
