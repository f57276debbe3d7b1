"""Incremental jobs that combine a new run with the stored results of earlier runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.utc import utc_month
from tieout.labels import QUARANTINE, RECONCILED
from tieout.operators.frames import union_all
from tieout.operators.reconciliation import reconciled_rows, stamp_run
from tieout.operators.rework import (
    STILL_OPEN,
    is_repairable,
    repair_pairs,
    settle_orphans,
)
from tieout.operators.skew import lookup_join
from tieout.session import concurrently
from tieout.sources.parquet import Partition, PartitionedTable, write_parquet
from tieout.sources.results import StoredResults, result_schema
from tieout.sources.scratch import materialize, materialize_with_count
from tieout.sources.warehouse import MONTH_COLUMN
from tieout.spec import TRADES, ReconSpec, Run


@dataclass(frozen=True)
class ReconciledHistory:
    """A ``reconciled`` table of trades accumulated across runs, partitioned by month of ``date_a``."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> PartitionedTable:
        schema = StructType.fromDDL(
            f"{result_schema(RECONCILED, TRADES)}, {MONTH_COLUMN} date"
        )
        return PartitionedTable(self.spark, self.path, schema, MONTH_COLUMN)

    def load(self, reconciled: DataFrame) -> None:
        self._table.overwrite(_with_month(reconciled))

    def read(self) -> DataFrame:
        return self._table.read().drop(MONTH_COLUMN)

    def merge(self, reconciled: DataFrame) -> DataFrame:
        """Upsert a run's pairs by id, replacing all matching rows in any month partition.

        Only changed partitions are rewritten, so merging the same run again writes nothing. An
        interrupted merge is completed first. Returns the merged table with each row's ``origin``:
        ``KEPT``, ``REPLACED`` or ``INSERTED``.
        """
        table = self._table
        table.finish_swap()
        incoming, incoming_count = materialize_with_count(
            _with_month(reconciled), "incoming-pairs"
        )
        incoming_ids = incoming.select("id").distinct()
        matched = lookup_join(
            table.read(), incoming_ids, ["id"], "left_semi", size=incoming_count
        )
        replaced, replaced_count = materialize_with_count(matched, "outgoing-pairs")
        changed = _changed_months(table, incoming, replaced)
        retained = lookup_join(
            table.read(changed),
            replaced.select("id").distinct(),
            ["id"],
            "left_anti",
            size=replaced_count,
        )
        table.replace_partitions(
            changed, retained.unionByName(incoming.filter(table.within(changed)))
        )

        tagged_ids = union_all(
            [incoming.select("id"), replaced.selectExpr("id", "true AS stored")]
        )
        origins = tagged_ids.groupBy("id").agg(
            F.expr("IF(bool_or(stored), 'REPLACED', 'INSERTED') AS origin")
        )
        return lookup_join(
            self.read(), origins, ["id"], "left", size=incoming_count
        ).fillna({"origin": "KEPT"})


def _with_month(reconciled: DataFrame) -> DataFrame:
    return reconciled.withColumn(MONTH_COLUMN, utc_month("date_a"))


def _changed_months(
    table: PartitionedTable, incoming: DataFrame, replaced: DataFrame
) -> set[Partition]:
    """Return the month partitions where the incoming rows differ from the rows being replaced.

    Row counts identify most changes. Row contents are compared only where the counts are equal.
    """
    new_counts = table.partitions_of(incoming)
    old_counts = table.partitions_of(replaced)
    same_count_months = {
        month for month in new_counts if new_counts[month] == old_counts[month]
    }
    changed = {*new_counts, *old_counts} - same_count_months
    if same_count_months:
        deltas = union_all(
            [
                incoming.withColumn("move", F.lit(1)),
                replaced.withColumn("move", F.lit(-1)),
            ]
        )
        net = (
            deltas.filter(table.within(same_count_months))
            .groupBy(incoming.columns)
            .agg(F.sum("move").alias("net"))
        )
        changed.update(table.partitions_of(net.filter("net <> 0")))
    return changed


def clear_orphans(
    quarantine: DataFrame, feeds: DataFrame, unresolved_path: str, spec: ReconSpec
) -> DataFrame:
    """Return the result of ``settle_orphans`` and write unresolved orphans as the next run's quarantine."""
    settled = materialize(settle_orphans(quarantine, feeds, spec), "settled-orphans")
    write_parquet(
        settled.filter(F.col("outcome") == STILL_OPEN).select(quarantine.columns),
        unresolved_path,
    )
    return settled


def release_repaired(
    quarantine: DataFrame, results: StoredResults, run: Run
) -> DataFrame:
    """Return the result of ``repair_pairs`` and write the released pairs and remaining quarantine to ``results``.

    Released pairs are stamped with this run's metadata; all other rows are unchanged.
    """
    spec = results.spec.at(run.started_at)
    repaired = materialize(repair_pairs(quarantine, spec), "repaired-pairs")
    remaining = quarantine.filter(~is_repairable(spec)).unionByName(
        repaired.filter("NOT released").select("stored.*")
    )
    concurrently(
        results.spark,
        lambda: results.write(
            RECONCILED, reconciled_rows(stamp_run(repaired, run), spec)
        ),
        lambda: results.write(QUARANTINE, remaining),
    )
    return repaired
