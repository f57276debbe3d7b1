"""Backfill one reconciliation per arrival day over a range of past dates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.utc import utc_day, utc_midnight
from tieout.labels import LABEL_COLUMN, QUARANTINE, RECONCILED, TARGETS
from tieout.operators.frames import union_all
from tieout.operators.reconciliation import (
    STAMP_COLUMNS,
    quarantined_rows,
    reconcile,
    reconciled_rows,
    without_unstored_values,
)
from tieout.session import cached, concurrently
from tieout.sources import files
from tieout.sources.parquet import PartitionedTable
from tieout.sources.results import result_schema
from tieout.spec import TRADES, ColumnLimit, ReconSpec

RUN_DAY = "run_day"


@dataclass(frozen=True)
class DailyRuns:
    """Results under ``root``, partitioned by the UTC day on which their rows were received.

    Each daily run processes only that day's rows and uses the following midnight as its as-of time.
    """

    spark: SparkSession
    root: str
    spec: ReconSpec = TRADES

    def table(self, target: str) -> PartitionedTable:
        schema = StructType.fromDDL(
            f"{result_schema(target, self.spec)}, {RUN_DAY} date"
        )
        return PartitionedTable(self.spark, f"{self.root}/{target}", schema, RUN_DAY)

    def finished_days(self) -> set[date]:
        return set(
            map(date.fromisoformat, files.read_progress(self.spark, self._record) or [])
        )

    def backfill(
        self,
        feed_a: DataFrame,
        feed_b: DataFrame,
        start_date: date,
        end_date: date,
        force: bool = False,
        days_per_job: int = 92,
    ) -> list[date]:
        """Process the unfinished days in an inclusive date range, or all of them with ``force``, and return them.

        Each batch of days shares one scan, shuffle and write. Progress is checkpointed after each batch,
        so an interrupted backfill loses at most one batch of work. Days without rows need no job.
        """
        finished = self.finished_days()
        date_range = (
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        )
        pending_days = [day for day in date_range if force or day not in finished]
        if not pending_days:
            return []
        for days in batched(
            self._days_with_rows(feed_a, feed_b, pending_days), days_per_job
        ):
            self._record_finished(finished.difference(days))
            self._run_days(feed_a, feed_b, days)
            finished.update(days)
            self._record_finished(finished)
        self._record_finished(finished.union(pending_days))
        return pending_days

    def outcome_counts(self) -> DataFrame:
        """Count the stored rows per day and outcome."""
        outcomes = union_all(
            self.table(target)
            .read()
            .selectExpr(RUN_DAY, f"{LABEL_COLUMN[target]} AS outcome", "run_id")
            for target in TARGETS
        )
        return outcomes.groupBy(outcomes.columns).agg(F.count("*").alias("row_count"))

    @property
    def _record(self) -> str:
        return f"{self.root}/finished_days.json"

    def _record_finished(self, days: set[date]) -> None:
        files.write_json(self.spark, self._record, sorted(map(date.isoformat, days)))

    def _days_with_rows(
        self, feed_a: DataFrame, feed_b: DataFrame, pending_days: Sequence[date]
    ) -> list[date]:
        """Return the pending days that have input rows or stored results from an earlier run."""
        arrivals = [
            _received_between(feed, pending_days[0], pending_days[-1])
            for feed in (feed_a, feed_b)
        ]
        stored = [
            self.table(target)
            .read()
            .filter(F.col(RUN_DAY).between(pending_days[0], pending_days[-1]))
            for target in TARGETS
        ]
        days = self.table(RECONCILED).partitions_of(
            union_all(df.select(RUN_DAY) for df in (*arrivals, *stored))
        )
        return [day for day in pending_days if day in days]

    def _run_days(
        self, feed_a: DataFrame, feed_b: DataFrame, days: Sequence[date]
    ) -> None:
        spec = self.spec.at(ColumnLimit("loaded_at"))
        partition_filter = self.table(RECONCILED).within(days)
        run_time = utc_midnight(F.date_add(RUN_DAY, 1))
        arrivals = [
            _received_between(feed, days[0], days[-1]).filter(partition_filter)
            for feed in (feed_a, feed_b)
        ]
        outcomes = reconcile(
            *[df.withColumn("loaded_at", run_time) for df in arrivals],
            spec,
            within=["loaded_at"],
        )
        next_day = utc_day("loaded_at")
        run_columns = {
            "run_id": F.date_format(next_day, "yyyyMMdd'T000000Z'"),
            RUN_DAY: F.date_sub(next_day, 1),
        }
        with cached(without_unstored_values(outcomes, spec)) as cached_outcomes:
            results = cached_outcomes.withColumns(run_columns)
            metadata_columns = [*STAMP_COLUMNS, RUN_DAY]
            concurrently(
                self.spark,
                partial(
                    self.table(RECONCILED).overwrite_partitions,
                    days,
                    reconciled_rows(results, spec, metadata_columns),
                ),
                partial(
                    self.table(QUARANTINE).overwrite_partitions,
                    days,
                    quarantined_rows(results, spec, metadata_columns),
                ),
            )


def _received_between(feed: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the rows received in an inclusive date range, with their ``run_day``. Allows predicate pushdown."""
    start = datetime.combine(start_date, time.min, timezone.utc)
    end = datetime.combine(end_date, time.max, timezone.utc)
    return feed.filter(F.col("received_at").between(start, end)).withColumn(
        RUN_DAY, utc_day("received_at")
    )
