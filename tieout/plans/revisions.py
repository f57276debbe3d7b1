"""Apply corrections incrementally to stored feeds and results, writing only the affected rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.functions.values import null_if_invalid
from tieout.labels import LABEL_COLUMN, QUARANTINE, RECONCILED, SIDES, TARGETS
from tieout.operators import skew
from tieout.operators.corrections import (
    CORRECTION_COLUMNS,
    RECORD_KEY,
    apply_corrections,
    get_latest_corrections,
    split_corrections,
    drop_tombstones,
    build_initial_state,
)
from tieout.operators.frames import split_sides, union_all
from tieout.operators.reconciliation import (
    STAMP_COLUMNS,
    quarantined_rows,
    reconcile,
    reconciled_rows,
    stamp_run,
    without_unstored_values,
)
from tieout.operators.skew import lookup_join
from tieout.operators.validation import TRADE
from tieout.session import cached, concurrently
from tieout.sources import files
from tieout.sources.parquet import read_or_empty, write_parquet
from tieout.sources.results import StoredResults, result_columns
from tieout.sources.scratch import materialize, materialize_with_count
from tieout.sources.segments import SegmentedTable
from tieout.sources.stripes import (
    STRIPE,
    StripePartitioner,
    get_stripe_filter_and_count,
)
from tieout.spec import TRADES, ReconSpec, Run


@dataclass(frozen=True)
class _BucketedStore:
    """Tables under ``root`` that are partitioned by trade.

    ``stripes`` applies only when the tables are first created. If omitted, it is derived from the loaded feeds.
    """

    spark: SparkSession
    root: str
    spec: ReconSpec = TRADES
    stripes: StripePartitioner | None = None

    @cached_property
    def stripe(self) -> Column:
        """The expression that maps a row's ``trade`` to its partition."""
        return (
            (self.stripes or StripePartitioner())
            .kept_at(self.spark, self.root)
            .of(TRADE)
        )

    def is_loaded(self) -> bool:
        return bool(files.read_progress(self.spark, f"{self.root}/loaded.json"))

    @contextmanager
    def _loading(self, feeds: DataFrame) -> Iterator[None]:
        files.write_json(self.spark, f"{self.root}/loaded.json", False)
        (self.stripes or StripePartitioner.fitted(feeds, self.spec)).kept_at(
            self.spark, self.root
        )
        yield
        files.write_json(self.spark, f"{self.root}/loaded.json", True)

    def _striped_table(
        self, name: str, columns: Mapping[str, str], key: Sequence[str]
    ) -> SegmentedTable:
        column_types = {**columns, TRADE: "bigint", STRIPE: "int"}
        schema = StructType.fromDDL(", ".join(map(" ".join, column_types.items())))
        return SegmentedTable(self.spark, f"{self.root}/{name}", schema, key, [STRIPE])


class CorrectedFeeds(_BucketedStore):
    """Storage for both feeds with all merged corrections applied, plus the rejected corrections."""

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejected_corrections"

    @property
    def _table(self) -> SegmentedTable:
        string_columns = dict.fromkeys(["side", *self.spec.names], "string")
        return self._striped_table(
            "feeds", {**string_columns, **CORRECTION_COLUMNS}, RECORD_KEY
        )

    def load(self, feeds: DataFrame) -> None:
        """Overwrite the stored feeds with ``feeds``, the output of ``union_sides``."""
        with self._loading(feeds):
            self._table.overwrite(
                build_initial_state(feeds, self.spec).withColumn(STRIPE, self.stripe)
            )

    def merge(self, corrections: DataFrame) -> None:
        """Merge one batch of corrections. Merging is idempotent, and batches may arrive in any order."""
        valid, rejected = split_corrections(corrections, self.spec)
        concurrently(
            self.spark, partial(self._apply, valid), partial(self._reject, rejected)
        )

    def read(self) -> DataFrame:
        """Return the current rows with ``side``, the raw string columns and, if amended, the ``correction_id``."""
        return drop_tombstones(self._table.read()).select(
            "side", *self.spec.names, "correction_id"
        )

    def _apply(self, valid_corrections: DataFrame) -> None:
        """Upsert the latest correction per record, unless the same or a newer one is already stored."""
        batch = materialize(
            valid_corrections.withColumn(STRIPE, self.stripe), "usable-corrections"
        )
        stripe_filter, row_count = get_stripe_filter_and_count(batch)
        corrected = self._table.read(stripe_filter).filter("correction_id IS NOT NULL")
        existing = lookup_join(
            corrected,
            batch.select(RECORD_KEY).distinct(),
            RECORD_KEY,
            "left_semi",
            size=row_count,
        )
        latest = get_latest_corrections(existing.unionByName(batch))
        upserts = materialize(
            latest.join(existing, [*RECORD_KEY, "correction_id"], "left_anti"),
            "winners",
        )
        self._table.change(upserts, replaced=upserts)

    def _reject(self, rejected: DataFrame) -> None:
        existing = read_or_empty(self.spark, self.rejects_path, rejected.schema)
        write_parquet(
            rejected.distinct().join(existing, "correction_id", "left_anti"),
            self.rejects_path,
            "append",
        )


class RevisableResults(_BucketedStore):
    """The two result tables, stored so that the rows of individual trades can be replaced.

    In addition to the standard columns, they hold both raw ids, the valid typed id as ``trade``, and the
    ``revision`` that wrote the row. Rows without a valid id have a null ``trade`` and are never revised.
    """

    def table(self, target: str) -> SegmentedTable:
        extra_columns = {
            **dict.fromkeys(self._id_texts, "string"),
            "revision": "bigint",
        }
        return self._striped_table(
            target, {**result_columns(target, self.spec), **extra_columns}, [TRADE]
        )

    def load(self, feeds: DataFrame, run: Run) -> None:
        """Overwrite both tables with a full reconciliation of ``feeds`` (from ``union_sides``) as revision 0."""
        outcomes = reconcile(*split_sides(feeds), self.spec.at(run.started_at))
        with cached(
            without_unstored_values(outcomes, self.spec)
        ) as cached_df, self._loading(self._feed_ids(cached_df)):
            for target, df in self._rows(cached_df, run, 0).items():
                self.table(target).overwrite(df)

    def next_revision(self) -> int:
        return 1 + max(self.table(target).note() or 0 for target in TARGETS)

    def replace(
        self, trades: DataFrame, outcomes: DataFrame, run: Run, revision: int
    ) -> None:
        """Delete all rows for the distinct ``trades`` from both tables, and insert ``outcomes``.

        A table already at this ``revision`` is skipped, so an interrupted call is safe to retry.
        """
        delete_keys = trades.withColumn(STRIPE, self.stripe)
        pending = [
            target for target in TARGETS if self.table(target).note() != revision
        ]
        with cached(without_unstored_values(outcomes, self.spec)) as cached_df:
            # The first action populates the whole cache. Trigger it here so the two writes don't each run the join.
            cached_df.isEmpty()
            new_rows = self._rows(cached_df, run, revision)
            writes = [
                partial(
                    self.table(target).change, new_rows[target], delete_keys, revision
                )
                for target in pending
            ]
            concurrently(self.spark, *writes)

    def export(self, root: str) -> StoredResults:
        """Write the current rows as standard result folders, which can be verified and loaded like any run's."""
        results = StoredResults(self.spark, root, self.spec)
        concurrently(
            self.spark,
            *[
                partial(results.write, target, self.table(target).read())
                for target in TARGETS
            ],
        )
        return results

    def ledger(self) -> DataFrame:
        """Return the rows of both tables in the ``outcome_ledger`` schema, plus their ``revision``."""

        def select_ledger_columns(target: str) -> DataFrame:
            id_exprs = [
                f"{column} AS {column.removeprefix('raw_')}"
                for column in self._id_texts
            ]
            reason_expr = (
                "reason_column"
                if target == QUARANTINE
                else "string(NULL) AS reason_column"
            )
            label_exprs = [
                f"'{target}' AS target",
                f"{LABEL_COLUMN[target]} AS outcome",
                reason_expr,
            ]
            return (
                self.table(target)
                .read()
                .selectExpr(*id_exprs, *label_exprs, "revision")
            )

        return union_all(map(select_ledger_columns, TARGETS))

    @property
    def _id_texts(self) -> list[str]:
        return [f"raw_{self.spec.key.name}_{side}" for side in SIDES]

    def _feed_ids(self, outcomes: DataFrame) -> DataFrame:
        """Extract each feed row's typed id from ``outcomes``, to size the stripes without rereading the feeds."""
        key = self.spec.key.name
        ids_expr = f"IF(in_a AND in_b, array({key}_a, {key}_b), array(coalesce({key}_a, {key}_b)))"
        return outcomes.selectExpr(f"explode({ids_expr}) AS {key}")

    def _rows(
        self, outcomes: DataFrame, run: Run, revision: int
    ) -> dict[str, DataFrame]:
        trade_id = F.coalesce(
            null_if_invalid(self.spec.key, "_a"), null_if_invalid(self.spec.key, "_b")
        )
        stamped = stamp_run(outcomes, run).withColumns(
            {TRADE: trade_id, "revision": F.lit(revision).cast("bigint")}
        )
        stamped = stamped.withColumn(STRIPE, self.stripe)
        extra_columns = [*STAMP_COLUMNS, *self._id_texts, TRADE, "revision", STRIPE]
        return {
            QUARANTINE: quarantined_rows(stamped, self.spec, extra_columns),
            RECONCILED: reconciled_rows(stamped, self.spec, extra_columns),
        }


def reconcile_corrected_trades(
    results: RevisableResults, feeds: DataFrame, corrections: DataFrame, run: Run
) -> None:
    """Rerun reconciliation for only the trades with a valid correction, and replace their stored rows.

    ``feeds`` is the ``union_sides`` output for the uncorrected feeds. ``corrections`` must contain
    the full correction history of every trade it references.
    """
    spec = results.spec.at(run.started_at)
    valid, valid_count = materialize_with_count(
        split_corrections(corrections, spec)[0], "usable-corrections"
    )
    trades = materialize(valid.select(TRADE).distinct(), "corrected-trades")
    affected = lookup_join(
        build_initial_state(feeds, spec), trades, [TRADE], "left_semi", size=valid_count
    )
    if valid_count > skew.MAX_BROADCAST_ROWS:
        # Above this limit the next join checks for hot keys first, which would scan and shuffle the feeds again.
        affected = materialize(affected, "affected-rows")
    corrected = materialize(
        drop_tombstones(apply_corrections(affected, valid, valid_count)),
        "corrected-rows",
    )
    results.replace(
        trades, reconcile(*split_sides(corrected), spec), run, results.next_revision()
    )
