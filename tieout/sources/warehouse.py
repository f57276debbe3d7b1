"""The published ``reconciled`` and ``quarantine`` tables in the session's catalog."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tieout.functions.utc import utc_month
from tieout.labels import LABEL_COLUMN, RECONCILED, TARGETS
from tieout.session import concurrently
from tieout.sources import files
from tieout.sources.parquet import microsecond_timestamps
from tieout.sources.results import result_columns, result_schema
from tieout.spec import TIMESTAMP, TRADES, ReconSpec, validate_identifier

MONTH_COLUMN = "trade_month"
_RECORD_PROPERTY = "tieout.live_copy_record"


class MissingTableError(LookupError):
    """Raised when a load targets a table that has not been created."""


@dataclass(frozen=True)
class Warehouse:
    """A namespace containing both result tables, stored under ``location`` or the catalog's default location.

    ``reconciled`` is partitioned by the month of side A's first timestamp field. Both tables are clustered by
    their label column, so filtering on one status or reason skips most files and row groups.

    Loads are blue-green: each table has two copies, ``<name>_0`` and ``<name>_1``, and ``<name>`` is a view
    of the live one. A load writes the standby copy and then switches the view atomically, so readers see
    either all the old rows or all the new ones, even if the load fails partway.
    """

    spark: SparkSession
    namespace: str
    location: str | None = None
    spec: ReconSpec = TRADES

    def __post_init__(self) -> None:
        for part in self.namespace.split("."):
            validate_identifier(part)

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def create_tables(self) -> None:
        """Create the namespace and any missing tables, registering existing data at their locations."""
        location_clause = (
            f"LOCATION {_quote_sql_string(files.qualified(self.spark, self.location))}"
            if self.location
            else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} {location_clause}"
        )
        missing_targets = [
            target
            for target in TARGETS
            if not self.spark.catalog.tableExists(self.qualified(target))
        ]
        concurrently(
            self.spark,
            *[partial(self._create_table, target) for target in missing_targets],
        )

    def require_tables(self, *targets: str) -> None:
        for name in map(self.qualified, targets):
            if not self.spark.catalog.tableExists(name):
                raise MissingTableError(
                    f"table {name} does not exist; run the setup step first"
                )

    def publish(self, target: str, df: DataFrame) -> int:
        """Replace the contents of an existing table and return its new row count."""
        copy_id, row_count = self.stage(target, df)
        self.switch(target, copy_id)
        return row_count

    def stage(self, target: str, df: DataFrame) -> tuple[int, int]:
        """Write ``df`` to the standby copy and return that copy's id and row count."""
        self.require_tables(target)
        live_id = self._live_copy(target).get()
        observation = Observation()
        if live_id is not None:
            self._show(target, live_id)
        standby_id = 0 if live_id else 1
        output_df = self.lay_out(target, df).observe(
            observation, F.count("*").alias("rows")
        )
        with microsecond_timestamps(df.sparkSession):
            output_df.write.insertInto(self._copy(target, standby_id), overwrite=True)
        return standby_id, observation.get["rows"]

    def switch(self, target: str, copy_id: int) -> None:
        """Promote a staged copy to live.

        The live-copy pointer is written first. If the view update then fails, the next load repairs the view.
        """
        self._live_copy(target).set(copy_id)
        self._show(target, copy_id)

    def lay_out(self, target: str, df: DataFrame) -> DataFrame:
        """Cluster and sort rows for writing. Rebalancing splits a large month or label across tasks."""
        df = df.selectExpr(*result_columns(target, self.spec))
        cluster_columns = [LABEL_COLUMN[target]]
        if timestamp_column := self._dated_by(target):
            df = df.withColumn(MONTH_COLUMN, utc_month(timestamp_column))
            cluster_columns.insert(0, MONTH_COLUMN)
        return df.hint("rebalance", *cluster_columns).sortWithinPartitions(
            *cluster_columns
        )

    def _dated_by(self, target: str) -> str | None:
        timestamp_columns = [
            f"{field.name}_a" for field in self.spec.fields if field.kind == TIMESTAMP
        ]
        return (
            timestamp_columns[0] if timestamp_columns and target == RECONCILED else None
        )

    def _copy(self, target: str, copy_id: int) -> str:
        return self.qualified(f"{target}_{copy_id}")

    def _live_copy(self, target: str) -> files.AtomicValueStore:
        """Return the live-copy pointer. It is stored next to the data so that a new catalog can recover both."""
        property_rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(target)} ('{_RECORD_PROPERTY}')"
        ).collect()
        return files.AtomicValueStore(self.spark, property_rows[0].value)

    def _show(self, target: str, copy_id: int) -> None:
        self.spark.sql(
            f"ALTER VIEW {self.qualified(target)} AS SELECT * FROM {self._copy(target, copy_id)}"
        )

    def _create_table(self, target: str) -> None:
        """Create both copies and the view.

        Each copy pins static partition overwrite mode, so session settings cannot leave stale months behind.
        """
        root = self.location or unquote(
            self.spark.catalog.getDatabase(self.namespace).locationUri
        )
        table_dir = files.qualified(self.spark, f"{root}/{target}")
        partition_clause = (
            f"PARTITIONED BY ({MONTH_COLUMN} date)" if self._dated_by(target) else ""
        )
        for copy_id in (0, 1):
            path = f"{table_dir}/copy_{copy_id}"
            has_partitions = partition_clause and files.exists(self.spark, path)
            self.spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {self._copy(target, copy_id)} ({result_schema(target, self.spec)})
                USING parquet OPTIONS (partitionOverwriteMode 'static') {partition_clause} LOCATION {_quote_sql_string(path)}
            """)
            if has_partitions:
                self.spark.catalog.recoverPartitions(self._copy(target, copy_id))
        live_pointer = files.AtomicValueStore(self.spark, f"{table_dir}/live")
        self.spark.sql(f"""
            CREATE VIEW {self.qualified(target)} TBLPROPERTIES ('{_RECORD_PROPERTY}' = {_quote_sql_string(live_pointer.path)})
            AS SELECT * FROM {self._copy(target, live_pointer.get(0))}
        """)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
