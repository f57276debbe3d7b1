"""Read and write Parquet directories, including partitioned tables with partition-level updates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.session import temporary_settings
from tieout.sources import files

Partition = int | date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write TIMESTAMP_MICROS instead of legacy INT96. Spark only supports this as a session config."""
    return temporary_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )


def write_parquet(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    with microsecond_timestamps(rows.sparkSession):
        rows.write.parquet(path, mode=mode)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame backed by the written files."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by one integer or date column of ``schema``.

    Updates are idempotent. They rewrite only the affected partitions, and commit them after all
    write tasks have succeeded.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        rows = read_or_empty(self.spark, self.path, self.schema).selectExpr(
            *self.schema.names
        )
        return rows if partitions is None else rows.filter(self.within(partitions))

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a filter that matches rows in the given partitions."""
        literals = [
            f"DATE '{value}'" if isinstance(value, date) else str(value)
            for value in set(partitions) - {None}
        ]
        predicate = (
            F.expr(f"{self.partition_column} IN ({', '.join(literals)})")
            if literals
            else F.lit(False)
        )
        return (
            predicate | F.isnull(self.partition_column)
            if None in partitions
            else predicate
        )

    def partitions_of(self, rows: DataFrame) -> Counter[Partition]:
        """Return the row count for each partition value in ``rows``."""
        return Counter(dict(rows.groupBy(self.partition_column).count().collect()))

    def overwrite(self, rows: DataFrame) -> None:
        self._write(self._arranged(rows), "static")

    def overwrite_partitions(
        self, partitions: Collection[Partition], rows: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``rows``, truncating any that receive no rows.

        A crash can leave these partitions incomplete, so ``rows`` must not depend on the table.
        """
        self._swap(list(map(self._folder, partitions)), rows)

    def replace_partitions(
        self, partitions: Collection[Partition], rows: DataFrame
    ) -> None:
        """Like ``overwrite_partitions``, but safe for ``rows`` derived from the table itself.

        The rows are staged first, so an interrupted swap loses no data. Call ``finish_swap`` before
        reading the table for the next update.
        """
        self.finish_swap()
        if partitions:
            write_parquet(rows, self._staged)
            self._unfinished.set(list(map(self._folder, partitions)))
            self.finish_swap()

    def finish_swap(self) -> None:
        """Complete the pending swap of staged partitions, if there is one."""
        if partition_dirs := self._unfinished.get():
            self._swap(
                partition_dirs, read_or_empty(self.spark, self._staged, self.schema)
            )
            self._unfinished.set(None)

    def upsert(
        self, rows: DataFrame, key_columns: Collection[str], change_id: int
    ) -> None:
        """Upsert ``rows`` on ``key_columns``. A key must always map to the same partition.

        The new partitions are staged first, so retrying with the same ``change_id`` also recovers from
        a swap that was interrupted after the old files were deleted.
        """
        progress_path = f"{self.path}/_staged/change_no.json"
        if files.read_progress(self.spark, progress_path) != change_id:
            join_condition = F.expr(
                " AND ".join(f"stored.{name} <=> fresh.{name}" for name in key_columns)
            )
            unchanged_df = (
                self.read(self.partitions_of(rows))
                .alias("stored")
                .join(rows.alias("fresh"), join_condition, "left_anti")
            )
            write_parquet(unchanged_df.unionByName(rows), self._staged)
            files.write_json(self.spark, progress_path, change_id)
        self._swap([], read_or_empty(self.spark, self._staged, self.schema))

    @property
    def _staged(self) -> str:
        return f"{self.path}/_staged/rows"

    @property
    def _unfinished(self) -> files.AtomicValueStore:
        return files.AtomicValueStore(self.spark, f"{self.path}/_staged/unfinished")

    def _folder(self, partition: Partition) -> str:
        return f"{self.partition_column}={_NULL_PARTITION if partition is None else partition}"

    def _swap(self, partition_dirs: Collection[str], rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the remaining ``partition_dirs``."""
        observation = Observation()
        written_partitions = F.collect_set(F.struct(self.partition_column)).alias(
            "filled"
        )
        self._write(
            self._arranged(rows).observe(observation, written_partitions), "dynamic"
        )
        for stale_dir in set(partition_dirs) - {
            self._folder(row[0]) for row in observation.get["filled"]
        }:
            if files.exists(self.spark, f"{self.path}/{stale_dir}"):
                write_parquet(
                    create_empty_df(self.spark, self.schema).drop(
                        self.partition_column
                    ),
                    f"{self.path}/{stale_dir}",
                )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return rows.selectExpr(*self.schema.names).hint(
            "rebalance", self.partition_column
        )

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        with microsecond_timestamps(rows.sparkSession):
            writer = rows.write.mode("overwrite").option(
                "partitionOverwriteMode", overwrite_mode
            )
            writer.partitionBy(self.partition_column).parquet(self.path)
