"""Shared sources, configuration and query lifecycle helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tieout.operators.frames import literal_table, union_all
from tieout.session import temporary_settings
from tieout.sources import files
from tieout.sources.feeds import CSV_DIALECT
from tieout.sources.parquet import microsecond_timestamps, write_parquet
from tieout.spec import TRADES, ReconSpec

_CSV_OPTIONS = {**CSV_DIALECT, "enforceSchema": "false", "timeZone": "UTC"}
_CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_HEARTBEAT_SCHEMA = "received_at timestamp, heartbeat boolean"


@dataclass(frozen=True)
class Inbox:
    """A landing directory for files with a declared schema, in Parquet or CSV with a header.

    CSV is parsed line by line, so a malformed line affects only one row. Set ``multi_line`` if the files
    are well-formed and values may span lines. If ``heartbeats`` is true, the stream also includes the
    rows written by ``send_heartbeat``, flagged by a ``heartbeat`` column.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    multi_line: bool = False
    heartbeats: bool = False

    @classmethod
    def of_feed(
        cls,
        spark: SparkSession,
        path: str,
        spec: ReconSpec = TRADES,
        **options: str | bool,
    ) -> Inbox:
        """Create a feed inbox whose schema is the spec's columns as strings, followed by ``received_at``."""
        columns_ddl = ", ".join(f"{name} string" for name in spec.names)
        return cls(spark, path, f"{columns_ddl}, received_at timestamp", **options)

    def stream(self) -> DataFrame:
        """Read the inbox as a streaming DataFrame.

        Heartbeats are the first source, so each micro-batch lists them before the data files they cover.
        """
        read_data = partial(
            self.spark.readStream.load,
            self.path,
            self.file_format,
            self.schema,
            **self._options,
        )
        if not self.heartbeats:
            return read_data()
        files.make_folder(self.spark, self._heartbeat_path)
        data_df = read_data()
        heartbeats_df = self.spark.readStream.load(
            self._heartbeat_path, "parquet", _HEARTBEAT_SCHEMA
        )
        return union_all([heartbeats_df, data_df]).select(*data_df.columns, "heartbeat")

    def deliver(self, df: DataFrame) -> None:
        with microsecond_timestamps(df.sparkSession):
            df.write.save(
                self.path,
                self.file_format,
                "append",
                timestampFormat=_CSV_TIME_FORMAT,
                **self._options,
            )

    def send_heartbeat(self, complete_until: datetime | None = None) -> None:
        """Signal that all rows received before ``complete_until`` have landed. ``None`` closes the feed permanently.

        The watermark only advances when rows arrive, so without heartbeats an idle feed would
        leave the last rows pending indefinitely.
        """
        heartbeat_df = literal_table(
            self.spark, [(complete_until, True)], _HEARTBEAT_SCHEMA
        )
        write_parquet(heartbeat_df, self._heartbeat_path, "append")

    @property
    def _heartbeat_path(self) -> str:
        """The heartbeat directory. Spark skips underscore-prefixed paths when listing data files in any format."""
        return f"{self.path}/_control/heartbeats"

    @property
    def _options(self) -> Mapping[str, str | bool]:
        return (
            {**_CSV_OPTIONS, "multiLine": self.multi_line}
            if self.file_format == "csv"
            else {}
        )


@dataclass(frozen=True)
class StreamJob:
    """Table and checkpoint locations and runtime settings for a streaming job.

    Without a trigger ``interval``, the job processes all available data and stops. Watermarked jobs accept
    rows up to ``disorder`` behind the latest ``received_at``. ``state_partitions`` only takes effect on the
    first start and defaults to the cluster's core count.
    """

    root: str
    interval: str | None = None
    disorder: str = "1 minute"
    state_partitions: int | None = None

    def path(self, table_name: str) -> str:
        return f"{self.root}/{table_name}"

    def tasks(self, spark: SparkSession) -> int:
        return self.state_partitions or spark.sparkContext.defaultParallelism

    def read_reported(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read an output table partitioned by batch, dropping the partition column."""
        return spark.read.parquet(self.path(table_name)).drop("batch")

    def append_to(self, table_name: str, stream_df: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet directory. The file sink's metadata log guarantees exactly-once output."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.path(table_name)
        )
        with microsecond_timestamps(stream_df.sparkSession):
            return self.start(stream_df.sparkSession, table_name, writer)

    def start(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query using the named checkpoint. The query retains the ``settings`` applied at startup."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with temporary_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": str(self.tasks(spark)),
                **(settings or {}),
            },
        ):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.path(f"checkpoints/{name}"))
                .start()
            )


def with_heartbeat_flag(feed_df: DataFrame) -> DataFrame:
    """Ensure a non-null boolean ``heartbeat`` column, defaulting to false for sources without heartbeats."""
    is_heartbeat = (
        F.expr("heartbeat IS TRUE") if "heartbeat" in feed_df.columns else F.lit(False)
    )
    return feed_df.withColumn("heartbeat", is_heartbeat)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
