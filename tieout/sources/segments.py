"""A table that takes a change at the cost of the change, by adding it as a Parquet folder of its own."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.operators.frames import union_all
from tieout.operators.skew import lookup_join
from tieout.sources import files
from tieout.sources.parquet import microsecond_timestamps, create_empty_df

MAX_SEGMENTS = 12
# Changes usually touch few partitions, so split each across up to this many tasks. Spark coalesces small ones.
WRITERS_PER_PARTITION = 8


class _Segment(NamedTuple):
    folder: int
    entries: int
    markers: int


@dataclass(frozen=True)
class SegmentedTable:
    """A table with the given ``schema``, stored as a small number of *segments* under ``path``.

    Each change writes one segment containing its rows and a tombstone (marker) for each ``key`` whose earlier
    rows it replaces. The key should be narrow. Reads filter out rows superseded by later tombstones.

    Above ``MAX_SEGMENTS``, the newest segments are compacted. An older segment is included only once they
    total half its size, so each row is rewritten a logarithmic number of times. Unreferenced segment
    directories are reused.

    A change is committed when the segment manifest is written, so an interrupted change has no effect.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partitioned_by: Sequence[str] = ()

    def note(self) -> Any:
        """Return the metadata stored with the latest commit."""
        return self._state()[2]

    def version(self) -> int:
        """Return the table version, which is incremented by every change or overwrite."""
        return self._state()[0]

    def read(self, predicate: Column | str = "true") -> DataFrame:
        """Read the current rows. A ``predicate`` on the key or partition columns also prunes tombstones."""
        return self._current(self._state()[1], predicate).select(self.schema.names)

    def read_keys(self) -> DataFrame:
        """Read the key and partition columns of all entries, even superseded ones, avoiding the tombstone join."""
        return self._stored(self._state()[1]).select(*self.key, *self.partitioned_by)

    def read_divided(self) -> tuple[DataFrame, DataFrame]:
        """Split the current rows into those from earlier commits and those added by the latest commit."""
        version, segments, _ = self._state()
        existing_df = self._current(segments).filter(f"_version < {version}")
        added_df = self._current(segments[-1:]).filter(f"_version = {version}")
        return existing_df.select(self.schema.names), added_df.select(self.schema.names)

    def overwrite(self, rows: DataFrame) -> None:
        version, segments, _ = self._state()
        self._record.set(
            [
                version + 1,
                [self._write(self._entries(rows, None, version + 1), segments)],
                None,
            ]
        )

    def change(
        self,
        rows: DataFrame,
        replaced: DataFrame | None = None,
        note: Any = None,
        needed: Column | str = "true",
    ) -> None:
        """Append ``rows`` and delete the existing rows for the keys and partitions listed in ``replaced``.

        ``needed`` is a retention predicate: rows that fail it are dropped on write and during compaction.
        """
        version, old_segments, _ = self._state()
        new_segment = self._write(
            self._entries(rows.filter(needed), replaced, version + 1), old_segments
        )
        segments = [
            segment for segment in (*old_segments, new_segment) if segment.entries
        ]
        if len(segments) > MAX_SEGMENTS:
            segments = self._merged(
                segments, needed, taken=[*old_segments, new_segment]
            )
        self._record.set([version + 1, segments, note])

    @property
    def _record(self) -> files.AtomicValueStore:
        return files.AtomicValueStore(self.spark, f"{self.path}/segments")

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema, *StructType.fromDDL("_version bigint, _is_marker boolean")]
        )

    def _state(self) -> tuple[int, list[_Segment], Any]:
        version, segments, note = self._record.get([0, [], None])
        return version, [_Segment(*segment) for segment in segments], note

    def _entries(
        self, rows: DataFrame, replaced: DataFrame | None, version: int
    ) -> DataFrame:
        entry_dfs = [rows.selectExpr(*self.schema.names, "false AS _is_marker")]
        if replaced is not None:
            entry_dfs.append(
                replaced.selectExpr(
                    *self.key, *self.partitioned_by, "true AS _is_marker"
                )
            )
        return union_all(entry_dfs).withColumn("_version", F.lit(version))

    def _stored(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = self._stored_schema
        segment_dfs = [
            self.spark.read.schema(schema).parquet(
                f"{self.path}/segment_{segment.folder}"
            )
            for segment in segments
        ]
        return union_all(segment_dfs or [create_empty_df(self.spark, schema)])

    def _markers(self, segments: Sequence[_Segment]) -> DataFrame:
        """Return the latest tombstone for each key."""
        tombstones_df = self._stored(
            [segment for segment in segments if segment.markers]
        ).filter("_is_marker")
        return tombstones_df.groupBy(*self.key, *self.partitioned_by, "_is_marker").agg(
            F.max("_version").alias("_version")
        )

    def _current(
        self, segments: Sequence[_Segment], predicate: Column | str = "true"
    ) -> DataFrame:
        rows = self._stored(segments).filter("NOT _is_marker").filter(predicate)
        if not (tombstone_count := sum(segment.markers for segment in segments[1:])):
            return rows
        tombstones_df = (
            self._markers(segments[1:])
            .filter(predicate)
            .selectExpr(*self.key, "_version AS _replaced_at")
        )
        return lookup_join(
            rows, tombstones_df, self.key, "left", size=tombstone_count
        ).filter("_version >= coalesce(_replaced_at, 0)")

    def _merged(
        self,
        segments: list[_Segment],
        needed: Column | str,
        taken: Collection[_Segment],
    ) -> list[_Segment]:
        start = len(segments) - 2
        while start and segments[start - 1].entries <= 2 * sum(
            segment.entries for segment in segments[start:]
        ):
            start -= 1
        entry_dfs = [
            self._current(segments[start:]).filter(needed),
            self._markers(segments[start:] if start else []),
        ]
        return [*segments[:start], self._write(union_all(entry_dfs), taken)]

    def _balanced(self, entries_df: DataFrame) -> DataFrame:
        if not self.partitioned_by:
            return entries_df.hint("rebalance")
        salted_df = entries_df.withColumn(
            "_writer", F.spark_partition_id() % WRITERS_PER_PARTITION
        )
        return salted_df.hint("rebalance", *self.partitioned_by, "_writer").drop(
            "_writer"
        )

    def _write(self, entries_df: DataFrame, taken: Collection[_Segment]) -> _Segment:
        folder_id = next(
            candidate
            for candidate in count()
            if all(candidate != segment.folder for segment in taken)
        )
        typed_df = entries_df.select(
            *[F.col(field.name).cast(field.dataType) for field in self._stored_schema]
        )
        observation = Observation()
        metrics = [
            F.count("*").alias("entries"),
            F.count_if("_is_marker").alias("markers"),
        ]
        output_df = self._balanced(typed_df).observe(observation, *metrics)
        with microsecond_timestamps(entries_df.sparkSession):
            output_df.write.parquet(
                f"{self.path}/segment_{folder_id}",
                "overwrite",
                list(self.partitioned_by),
            )
        return _Segment(folder_id, **observation.get)
