"""Helpers for running NumPy functions on size-bounded batches inside Spark tasks.

Functions receive columns as NumPy arrays and texts as ``bytes``. They return one sequence per column
of the declared schema, in schema order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.llm.arrays import lengths_to_offsets, chunk_by_size, run_start_mask
from tieout.llm.rows import text_bytes, with_struct_fields
from tieout.shipping import ship_package

Columns = dict[str, np.ndarray]

# Intermediate arrays use tens of bytes per byte of text. At this chunk size they fit in the CPU cache.
MAX_CHUNK_BYTES = 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22
_BYTES_PER_ROW = 64
_ROWS_PER_BATCH = 10_000


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured.

    The JVM and Python hold several off-heap copies of each text batch, so Spark's 64 MB default costs
    hundreds of MB per core. Plans are evaluated lazily, so the setting must remain in place.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def annotate(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns returned by ``func(texts, *extra_cols)`` to each row. Null texts are passed as empty bytes.

    Only the text and ``extra_cols`` are sent to Python. The extra columns are passed as Arrow arrays.
    """
    prepare_session(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_arrays = batch.flatten()
            for chunk in chunk_by_size(
                pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, MAX_CHUNK_BYTES
            ):
                values = func(
                    texts[chunk].to_numpy(zero_copy_only=False),
                    *[array[chunk] for array in extra_arrays],
                )
                yield _to_record_batch(values, arrow_schema).to_struct_array()
        _release_memory()

    return with_struct_fields(
        docs,
        F.arrow_udf(apply, spark_schema)(F.struct(text_bytes(), *extra_cols)),
        spark_schema.names,
    )


def map_batches(
    df: DataFrame, func: Callable[[Iterator[Columns]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batch iterator and return the rows it yields."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in func(
            _to_numpy_columns(batch) for batch in batches if batch.num_rows
        ):
            yield _to_record_batch(values, arrow_schema)
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[Columns], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. Groups must be bounded in size and have non-null keys.

    Unlike ``applyInArrow``, this transfers many small groups to and from Python in a single batch.
    """

    def apply(batches: Iterator[Columns]) -> Iterator[Sequence]:
        buffer, buffer_size = [], 0
        for _, keyed_chunks in groupby(
            _iter_group_chunks(batches, keys), itemgetter(0)
        ):
            chunks = [chunk for _, chunk in keyed_chunks]
            buffer.append(
                func(
                    {
                        name: np.concatenate([chunk[name] for chunk in chunks])
                        for name in chunks[0]
                    }
                )
            )
            buffer_size += len(buffer[-1][0]) + 1
            if buffer_size >= _ROWS_PER_BATCH:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, buffer_size = [], 0
        if buffer:
            yield [np.concatenate(column) for column in zip(*buffer)]

    return map_batches(df.repartition(*keys).sortWithinPartitions(*keys), apply, schema)


def chunk_text_batches(
    batches: Iterable[Columns], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[Columns]:
    """Split batches into chunks of up to roughly ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        sizes = np.fromiter(map(len, batch["text"]), np.int64) + _BYTES_PER_ROW
        yield from (take(batch, chunk) for chunk in chunk_by_size(sizes, max_bytes))


def take(columns: Columns, rows: np.ndarray | slice) -> Columns:
    return {name: values[rows] for name, values in columns.items()}


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_group_chunks(
    batches: Iterable[Columns], keys: Sequence[str]
) -> Iterator[tuple[tuple, Columns]]:
    for batch in batches:
        is_group_start = run_start_mask(*[batch[key] for key in keys])
        for start, end in pairwise(
            [*np.flatnonzero(is_group_start), len(is_group_start)]
        ):
            yield tuple(batch[key][start] for key in keys), take(
                batch, slice(start, end)
            )


def _release_memory() -> None:
    """Release unused Arrow memory. Spark keeps idle workers alive, so each would otherwise retain its largest batch."""
    pa.default_memory_pool().release_unused()


def _to_numpy_columns(batch: pa.RecordBatch) -> Columns:
    return {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, arrow_schema)
