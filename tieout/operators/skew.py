"""Mitigate data skew by spreading hot keys across tasks.

Hot keys are detected by sampling. The sample only affects how rows are partitioned in a shuffle:
every row is processed, and results do not depend on which keys are detected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tieout.sources import files
from tieout.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_sum,
)
from tieout.spec import FieldSpec

ONE_TASK_BYTES = 10 << 20
SAMPLE_SHARE = 0.01
SAMPLED_ROWS_PER_SALT = 10
MAX_SALTS = 4_096
# These limit the broadcast size. A key outside the top 10,000 holds at most about 1/10,000 of the rows,
# which a regular shuffle can handle.
MAX_HOT_KEYS = 10_000
MAX_HOT_KEY_BYTES = 1_000
# Broadcast threshold for tables with a few numeric columns: tens of megabytes at this row count.
MAX_BROADCAST_ROWS = 1_000_000
# Broadcast threshold, in bytes of values, for tables with string or array columns.
MAX_BROADCAST_BYTES = 24 << 20
# A key that is frequent on both sides of a join is split into tiles of about this many rows per side.
TILE_ROWS = 200


def fits_one_task(feed: DataFrame) -> bool:
    """Return whether a feed is read from files small enough that key skew cannot matter."""
    paths = feed.inputFiles()
    cumulative_sizes = accumulate(
        files.get_file_size(feed.sparkSession, path) for path in paths
    )
    return bool(paths) and all(size <= ONE_TASK_BYTES for size in cumulative_sizes)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with roughly a thousand rows or more, and the number of ``salts`` for each."""
    sample_counts = (
        rows.select(*keys).sample(SAMPLE_SHARE, seed=0).groupBy(*keys).count()
    )
    variable_length_keys = [
        key for key, kind in sample_counts.dtypes if kind in ("string", "binary")
    ]
    length_filters = [
        f"coalesce(octet_length({key}), 0) <= {MAX_HOT_KEY_BYTES}"
        for key in variable_length_keys
    ]
    return (
        sample_counts.filter(
            " AND ".join([f"count >= {SAMPLED_ROWS_PER_SALT}", *length_filters])
        )
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys, f"least(count DIV {SAMPLED_ROWS_PER_SALT}, {MAX_SALTS}) AS salts"
        )
    )


def deterministic_salt(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a salt that spreads the rows of a key, even identical ones, and is stable across retries.

    Identical rows share a salt only within one input partition, which has already fit in a single task.
    The salt does not depend on row order, so recomputing a lost map output partitions every row as before.
    """
    return F.xxhash64(F.lit(seed), F.spark_partition_id(), *columns)


def repartition_by_row_count(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition distinct ``rows`` evenly so that no task gets much more than ``rows_per_task``.

    Spark sizes tasks by input bytes, which gives a task too many narrow rows if they later fan out.
    The input is read twice.
    """
    num_partitions = math.ceil(rows.count() / rows_per_task)
    if num_partitions <= 1:
        return rows
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism),
        *rows.columns,
    )


def salt_sides(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the ``rows`` with a hot key, and replicate the matching rows of ``other`` once per salt.

    Both results gain ``salt``, and ``salts``, which is null unless the key is hot. They must see
    the same hot keys, so ``hot_keys`` must not be recomputed between them.
    """
    num_salts = F.expr("coalesce(salts, 1)")
    # Null keys never match, but outer and anti joins still shuffle their rows, so they need salting too.
    join_condition = F.expr(" AND ".join(f"rows.{key} <=> hot.{key}" for key in keys))
    salted = (
        rows.alias("rows")
        .join(F.broadcast(hot_keys.alias("hot")), join_condition, "left")
        .select("rows.*", "salts")
    )
    replicated = other.join(F.broadcast(hot_keys), list(keys), "left")
    hashable_columns = [
        name
        for name, kind in rows.dtypes
        if "map<" not in kind and "variant" not in kind
    ]
    return (
        salted.withColumn(
            "salt", F.pmod(deterministic_salt(hashable_columns), num_salts)
        ),
        replicated.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def materialize_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Eagerly collect up to ``MAX_HOT_KEYS`` hot keys into a DataFrame, or return ``None`` if there are none."""
    hot_keys = find_hot_keys(rows, keys)
    collected = hot_keys.toArrow()
    return (
        rows.sparkSession.createDataFrame(collected, hot_keys.schema)
        if collected.num_rows
        else None
    )


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``other``, which has many keys but few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Adaptive query execution (AQE) would not
    split such a join when ``other`` is an aggregate on the same key, which is the usual case here.
    """
    hot_keys = materialize_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(other, list(keys), how)
    salted, replicated = (
        side.drop("salts") for side in salt_sides(rows, other, keys, hot_keys)
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be frequent on both sides, where few rows fan out into many pairs.

    Such keys are found by counting. Each side of a key is split into buckets, and each left/right bucket
    combination is joined as a separate tile. AQE works from input bytes, so it would not split such a key
    and would coalesce its small tiles; hence the fixed partition count. Both sides are read twice.
    """
    spark = left.sparkSession
    key_hash = F.xxhash64(*keys).alias("key_hash")
    grouped = (
        left.select(key_hash, F.lit(True).alias("is_left"))
        .union(right.select(key_hash, F.lit(False)))
        .groupBy("key_hash")
    )
    bucket_counts = grouped.agg(
        F.expr(f"ceil(count_if(is_left) / {TILE_ROWS}) AS left_parts"),
        F.expr(f"ceil(count_if(NOT is_left) / {TILE_ROWS}) AS right_parts"),
    )
    num_tiles = F.expr("double(left_parts) * right_parts")
    collected = (
        bucket_counts.filter(num_tiles > 1)
        .orderBy(num_tiles.desc())
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if not collected.num_rows:
        return left.hint("merge").join(right, list(keys))
    dense_keys = F.broadcast(spark.createDataFrame(collected))
    tile_keys = [*keys, "left_part", "right_part"]

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = (
            rows.select("*", key_hash)
            .join(dense_keys, "key_hash", "left")
            .fillna(1, ["left_parts", "right_parts"])
        )
        bucket = F.pmod(deterministic_salt(rows.columns), f"{side}_parts").alias(
            f"{side}_part"
        )
        bucketed = with_counts.select(*rows.columns, bucket, f"{other_side}_parts")
        replicated = bucketed.withColumn(
            f"{other_side}_part",
            F.expr(f"explode(sequence(0, {other_side}_parts - 1))"),
        )
        return replicated.drop(f"{other_side}_parts").repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *tile_keys
        )

    return (
        assign_tiles(left, "left", "right")
        .hint("merge")
        .join(assign_tiles(right, "right", "left"), tile_keys)
        .drop(*tile_keys[-2:])
    )


def split_by_density(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(sparse, dense)``, where a dense key is non-null and has over ``TILE_ROWS`` rows.

    Keys are counted exactly. Sparse keys need no skew handling in a join. The dense rows are materialized
    separately so that they are cheap to reread.
    """
    frequent_keys = (
        rows.groupBy(*keys).count().filter(f"count > {TILE_ROWS}").select(*keys)
    )
    dense_keys, key_count = materialize_with_count(frequent_keys, "dense-keys")
    if not key_count:
        return rows, rows.limit(0)
    sparse, dense = (
        lookup_join(rows, dense_keys, keys, how, size=key_count)
        for how in ("left_anti", "left_semi")
    )
    return sparse, materialize(dense, "dense-rows")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    size: int,
) -> DataFrame:
    """Join a ``lookup`` that is known to have at most ``size`` narrow rows.

    A small lookup is broadcast to avoid shuffling ``rows``. A large one falls back to a salted join.
    """
    if size <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def size_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but first materialize and measure a ``lookup`` of unknown row count or width."""
    materialized, size_bytes = materialize_with_sum(
        lookup, "lookup", _estimate_bytes(F.struct("*"), lookup.schema)
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(materialized), list(keys), how)
    return salted_join(rows, materialized, keys, how)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                slot_bytes,
                lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
            ),
            slot_bytes,
        )
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    return slot_bytes


def semi_join(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the ``rows`` that have a match in ``lookup``, using all of its columns as join keys."""
    return size_aware_join(rows, lookup.distinct(), lookup.columns, "left_semi")


def join_per_id(
    rows: DataFrame, lookup: DataFrame, field: FieldSpec, how: str = "inner"
) -> DataFrame:
    """Join a ``lookup`` with one narrow row per valid id, using the id field's range to bound its size."""
    if field.minimum is None or field.maximum is None:
        return salted_join(rows, lookup, [field.name], how)
    return lookup_join(
        rows, lookup, [field.name], how, size=field.maximum - field.minimum + 1
    )
