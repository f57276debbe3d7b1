"""Helpers for building, combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )


def union_sides(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Union both feeds, adding a ``side`` column that identifies each row's source."""
    return union_all(
        [feed_a.selectExpr("'a' AS side", "*"), feed_b.selectExpr("'b' AS side", "*")]
    )


def split_sides(feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``union_sides`` back into feeds A and B."""
    return feeds.where("side = 'a'").drop("side"), feeds.where("side = 'b'").drop(
        "side"
    )


def suffixed(rows: DataFrame, side: str, shared: Sequence[str] = ()) -> DataFrame:
    """Append ``_<side>`` to every column name that is not in ``shared``."""
    return rows.toDF(
        *[name if name in shared else f"{name}_{side}" for name in rows.columns]
    )


def make_struct(**values: Column | str | int) -> Column:
    """Build a struct from the given fields, converting plain Python values to literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in values.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs with the same schema into one row per struct and one column per field."""
    return F.inline(F.array(*structs))


def with_computed(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression exactly once per row.

    Predicate pushdown through a projection inlines the projected expression at every reference, so a
    value would be parsed several times. A filter on a generator's output cannot be pushed below it.
    A generator also starts a new method in the generated code, and the JVM only JIT-compiles methods
    below 8 KB, so expensive expressions should be spread over several calls.
    """
    return rows.select("*", explode_structs([make_struct(**columns)]))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow embeds them in the plan, so no Python worker starts."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
