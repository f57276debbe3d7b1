"""Scratch storage in the cluster's shared checkpoint directory, where data survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tieout.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Paths allocated in the innermost active ``scratch_scope`` of the current context.
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory, named by application id so that it is easy to expire."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/tieout-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique path under the directory returned by ``get_application_folder``."""
    path = f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within the block.

    Wrap the whole job, because DataFrames built in the block may read from those directories. The scope
    covers work started through ``concurrently``, but not other threads.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = files.locate(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so that it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics for downstream joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, prefix: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df``, counting the rows that match a SQL condition during the write."""
    return materialize_with_sum(df, prefix, F.expr(condition).cast("long"))


def materialize_with_sum(
    df: DataFrame, prefix: str, value_col: Column
) -> tuple[DataFrame, int]:
    """Materialize ``df``, summing ``value_col`` during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.sum(value_col).alias("total")), prefix
    )
    return materialized_df, observation.get["total"] or 0


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
    return sc.getCheckpointDir()
