"""Read and write the results of one run: the ``reconciled`` and ``quarantine`` Parquet directories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tieout.labels import QUARANTINE, SIDES, TARGETS
from tieout.sources.parquet import write_parquet
from tieout.spec import TRADES, ReconSpec


def result_columns(target: str, spec: ReconSpec) -> dict[str, str]:
    """Return a result table's column names and SQL types, in order. All columns are nullable."""
    data_columns = {spec.key.name: spec.key.sql_type}
    data_columns.update(
        {
            f"{field.name}_{side}": field.sql_type
            for field in spec.fields
            for side in SIDES
        }
    )
    if target == QUARANTINE:
        columns = dict.fromkeys([*data_columns, "reason", "reason_column"], "string")
    else:
        columns = {**data_columns, "status": "string"}
    return {**columns, "run_id": "string", "loaded_at": "timestamp"}


def result_schema(target: str, spec: ReconSpec) -> str:
    return ", ".join(
        f"{name} {sql_type}" for name, sql_type in result_columns(target, spec).items()
    )


def read_results(
    spark: SparkSession, path: str, target: str, spec: ReconSpec = TRADES
) -> DataFrame:
    """Read a result table with an explicit schema, so that empty tables can be read too."""
    return spark.read.schema(result_schema(target, spec)).parquet(path)


@dataclass(frozen=True)
class StoredResults:
    """The two result directories under ``root``."""

    spark: SparkSession
    root: str
    spec: ReconSpec = TRADES

    def path(self, target: str) -> str:
        return f"{self.root}/{target}"

    @property
    def paths(self) -> dict[str, str]:
        return {target: self.path(target) for target in TARGETS}

    def write(self, target: str, df: DataFrame) -> None:
        write_parquet(
            df.selectExpr(*result_columns(target, self.spec)), self.path(target)
        )

    def read(self, target: str) -> DataFrame:
        return read_results(self.spark, self.path(target), target, self.spec)
