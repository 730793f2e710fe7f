"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens import schemas
from runlens.session import configure
from runlens.sources import tables
from runlens.sources.messages import load_messages


def start(spark: SparkSession) -> SparkSession:
    return configure(spark)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker messages of a data folder, spread over the cores when the file is small."""
    return tables.spread(load_messages(spark, tables.table_path(data_dir, "diag_messages")))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table of a data folder, spread over the cores when the file is small."""
    return tables.spread(tables.read_table(spark, tables.table_path(data_dir, "raw_diagnostics")))


def workspace_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.table_path(data_dir, "workspace_logs")
    return tables.read_fixed(spark, path, schemas.WORKSPACE_LOGS)


def dims(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return tables.read_dimensions(spark, data_dir)
