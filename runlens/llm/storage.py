"""Input tables of a folder, and intermediate ones in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.session import work_dir


def short_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most 2,000: the default of 10,000 long ones, with
    the token ids made from them, takes most of the memory beside an executor's heap."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > 2000:
        spark.conf.set(key, "2000")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint directory and read back. It cuts the
    lineage, is computed once, and survives the loss of any executor."""
    short_batches(df.sparkSession)
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
