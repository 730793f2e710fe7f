"""The landing table, the dimensions and the other Parquet tables of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runlens import schemas
from runlens.functions.text import fold
from runlens.session import path_exists

DIMENSION_TABLES = {
    "category": "dim_category",
    "status": "dim_status",
    "severity": "dim_severity",
    "source": "dim_source",
    "entity": "dim_entity",
    "operation": "dim_operation",
    "resource": "dim_resource",
}
KEYED_DIMENSIONS = ["source", "status", "severity", "category", "entity", "resource", "operation"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_fixed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet at ``path`` with ``schema`` (no inference); an absent path reads as an
    empty table with the same schema."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The landing table with its 11 columns in order."""
    return read_fixed(spark, path, schemas.LANDING).select(schemas.LANDING_COLUMNS)


def read_dimension(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A dimension table (``name`` as in ``schemas.DIMENSIONS``) with its fixed schema."""
    schema = schemas.DIMENSIONS[name]
    return read_fixed(spark, path, schema).select([f.name for f in schema.fields])


def read_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All seven keyed dimensions of a data folder."""
    return {
        name: read_dimension(spark, table_path(root, table), name)
        for name, table in DIMENSION_TABLES.items()
    }


def spread(df: DataFrame) -> DataFrame:
    """Give heavy row-wise work at least one input partition per core.

    Large inputs are already split into many more scan partitions than cores and pass
    unchanged; only a scan with fewer partitions (a small file of one row group) is
    spread round-robin, so the extra shuffle never touches a large table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def apply_retention(
    df: DataFrame,
    ts: str = "event_time_utc",
    days: int = 7,
    as_of: dt.datetime | str | Column | None = None,
) -> DataFrame:
    """Keep rows whose ``ts`` is at or after ``as_of`` minus ``days`` (later times too).
    Rows with a NULL ``ts`` are kept. ``as_of`` defaults to the current time."""
    if as_of is None:
        now = F.current_timestamp().cast("timestamp_ntz")
    elif isinstance(as_of, Column):
        now = as_of
    else:
        text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
        now = F.lit(text).cast("timestamp_ntz")
    cutoff = now - F.make_dt_interval(F.lit(days))
    return df.where(F.col(ts).isNull() | (F.col(ts) >= cutoff))


def with_category_key(raw: DataFrame) -> DataFrame:
    """Add ``category_key``: the folded category used to prune by partition."""
    return raw.withColumn("category_key", fold("category"))


def cluster_raw(raw: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the landing table partitioned by ``category_key`` with every file sorted by
    ``event_time_utc`` (NULL last).

    Rows are range-partitioned on (category_key, event_time_utc) before the write, so a
    dominant category is spread over many tasks instead of landing in one. A blank category
    shares the partition of NULL ones, since folder names can't tell them apart.
    """
    keyed = with_category_key(raw).withColumn("category_key", F.nullif("category_key", F.lit("")))
    order = [F.col("category_key").asc_nulls_last(), F.col("event_time_utc").asc_nulls_last()]
    (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy("category_key")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``cluster_raw``; filters on ``category_key`` prune folders."""
    schema = StructType(schemas.LANDING.fields + [
        schemas.StructField("category_key", schemas.StringType())
    ])
    return spark.read.schema(schema).parquet(path)


def lookup_clustered(
    spark: SparkSession, path: str, category: str, start: dt.datetime | str, end: dt.datetime | str
) -> DataFrame:
    """Landing rows of one category with ``event_time_utc`` from ``start`` up to ``end``
    (excluded), read from a table written by ``cluster_raw``.

    Only the folder of the category is listed and read. Inside it the files are sorted by time,
    so the scan skips those outside the window by their statistics. Categories compare folded;
    a NULL category or time never qualifies.
    """
    key = fold(F.lit(category))
    folder = F.col("category_key") == key if category.strip(" ") else F.col("category_key").isNull()
    time = F.col("event_time_utc")
    window = (time >= F.lit(str(start)).cast("timestamp_ntz")) & (time < F.lit(str(end)).cast("timestamp_ntz"))
    rows = read_clustered(spark, path).where(folder & window & (fold("category") == key))
    return rows.select(schemas.LANDING_COLUMNS)


def append_raw(rows: DataFrame, root: str, batch_id: int) -> None:
    """Land one batch of rows in its own folder ``<root>/batch_id=<n>``.

    The batch folder is overwritten, so replaying a batch leaves the table unchanged;
    other batches are never touched and nothing is deduplicated.
    """
    rows.select(schemas.LANDING_COLUMNS).write.mode("overwrite").parquet(
        f"{root.rstrip('/')}/batch_id={int(batch_id)}"
    )


def append_batches(rows: DataFrame, root: str) -> None:
    """Land rows of several batches at once, one ``batch_id=<n>`` folder per batch.

    Dynamic partition overwrite replaces exactly the folders of the batches present in
    ``rows``, so replaying batches is harmless and other batches stay untouched.
    """
    (
        rows.select(*schemas.LANDING_COLUMNS, "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(root)
    )


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landing table written by ``append_raw``, with its ``batch_id`` column."""
    schema = StructType(schemas.LANDING.fields + [
        schemas.StructField("batch_id", schemas.IntegerType())
    ])
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)
